"""Archive web pages as WARC, deduplicating identical payloads with revisit records."""

import string
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.llm.batches import sanitize_utf8
from frota.llm.columns import select_evaluated_once, text_or_empty, with_group
from frota.llm.side_table import LookupTable
from frota.llm.warc_source import read_warc, write_warc
from frota.operators.joins import lookup
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.scratch import staged_table

RESPONSE, REVISIT = "response", "revisit"

# The WARC profile for a revisit whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _base32(sha1: str) -> Column:
    """Convert a column of 40-digit hex digests to RFC 4648 Base32, as used in WARC headers."""
    parts = [
        F.lpad(F.conv(F.substring(sha1, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 41, 10)
    ]
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*parts), digits, string.ascii_uppercase + "234567")


def _record_id(page_column: str) -> Column:
    """Derive a deterministic UUID from the page and payload, so task retries write the same id."""
    digest = F.md5(F.concat(F.to_json(page_column), F.col("sha1")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    run_time: datetime = DEFAULT_RUN_TIME,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per page, with its full UTF-8 HTML as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes the response record, and the others become revisit records with no payload.
    Null ids sort last, and ties are broken by the smallest URL. Rows with the same id, URL and HTML
    are written as identical records. Null HTML is treated as empty, and a null or empty URL becomes
    ``about:blank``. Empty input produces a directory with no archives. Other columns are ignored.
    """
    page = F.struct(
        F.col(id_column).isNull().alias("unnamed"),
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(
            F.nullif(sanitize_utf8(url_column), F.lit("")), F.lit("about:blank")
        ).alias("url"),
    )
    payload = text_or_empty(html_column).cast("binary")
    df = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    duplicates = by_digest.agg(
        F.min("page").alias("original"), F.count("*").alias("copies")
    )
    duplicates = staged_table(duplicates.filter("copies > 1"))
    with_original = partial(with_group, key="sha1", sizes=duplicates)
    df = LookupTable(duplicates, "sha1").outer(df, F.col("sha1"), with_original)

    is_revisit = F.col("page") > F.col("original")
    date = F.lit(f"{run_time.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    columns = {
        "record_type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "record_id": _record_id("page"),
        "date": date,
        "target_uri": F.col("page.url"),
        "page_id": F.col("page.id"),
        "payload_digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": F.when(is_revisit, _record_id("original")),
        "refers_to_target_uri": F.when(is_revisit, F.col("original.url")),
        "refers_to_date": F.when(is_revisit, date),
        "content_type": F.lit("application/http; msgtype=response"),
        "http_head": F.format_string(_HTTP_HEAD, F.length("payload")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    }
    write_warc(
        df.select(*(value.alias(name) for name, value in columns.items())), output_dir
    )


def index_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per archived page, with the size and digest of its full payload.

    Both are computed from the stored payloads. A revisit record takes them, and the ``refers_to``
    page id, from the response it references; they are null if that response is not in the archive.
    """

    def read_records(record_type: str, fields: str) -> DataFrame:
        schema = f"page_id bigint, target_uri string, record_type string, {fields}"
        return read_warc(
            spark, archive_dir, schema, where=F.col("record_type") == record_type
        )

    page_columns = ["page_id", "target_uri", "record_type", "record_id"]
    size = F.length("payload").cast("bigint").alias("payload_bytes")
    records = read_records(RESPONSE, "record_id string, payload binary")
    hashed = select_evaluated_once(
        records, *page_columns, size, F.sha1("payload").alias("sha1")
    )
    responses = staged_table(
        hashed.withColumn("payload_digest", _base32("sha1")).drop("sha1")
    )

    payload_columns = ["payload_bytes", "payload_digest"]
    originals = responses.select(
        "record_id", *payload_columns, F.col("page_id").alias("refers_to")
    )
    revisits = read_records(REVISIT, "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    revisits = lookup(revisits, originals.distinct(), ["record_id"])
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select(
        "page_id", *payload_columns, "record_type", "refers_to", "target_uri"
    )
