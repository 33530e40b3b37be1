import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from frota.llm import jobs
from frota.llm.page_archive import archive_pages, index_archive
from frota.llm.warc_records import build_gzip_record
from frota.llm.warc_source import HEADER_SCHEMA, read_warc, write_warc
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import generate_words, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, read_rows, records

PAGE_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]

# Synthetic pages, including a payload that resembles a WARC record and a header injection URL.
EDGE_CASE_PAGES = [
    (1, "https://a.example/", None),
    (2, None, ""),
    (
        3,
        "https://a.example/\r\nWARC-Type: revisit",
        "\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n",
    ),
    (4, "", "é" * 1_500_000),
    (-5, "https://b.example/ü", "<p>x</p>"),
    (-5, "https://b.example/ü", "<p>x</p>"),
    (None, "https://c.example/", "<p>x</p>"),
    (None, "https://d.example/", "alone"),
    *(
        (number, f"https://hot.example/{number}", "<p>hot page</p>")
        for number in range(90, 10, -1)
    ),
]


def brute_force_index(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "")
        ]
        canonical_id = min(
            matching_ids, key=lambda other_id: (other_id is None, other_id)
        )
        is_revisit = len(payload) >= min_bytes and canonical_id != page_id
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def make_warc_record(record_type: str, block: bytes, *headers: str) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_job_matches_brute_force_index(spark, source):
    pages = [tuple(row.values()) for row in read_rows(source, "pages")]
    index_df = jobs.archived_pages(spark, source).select(INDEX_COLUMNS)
    assert_same_rows(index_df, list(brute_force_index(pages)))


@pytest.mark.parametrize("min_bytes", [0, 9])
def test_edge_case_pages_round_trip(either, tmp_path, min_bytes):
    archive_dir = str(tmp_path / "with space")
    pages_df = with_conflicting_columns(
        create_small_dataframe(either, EDGE_CASE_PAGES, PAGE_SCHEMA),
        "payload",
        "record_type",
        "page",
    )
    archive_pages(pages_df, archive_dir, min_revisit_bytes=min_bytes)
    expected = list(brute_force_index(EDGE_CASE_PAGES, min_bytes))
    assert_same_rows(index_archive(either, archive_dir).select(INDEX_COLUMNS), expected)


def test_empty_input_produces_empty_index(spark, tmp_path):
    archive_pages(
        create_small_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "none")
    )
    assert index_archive(spark, str(tmp_path / "none")).collect() == []


def test_archives_are_standard_gzip_and_deduplicate_payloads(spark, tmp_path):
    archive_pages(
        create_small_dataframe(spark, EDGE_CASE_PAGES[8:], PAGE_SCHEMA), str(tmp_path)
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\nWARC-Type: revisit\r\n") == 79
    assert content.count(b"<p>hot page</p>") == 1


@pytest.mark.parametrize("layout", ["plain", "gzip per record", "gzip per file"])
def test_reads_third_party_archives(spark, tmp_path, layout):
    content_type_header = "Content-Type: application/http;\r\n\tmsgtype=response"
    warc_records = [
        make_warc_record("warcinfo", b"software: made up\r\n" * 3000),
        make_warc_record(
            "response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n\r\nbody", content_type_header
        ),
        make_warc_record("request", b""),
        make_warc_record("resource", b"raw\r\n\r\nbytes", "WARC-Target-URI: file:/x"),
    ]
    content = b"".join(
        map(gzip.compress, warc_records)
        if layout == "gzip per record"
        else warc_records
    )
    path = tmp_path / ("a.warc" if layout == "plain" else "a.warc.gz")
    path.write_bytes(gzip.compress(content) if layout == "gzip per file" else content)
    warc_df = read_warc(spark, str(path), where="record_type LIKE 'res%'")
    assert_same_rows(
        warc_df.select("record_type", "target_uri", "payload"),
        [("response", None, b"\r\nbody"), ("resource", "file:/x", b"raw\r\n\r\nbytes")],
    )


def test_filtered_and_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # Corrupt the end of the first record so that decompressing it fails.
    block = " ".join(generate_words(1, 20_000)).encode()
    corrupt_record = (
        build_gzip_record({"WARC-Type": "request"}, block, 4)[:-500] + b"\xff" * 500
    )
    valid_record = build_gzip_record({"WARC-Type": "resource"}, b"ok", 4)
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + valid_record)
    filtered_df = read_warc(spark, str(tmp_path), where="record_type != 'request'")
    assert [row["payload"] for row in records(filtered_df)] == [b"ok"]
    assert read_warc(spark, str(tmp_path), HEADER_SCHEMA).count() == 2
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_predicate_pushdown_matches_sql_semantics(spark, tmp_path):
    schema = "record_type string, target_uri string, depth bigint"
    input_df = create_small_dataframe(
        spark, [("a", "x.org", 1), ("b", None, 2), ("c", "y.net", None)], schema
    )
    write_warc(input_df, str(tmp_path))
    for predicate in [
        "depth >= 2",
        "target_uri IS NULL",
        "record_type IN ('a', 'c') AND target_uri LIKE '%.net'",
        "NOT target_uri LIKE '%or%'",
        "depth NOT IN (1, 5)",
        "NOT depth <=> 1",
    ]:
        warc_df = read_warc(spark, str(tmp_path), schema, where=predicate)
        assert not re.search(
            r"Filter .*(record_type|target_uri|depth)", executed_plan(warc_df)
        )
        assert_same_rows(warc_df, input_df.filter(predicate))


def test_splits_files_and_ignores_uncommitted_task_output(spark, tmp_path):
    payload = (
        F.repeat(F.md5(F.col("id").cast("string")), 20).cast("binary").alias("payload")
    )
    input_df = spark.range(0, 400, 1, 1).select(
        F.lit("resource").alias("record_type"), payload
    )
    write_warc(input_df, str(tmp_path), fileBytes=30_000)
    [first_file, _] = tmp_path.glob("*.warc.gz")
    (tmp_path / "lost.draft").write_bytes(first_file.read_bytes()[:-9])
    warc_df = read_warc(
        spark, str(tmp_path), "record_type string, payload binary", splitBytes=9_000
    )
    assert warc_df.select(F.spark_partition_id()).distinct().count() >= 6
    assert_same_rows(warc_df, input_df)


@pytest.mark.parametrize(("pushed", "count"), [("true", 4), ("depth < 9", 3)])
def test_dataframe_can_be_reused_with_different_filters_in_one_query(
    spark, tmp_path, pushed, count
):
    schema = "record_type string, depth bigint"
    write_warc(
        create_small_dataframe(spark, [("a", 1), ("b", 2), ("c", 2), ("d", 9)], schema),
        str(tmp_path),
    )
    warc_df = read_warc(spark, str(tmp_path), schema, where=pushed)
    a_df, b_df, c_df = (
        warc_df.filter(F.col("record_type") == record_type) for record_type in "abc"
    )
    assert_same_rows(a_df.union(b_df), [("a", 1), ("b", 2)])
    assert_same_rows(b_df.join(c_df.toDF("other", "depth"), "depth"), [(2, "b", "c")])
    assert warc_df.count() == count
