"""Streaming price jobs: landing files to bronze, and bronze rows to the gold table."""

from datetime import date, datetime
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from frota.plans import gold
from frota.plans.bronze import PRICES
from frota.plans.insurance import insurance_stats
from frota.plans.price_months import PriceMonths
from frota.plans.silver import read_theft
from frota.schemas import LINEAGE
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.filesystem import escape_glob
from frota.sources.lake import Lake, Output
from frota.sources.landing import find_csv_files, read_rows
from frota.sources.listing import FILES_SCHEMA
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, staged_table
from frota.sources.tables import Source
from frota.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_stream_to_table,
    read_file_stream,
    read_table_stream,
)


def append_price_files(batch: MicroBatch) -> None:
    """Append a batch of landing files to bronze and quarantine their malformed records."""
    parsed = read_rows(batch.rows, PRICES.schema)
    for table, df in (
        (PRICES.quarantine, parsed.malformed),
        (PRICES.table, parsed.rows),
    ):
        if batch.is_new_to(table):
            batch.lake.append(table, df, batch.marks)


def _read_landing_stream(lake: Lake, landing: str, files_per_batch: int) -> DataFrame:
    """Return a stream listing the price files in the landing zone, regardless of name or age.

    Spark's file source would skip some of them, so new files are recorded in manifests and the
    stream reads those instead.
    """
    spark = lake.spark
    manifest_dir = f"{lake.path(PRICES.table)}/_announced/files"
    lake.files.make_folder(manifest_dir)
    known_files = spark.read.schema(FILES_SCHEMA).parquet(escape_glob(manifest_dir))
    landing_files = find_csv_files(spark, landing, PRICES.path)
    new_files = checkpoint(landing_files.join(known_files, "file_path", "left_anti"))
    if num_batches := ceil(new_files.count() / files_per_batch):
        new_files.repartition(num_batches).write.mode("append").parquet(manifest_dir)
    return read_file_stream(spark, manifest_dir, FILES_SCHEMA, files_per_batch=1)


def stream_price_ingest(
    spark: SparkSession,
    landing: str,
    output: Output = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each new CSV file under ``<landing>/raw/fipe`` to bronze exactly once.

    Streaming and full reloads cannot share a bronze table, because the stream only tracks the
    files it processed itself.
    """
    with logged_run(spark, output, "stream_price_ingest") as lake:
        if lake.exists(PRICES.table) and "batch" not in lake.marks(PRICES.table):
            raise ValueError(
                f"{PRICES.table} was reloaded, so streaming would repeat its files"
            )
        files = _read_landing_stream(lake, landing, files_per_batch)
        return run_stream_to_table(lake, PRICES.table, files, append_price_files)


def _get_published_month(batch: MicroBatch) -> date | None:
    """Return the month the stream last published, if any.

    The month is stored in a commit marker because it may have no priced rows. Only the stream's
    first batch may replace a table built by another job; later batches raise ``ValueError``.
    """
    if month_marker := batch.lake.marks(gold.VEHICLE_360).get("month"):
        return date.fromisoformat(month_marker)
    if batch.marks["batch"] > 0:
        raise ValueError(
            f"{gold.VEHICLE_360} was rebuilt by another job since the stream began"
        )
    return None


def publish_latest_month(theft: DataFrame, stats: DataFrame, batch: MicroBatch) -> None:
    """Append rows for the published month, or overwrite the table if the batch has a newer one."""
    if not batch.is_new_to(gold.VEHICLE_360):
        return
    published_month = _get_published_month(batch)
    price_months = PriceMonths(batch.rows)
    month = max([published_month or date.min, *price_months.latest()])
    prices = gold.cast_prices_for_month(
        batch.rows.filter(price_months.is_of([month])), month
    )
    enriched = gold.enrich_vehicles(
        gold.get_priced_vehicles(prices), theft, stats, gold.hot_names(prices)
    )
    write = batch.lake.append if month == published_month else batch.lake.replace
    write(gold.VEHICLE_360, enriched, marks={**batch.marks, "month": str(month)})


def stream_vehicle_360(
    spark: SparkSession,
    arrivals: str,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the gold table as bronze price rows arrive; readers never see a mix of months.

    Theft data and quotes are a snapshot of ``source`` taken at the start of the run.
    """
    with logged_run(spark, output, "stream_vehicle_360") as lake:
        theft = staged_table(read_theft(spark, source, run_time))
        stats = staged_table(insurance_stats(spark, source))
        prices = read_table_stream(spark, arrivals, "raw_fipe", files_per_batch)
        publish = partial(publish_latest_month, theft, stats)
        return run_stream_to_table(
            lake, gold.VEHICLE_360, prices.drop(*LINEAGE.names), publish
        )
