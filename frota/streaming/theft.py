"""Streaming upserts into the silver theft table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frota.plans.silver import SILVER_THEFT, THEFT_DAY, clean_theft
from frota.plans.upserts import merge_latest_theft
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Output
from frota.sources.run_log import logged_run
from frota.streaming.batches import (
    FILES_PER_BATCH,
    MicroBatch,
    run_stream_to_table,
    read_table_stream,
)


def merge_theft(batch: MicroBatch) -> None:
    """Upsert a batch into the silver theft table, keeping the latest row per key."""
    merge_latest_theft(batch.lake, batch.rows)


def stream_latest_theft(
    spark: SparkSession,
    arrivals: str,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the silver theft table as bronze theft rows arrive, including late snapshots."""
    with logged_run(spark, output, "stream_latest_theft") as lake:
        cleaned = clean_theft(
            read_table_stream(spark, arrivals, "raw_susep", files_per_batch), run_time
        )
        return run_stream_to_table(lake, SILVER_THEFT, cleaned, merge_theft).drop(
            THEFT_DAY
        )
