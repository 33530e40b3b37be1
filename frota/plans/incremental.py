"""Scheduled incremental refresh: process only added, modified or deleted files.

Rows keep their ``file_path``, and a ledger tracks the loaded files. A run first marks changed
files as pending in the ledger and clears the flag once every layer is updated. A later run treats
pending files as changed and deletes any of their existing rows before reloading them, so retries
are idempotent regardless of where a run failed.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.dates import utc_date
from frota.operators.merge import get_partition_values
from frota.operators.projection import conform_to_schema
from frota.plans import gold, silver
from frota.plans.bronze import FEEDS, PRICES, QUOTES, THEFT, Feed
from frota.plans.upserts import merge_latest_theft
from frota.schemas import INPUT_TABLES
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, Output
from frota.sources.landing import find_csv_files, read_rows
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint

LEDGER = "obs.loaded_files"

# Bronze is partitioned by file modification week to limit how much data is rewritten when a
# file is deleted.
WEEK = "semana_arquivo"

_INCREMENTAL_MARKERS = {"incremental": 1}
_SILVER_TABLES = {
    PRICES: silver.SILVER_PRICES,
    THEFT: silver.SILVER_THEFT,
    QUOTES: silver.SILVER_QUOTES,
}
_FILE_VERSION_COLUMNS = ["file_path", "modified_at", "length"]


def _week_start(timestamp_col: str) -> Column:
    return F.trunc(utc_date(F.col(timestamp_col)), "week")


@dataclass(frozen=True)
class _FeedChange:
    """A feed's change set: files to load and stale files whose stored rows must be deleted."""

    lake: Lake
    fresh: DataFrame
    stale: DataFrame | None
    starts_over: bool

    def apply(self, table: str, df: DataFrame, partition_by: str = WEEK) -> None:
        """Append ``df``, rewriting only the partitions that contain rows from stale files.

        A full refresh overwrites the whole table.
        """
        if partition_by == WEEK:
            df = df.withColumn(WEEK, _week_start("data_ingestao"))
        if self.starts_over:
            self.lake.replace(table, df, partition_by, _INCREMENTAL_MARKERS)
            return
        stale_partitions = []
        if self.stale is not None:
            existing = self.lake.read(table)
            if partition_by == WEEK:
                weeks = get_partition_values(
                    self.stale.withColumn(WEEK, _week_start("modified_at")), WEEK
                )
                existing = self.lake.read_partitions(table, weeks)
            stale_partitions = get_partition_values(
                existing.join(self.stale, "file_path", "left_semi"), partition_by
            )
            partition_rows = self.lake.read_partitions(table, stale_partitions)
            df = df.unionByName(
                partition_rows.join(self.stale, "file_path", "left_anti")
            )
        self.lake.replace_partitions(table, df, partition_by, stale_partitions)


def _apply_change_to_silver(
    change: _FeedChange, feed: Feed, df: DataFrame, run_time: datetime
) -> None:
    lake = change.lake
    schema = INPUT_TABLES[f"raw_{feed.name}"]
    df = conform_to_schema(df, schema[:].add("file_path", "string"))
    if feed is PRICES:
        change.apply(
            _SILVER_TABLES[feed],
            silver.clean_prices(df, "file_path"),
            "data_referencia",
        )
    elif feed is QUOTES:
        change.apply(
            _SILVER_TABLES[feed], silver.clean_quotes_without_pii(df, "file_path")
        )
    elif change.starts_over:
        silver.store_theft(lake, df, run_time, _INCREMENTAL_MARKERS)
    elif change.stale is None:
        merge_latest_theft(lake, silver.clean_theft(df, run_time))
    else:
        # Records that a stale file had superseded can only be recovered from the bronze table.
        merge_latest_theft(
            lake, silver.clean_theft(lake.read(feed.table), run_time), is_all=True
        )


def incremental_refresh(
    spark: SparkSession,
    landing: str,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Update bronze and silver for added, modified and deleted files, and return the gold table.

    A file is considered modified if its modification time or size differs. No table is written if
    nothing changed. If another job has rebuilt one of the tables, a full refresh reloads all files.
    """
    with logged_run(spark, output, "discover_files") as lake:
        tables = [
            LEDGER,
            *(
                name
                for f in FEEDS
                for name in (f.table, f.quarantine, _SILVER_TABLES[f])
            ),
        ]
        full_refresh = not all(
            lake.has_marks(table, _INCREMENTAL_MARKERS) for table in tables
        )
        files = find_csv_files(spark, landing, *(feed.path for feed in FEEDS))
        current_files = files.select(
            *_FILE_VERSION_COLUMNS, F.lit(False).alias("pending")
        )
        ledger = current_files.limit(0) if full_refresh else lake.read(LEDGER)
        files_to_load = checkpoint(
            files.join(ledger.filter("NOT pending"), _FILE_VERSION_COLUMNS, "left_anti")
        )
        stale_files = checkpoint(
            ledger.join(current_files, current_files.columns, "left_anti").select(
                _FILE_VERSION_COLUMNS
            )
        )
        pending = (
            stale_files.union(files_to_load.select(_FILE_VERSION_COLUMNS))
            .distinct()
            .withColumn("pending", F.lit(True))
        )
        changed_feeds = [
            f
            for f in FEEDS
            if full_refresh or not pending.filter(f.owns_file()).isEmpty()
        ]
        if changed_feeds:
            # Omit the ledger's marker until a full refresh completes, so a failed one is rerun.
            markers = {} if full_refresh else _INCREMENTAL_MARKERS
            lake.replace(
                LEDGER, ledger.intersect(current_files).union(pending), marks=markers
            )

    for feed in changed_feeds:
        feed_stale_files = stale_files.filter(feed.owns_file())
        feed_stale_files = None if feed_stale_files.isEmpty() else feed_stale_files
        change = _FeedChange(
            lake, files_to_load.filter(feed.owns_file()), feed_stale_files, full_refresh
        )
        with logged_run(spark, lake, f"update_bronze_{feed.name}"):
            parsed = read_rows(change.fresh, feed.schema)
            change.apply(feed.quarantine, parsed.malformed)
            change.apply(feed.table, parsed.rows_by_file)
        with logged_run(spark, lake, f"update_silver_{feed.name}"):
            _apply_change_to_silver(change, feed, parsed.rows_by_file, run_time)
    if changed_feeds or not lake.has_marks(gold.VEHICLE_360, _INCREMENTAL_MARKERS):
        with logged_run(spark, lake, "vehicle_360"):
            gold.store_gold(lake, _INCREMENTAL_MARKERS)
            lake.replace(LEDGER, current_files, marks=_INCREMENTAL_MARKERS)
    return lake.read(gold.VEHICLE_360)
