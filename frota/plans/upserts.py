"""Incremental upserts of newly landed files into existing tables, avoiding a full reload."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frota.operators.merge import upsert_if_newer, write_changed_partitions
from frota.plans.bronze import PRICES, THEFT, Feed
from frota.plans.prices import (
    VEHICLE_MONTH_KEYS,
    monthly_prices,
    deduplicate_monthly_prices,
)
from frota.plans.silver import (
    SILVER_THEFT,
    THEFT_DAY,
    clean_theft,
    get_latest_theft,
    with_theft_day,
)
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, Output
from frota.sources.landing import read_rows
from frota.sources.run_log import logged_run
from frota.sources.scratch import staged_table
from frota.sources.tables import Source

MONTHLY_PRICES = "silver.monthly_prices"


def _read_landed_rows(lake: Lake, landing: str, feed: Feed) -> DataFrame:
    """Read the landed files, quarantining each file's malformed records only once."""
    landed = read_rows(feed.files(lake.spark, landing), feed.schema)
    malformed = landed.malformed
    quarantine_table = f"{feed.quarantine}_deliveries"
    if lake.exists(quarantine_table):
        quarantined = (
            lake.read(quarantine_table).select("file_path", "data_ingestao").distinct()
        )
        malformed = malformed.join(
            quarantined, quarantined.columns, "left_anti"
        ).select(malformed.columns)
    lake.append(quarantine_table, malformed)
    return landed.rows


def merge_latest_theft(lake: Lake, cleaned: DataFrame, is_all: bool = False) -> None:
    """Upsert cleaned theft rows into the silver table, or replace its contents if ``is_all``.

    The merge is idempotent: replaying the same rows selects the same latest row for each key.
    """
    incoming = with_theft_day(get_latest_theft(cleaned))
    if not lake.exists(SILVER_THEFT):
        lake.replace(SILVER_THEFT, incoming, THEFT_DAY)
        return
    existing = lake.read(SILVER_THEFT)
    latest = incoming
    if not is_all:
        incoming = staged_table(incoming)
        existing = staged_table(existing.join(incoming, "chave_join", "left_semi"))
        latest = get_latest_theft(incoming.unionByName(existing))
    write_changed_partitions(
        lake, SILVER_THEFT, existing, latest, ["chave_join"], THEFT_DAY
    )


def store_monthly_prices(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the full monthly price history, partitioned by month, for later upserts."""
    with logged_run(spark, output, "store_monthly_prices") as lake:
        return lake.replace(
            MONTHLY_PRICES, monthly_prices(spark, source), "data_referencia"
        )


def price_upsert(spark: SparkSession, landing: str, output: Lake | str) -> DataFrame:
    """Upsert landed price files into the monthly prices, keeping the latest ingested row per key.

    Unchanged month partitions are not rewritten.
    """
    with logged_run(spark, output, "price_upsert") as lake:
        incoming = deduplicate_monthly_prices(_read_landed_rows(lake, landing, PRICES))
        return upsert_if_newer(
            lake,
            MONTHLY_PRICES,
            incoming,
            VEHICLE_MONTH_KEYS,
            "data_ingestao",
            "data_referencia",
        )


def theft_upsert(
    spark: SparkSession,
    landing: str,
    output: Lake | str,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert landed theft snapshots into the silver table, keeping the latest extraction per key.

    An updated model is removed from its previous date partition in the same operation.
    """
    with logged_run(spark, output, "theft_upsert") as lake:
        cleaned = clean_theft(_read_landed_rows(lake, landing, THEFT), run_time)
        latest = with_theft_day(get_latest_theft(cleaned))
        merged = upsert_if_newer(
            lake, SILVER_THEFT, latest, ["chave_join"], "data_extracao", THEFT_DAY
        )
        return merged.drop(THEFT_DAY)
