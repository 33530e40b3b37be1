"""Bronze layer: load landed CSV files into tables, preserving raw values and recording lineage."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frota.schemas import PRICE_SNAPSHOT, QUOTE_FILE, THEFT_FILE, THEFT_SNAPSHOT
from frota.sources.lake import Lake, Output
from frota.sources.landing import list_files, get_latest_snapshot, read_rows
from frota.sources.run_log import logged_run


@dataclass(frozen=True)
class Feed:
    """A CSV source with its landing path, schema and target tables."""

    name: str
    schema: StructType

    @property
    def path(self) -> str:
        return f"raw/{self.name}"

    def folder(self, landing: str) -> str:
        return f"{landing}/{self.path}"

    def files(self, spark: SparkSession, landing: str) -> DataFrame:
        return list_files(spark, landing, self.path)

    def owns_file(self) -> Column:
        return F.col("file_path").startswith(f"{self.path}/")

    @property
    def table(self) -> str:
        return f"bronze.raw_{self.name}"

    @property
    def quarantine(self) -> str:
        return f"quarantine.malformed_{self.name}"


PRICES = Feed("fipe", PRICE_SNAPSHOT)
THEFT = Feed("susep", THEFT_FILE)
QUOTES = Feed("seguros", QUOTE_FILE)
FEEDS = (PRICES, THEFT, QUOTES)

# Lineage column in refresh snapshots that identifies each row's source crawl or page.
EXTRACTED_FROM = "extracted_from"


def load_feed(lake: Lake, feed: Feed, landing: str) -> DataFrame:
    """Overwrite a feed's bronze and quarantine tables from its files; return the bronze table."""
    parsed = read_rows(feed.files(lake.spark, landing), feed.schema)
    lake.replace(feed.quarantine, parsed.malformed)
    return lake.replace(feed.table, parsed.rows)


def bronze_price_load(
    spark: SparkSession, landing: str, output: Output = None
) -> DataFrame:
    """Reload the bronze price table from every CSV file under ``<landing>/raw/fipe``."""
    with logged_run(spark, output, "bronze_price_load") as lake:
        return load_feed(lake, PRICES, landing)


def bronze_theft_load(
    spark: SparkSession, landing: str, output: Output = None
) -> DataFrame:
    """Reload the bronze theft table from the snapshots and dumps under ``<landing>/raw/susep``."""
    with logged_run(spark, output, "bronze_theft_load") as lake:
        return load_feed(lake, THEFT, landing)


def bronze_quote_load(
    spark: SparkSession, landing: str, output: Output = None
) -> DataFrame:
    """Reload the bronze quote table from manually created files under ``<landing>/raw/seguros``."""
    with logged_run(spark, output, "bronze_quote_load") as lake:
        return load_feed(lake, QUOTES, landing)


def latest_price_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """Read the latest landed price snapshot without opening any other file."""
    files = get_latest_snapshot(PRICES.files(spark, landing))
    return read_rows(files, PRICE_SNAPSHOT).rows.drop("data_ingestao")


def latest_theft_snapshot(spark: SparkSession, landing: str) -> DataFrame:
    """Read the latest normalized theft snapshot without opening any other file."""
    files = get_latest_snapshot(THEFT.files(spark, landing), "susep_normalizado_")
    return read_rows(files, THEFT_SNAPSHOT).rows.drop("data_ingestao")
