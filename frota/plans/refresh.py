"""Layer orchestration: a full refresh from landed data, or a resumable refresh from bronze."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from time import sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.plans import bronze, crosswalk, gold, price_service, silver, theft_pages
from frota.plans.matching import DEFAULT_RULES, MatchRules
from frota.settings import DEFAULT_RUN_TIME
from frota.sources.lake import Lake, CommitMarkers, Output
from frota.sources.landing import read_rows
from frota.sources.run_log import logged_run
from frota.sources.scratch import create_small_dataframe
from frota.sources.snapshots import write_snapshot
from frota.sources.tables import Source, read_table

NAMESPACES = ("bronze", "silver", "gold", "quarantine", "obs")
BRONZE_TABLES = ("raw_fipe", "raw_susep", "raw_seguros")

# Batch folder in the landing zone where a refresh writes its extraction snapshots.
EXTRACTED = "extracted"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A step that overwrites one table. ``build`` takes the commit markers to publish with it."""

    name: str
    table: str
    build: Callable[[CommitMarkers], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The result of a stage.

    ``outcome`` is success, error, not_run (upstream failure) or skipped (already completed).
    """

    stage: Stage
    outcome: str
    attempts: int = 0


def build_layer_stages(
    lake: Lake,
    prices: DataFrame,
    theft: DataFrame,
    quotes: DataFrame,
    run_time: datetime,
) -> list[Stage]:
    """Return the stages that build the three silver tables, then gold from the stored silver."""
    store_theft = partial(silver.store_theft, lake, theft, run_time)
    return [
        Stage(
            "silver_prices",
            silver.SILVER_PRICES,
            partial(silver.store_prices, lake, prices),
        ),
        Stage("silver_theft", silver.SILVER_THEFT, store_theft),
        Stage(
            "silver_quotes",
            silver.SILVER_QUOTES,
            partial(silver.store_quotes, lake, quotes),
        ),
        Stage("vehicle_360", gold.VEHICLE_360, partial(gold.store_gold, lake)),
    ]


def _success_file_path(lake: Lake, marks: CommitMarkers) -> str:
    """Return the path of the empty file that marks a refresh as complete."""
    return f"{lake.root}/_refreshes/{marks['refresh']}"


def run_stages(
    lake: Lake,
    stages: list[Stage],
    retries: int = 3,
    first_pause_s: float = 5,
    resume: bool = True,
) -> list[StageResult]:
    """Run the stages until one fails, skipping those completed by an interrupted refresh.

    Each table is published with its refresh's commit marker, so progress always matches the data.
    Once a stage is rebuilt, so are all downstream stages, since they may read its output.
    """
    marks = {"refresh": lake.marks(stages[0].table).get("refresh")}
    results = []
    if not (resume and marks["refresh"]) or lake.files.exists(
        _success_file_path(lake, marks)
    ):
        marks = {"refresh": uuid.uuid4().hex}
    for stage in stages:
        previous_outcome = results[-1].outcome if results else "skipped"
        if previous_outcome in ("error", "not_run"):
            results.append(StageResult(stage, "not_run"))
        elif previous_outcome == "skipped" and lake.has_marks(stage.table, marks):
            results.append(StageResult(stage, "skipped"))
        else:
            results.append(
                _run_with_retries(lake, stage, marks, retries, first_pause_s)
            )
    if results[-1].outcome in ("success", "skipped"):
        lake.files.publish_bytes(_success_file_path(lake, marks), b"")
    return results


def _run_with_retries(
    lake: Lake, stage: Stage, marks: CommitMarkers, retries: int, backoff_s: float
) -> StageResult:
    """Run a stage, retrying with exponential backoff. Each attempt is recorded in the run log."""
    for retry in range(retries + 1):
        if retry:
            sleep(backoff_s * 2 ** (retry - 1))
        try:
            with logged_run(lake.spark, lake, stage.name):
                stage.build(marks)
        except Exception as error:
            _log.warning(
                "%s failed on try %d: %s", stage.name, retry + 1, type(error).__name__
            )
        else:
            return StageResult(stage, "success", retry + 1)
    return StageResult(stage, "error", retries + 1)


def build_stage_report(lake: Lake, results: list[StageResult]) -> DataFrame:
    """Return each stage's outcome, attempt count and the current row count of its table."""

    def count_rows(table: str) -> int | None:
        return lake.read(table).count() if lake.exists(table) else None

    rows = [
        (r.stage.name, r.outcome, r.attempts, count_rows(r.stage.table))
        for r in results
    ]
    schema = "stage string, outcome string, attempts int, table_rows bigint"
    return create_small_dataframe(lake.spark, rows, schema)


def refresh_layers(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    retries: int = 3,
    first_pause_s: float = 5,
    resume: bool = True,
) -> DataFrame:
    """Rebuild silver and gold from bronze, or ``resume`` an interrupted refresh."""
    lake = Lake.open(spark, output)
    inputs = (read_table(spark, source, name) for name in BRONZE_TABLES)
    stages = build_layer_stages(lake, *inputs, run_time)
    results = run_stages(lake, stages, retries, first_pause_s, resume)
    for result in results:
        if result.outcome == "error":
            message = f"{result.stage.name} failed {result.attempts} times"
            raise RuntimeError(
                f"{message}; see the run log, then run this job again to resume"
            )
    return build_stage_report(lake, results)


def _write_extraction_snapshot(
    lake: Lake,
    feed: bronze.Feed,
    df: DataFrame,
    prefix: str,
    landing: str,
    run_time: datetime,
) -> str:
    """Write extracted rows under a feed's landing folder and return the snapshot name."""
    with_origin = df.withColumnRenamed(df.columns[0], bronze.EXTRACTED_FROM)
    path = write_snapshot(
        with_origin, f"{feed.folder(landing)}/{EXTRACTED}", prefix, run_time
    )
    return path.rpartition("/")[2]


def _load_with_extraction(
    lake: Lake, feed: bronze.Feed, landing: str, new_snapshot: str
) -> None:
    """Load all of a feed's files, keeping only one extraction snapshot per crawl or page.

    Use ``new_snapshot`` if it covers the crawl or page, otherwise the latest snapshot that does.
    Reruns therefore add no duplicates, and rows since purged from the source remain in bronze.
    """
    origin = bronze.EXTRACTED_FROM
    file_name = F.col("origem_arquivo")
    landed = read_rows(
        feed.files(lake.spark, landing), feed.schema[:].add(origin, "string")
    )
    extracted = landed.rows.filter(F.col(origin).isNotNull())
    preferred_file = F.max(F.struct(file_name == new_snapshot, file_name))[
        "origem_arquivo"
    ].alias("origem_arquivo")
    snapshots = extracted.groupBy(origin).agg(preferred_file)
    # Only rows from earlier extractions can be superseded; the rest skip the join and its shuffle.
    always_loaded = F.col(origin).isNull() | (file_name == new_snapshot)
    retained = lookup(
        landed.rows.filter(~always_loaded), snapshots, snapshots.columns, "left_semi"
    )
    lake.replace(feed.quarantine, landed.malformed)
    lake.replace(
        feed.table, landed.rows.filter(always_loaded).union(retained).drop(origin)
    )


def _rebuild_bronze(lake: Lake, source: str, landing: str, run_time: datetime) -> None:
    spark = lake.spark
    lake.create_namespaces(*NAMESPACES)
    with logged_run(spark, lake, "price_extract"):
        df, prefix = (
            price_service.extract_cars(lake, source),
            price_service.SNAPSHOT_PREFIX,
        )
        price_snapshot = _write_extraction_snapshot(
            lake, bronze.PRICES, df, prefix, landing, run_time
        )
    with logged_run(spark, lake, "theft_extract"):
        df, prefix = (
            theft_pages.extract_theft_metrics(lake, source),
            theft_pages.SNAPSHOT_PREFIX,
        )
        theft_snapshot = _write_extraction_snapshot(
            lake, bronze.THEFT, df, prefix, landing, run_time
        )
    with logged_run(spark, lake, "bronze_price_load"):
        _load_with_extraction(lake, bronze.PRICES, landing, price_snapshot)
    with logged_run(spark, lake, "bronze_theft_load"):
        _load_with_extraction(lake, bronze.THEFT, landing, theft_snapshot)
    bronze.bronze_quote_load(spark, landing, lake)


def full_refresh(
    spark: SparkSession,
    source: str,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
) -> DataFrame:
    """Rebuild every layer from landed responses, pages and files, and return the gold table.

    ``source`` contains the response and page tables, plus the ``raw`` folders unless ``landing``
    is set. Every stage is recorded in the run log, and the first failure aborts the refresh.
    """
    lake = Lake.open(spark, output)
    _rebuild_bronze(lake, source, landing or source, run_time)
    inputs = (read_table(spark, lake, name) for name in BRONZE_TABLES)
    for stage in build_layer_stages(lake, *inputs, run_time):
        with logged_run(spark, lake, stage.name):
            stage.build({})
    return lake.read(gold.VEHICLE_360)


def conformed_refresh(
    spark: SparkSession,
    source: str,
    output: Output = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    landing: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
) -> DataFrame:
    """Run a full refresh, then rebuild the name matches, crosswalk and conformed gold table.

    All three are built from the newly refreshed tables, so none is left stale.
    """
    lake = Lake.open(spark, output)
    full_refresh(spark, source, lake, run_time, landing)
    crosswalk.name_crosswalk(spark, lake, lake, rules)
    with logged_run(spark, lake, "conformed_vehicle_360"):
        return crosswalk.write_conformed_gold(lake, rules)
