"""Default values and session-level size thresholds that select each job's large-data strategy."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# Results never depend on the system clock, so runs are reproducible. Jobs that need a run time
# take it as an argument with this default; the CLI passes the current time instead.
DEFAULT_RUN_TIME = datetime(2025, 12, 1, tzinfo=UTC)


@dataclass(frozen=True)
class TuningSetting:
    """An integer session setting that affects the execution strategy, never the result."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Keys with more rows than this are salted in joins and sliced for ranking or ordered scans.
ROWS_PER_TASK = TuningSetting("spark.frota.rowsPerTask", 250_000)

# Groups with more name pairs than this value squared are searched in tiles.
NAMES_PER_TILE = TuningSetting("spark.frota.namesPerTile", 2_000)

# Approximate cost of joining and scoring a name pair, measured in bound computations. Used to
# choose the cheaper strategy for each name.
BOUNDS_PER_SCORE = TuningSetting("spark.frota.boundsPerScore", 30)

# MinHash buckets with more texts than this are split before candidate pairs are generated.
TEXTS_PER_BUCKET = TuningSetting("spark.frota.textsPerBucket", 500)

# Inputs below this size are not worth an extra pass to detect hot keys.
SMALL_INPUT_BYTES = TuningSetting("spark.frota.smallInputBytes", 16 * 1024 * 1024)

# Maximum number of month labels in a filter; above this, every row's label is parsed.
MONTH_LABELS = TuningSetting("spark.frota.monthLabels", 2_000)

# CSV files above this size are read in splits instead of whole.
WHOLE_FILE_BYTES = TuningSetting("spark.frota.wholeFileBytes", 32 * 1024 * 1024)

# Least-squares fits with more levels than this use an iterative solver instead of a dense matrix.
DENSE_LEVELS = TuningSetting("spark.frota.denseLevels", 500)

# Bucket size for tables updated by streams; each micro-batch rewrites only the affected buckets.
BUCKET_BYTES = TuningSetting("spark.frota.bucketBytes", 1024 * 1024 * 1024)

# Number of streaming appends after which a table's partial results are merged.
APPENDS_PER_MERGE = TuningSetting("spark.frota.appendsPerMerge", 100)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
