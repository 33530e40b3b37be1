"""Size estimation and repartitioning for scans whose file layout limits parallelism."""

from pyspark.sql import DataFrame

_MIB = 1024 * 1024

# By default Spark creates one split per core, with the split size clamped to this range.
_SMALLEST_SPLIT = 4 * _MIB
_LARGEST_SPLIT = 128 * _MIB


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the on-disk size for a scan) without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_parallelism(df: DataFrame, split_fraction: float = 1) -> DataFrame:
    """Repartition a scan before expensive work, but only if it would leave most cores idle.

    ``split_fraction`` is the fraction of the scan's splits that contain relevant rows.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(df)
    num_splits = min(size / _SMALLEST_SPLIT, max(cores, size / _LARGEST_SPLIT))
    is_trivial = size * split_fraction < _MIB / 4
    return (
        df
        if is_trivial or num_splits * split_fraction > cores / 2
        else df.repartition(cores)
    )
