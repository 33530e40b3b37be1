"""Top-N selection per group and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so each task sends at
    most ``n`` rows per group, regardless of skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_n_with_tolerance(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    tie_break: Sequence[str],
    n: int,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return each group's top ``n`` rows by ``value``, ranked in the ``place`` column.

    Adjacent values within ``tolerance`` count as ties. Only rows above or within the tolerance of
    the exact top-N cutoff are compared, and at most ``n`` per distinct value. Keys must not be
    null.
    """
    df = df.withColumn("_value", value)
    exact_top = top_n_per_group(df, keys, [F.desc("_value"), *tie_break], n)
    cutoffs = exact_top.groupBy(*keys).agg(
        (F.min("_value") - tolerance).alias("_lowest")
    )
    candidates = (
        df.join(cutoffs, list(keys)).filter("_value >= _lowest").drop("_lowest")
    )
    candidates = top_n_per_group(candidates, [*keys, "_value"], tie_break, n)
    window = Window.partitionBy(*keys).orderBy(F.desc("_value"))
    gaps = candidates.withColumn(
        "_step", F.lag("_value").over(window) - F.col("_value") > tolerance
    )
    tie_groups = gaps.withColumn("_level", F.count_if("_step").over(window))
    ranked = top_n_per_group(tie_groups, keys, ["_level", *tie_break], n)
    return ranked.drop("_value", "_step", "_level")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row for each key, breaking ties by ``tie_break`` ascending, nulls last."""
    return first_per_key(
        df, keys, [F.desc(time_col), *map(F.asc_nulls_last, tie_break)]
    )
