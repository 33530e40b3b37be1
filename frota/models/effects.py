"""Regression on high-cardinality categorical features using grouped means and joins.

There can be as many models and families as there are rows, so their estimates stay in DataFrames
and are never collected into a vector. Small groups have unreliable means, so each mean is shrunk
towards a prior estimate, weighted as ``prior_weight`` pseudo-observations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.sources.scratch import staged_table

_QUANTIZATION_STEP = 2.0**-20


def stable_sum(value: Column) -> Column:
    """Sum independently of row order by rounding to multiples of 2**-20, which add exactly."""
    return F.sum(F.rint(value / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


def fit_nested_means(
    df: DataFrame, levels: Sequence[str], target: Column, prior_weight: float
) -> DataFrame:
    """Fit a smoothed mean ``estimate`` at each hierarchy ``depth``; depth 0 is the global mean."""
    leaf_totals = df.groupBy(*levels).agg(
        F.count("*").alias("rows"), stable_sum(target).alias("total")
    )
    totals = staged_table(
        leaf_totals.rollup(*levels).agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            *(F.sum(name).alias(name) for name in ("rows", "total")),
        )
    )
    global_mean = totals.filter("depth = 0").withColumn(
        "estimate", F.col("total") / F.col("rows")
    )
    smoothed = (F.col("total") + prior_weight * F.col("estimate")) / (
        F.col("rows") + prior_weight
    )
    depth_means = [global_mean]
    for depth in range(1, len(levels) + 1):
        groups = totals.filter(F.col("depth") == depth)
        groups = _with_estimate(groups, depth_means[-1], levels[: depth - 1])
        depth_means.append(groups.withColumn("estimate", smoothed))
    return reduce(DataFrame.unionByName, depth_means).select(
        "depth", *levels, "rows", "estimate"
    )


def with_nested_mean(
    df: DataFrame, means: DataFrame, levels: Sequence[str], hot_keys: Sequence = ()
) -> DataFrame:
    """Add the ``estimate`` of the most specific matching group, or 0 if no means were fitted.

    ``hot_keys`` lists the skewed values of the first level, which are salted in the joins.
    """
    df = df.withColumn("_wider", F.lit(0.0))
    for depth in range(len(levels) + 1):
        df = _with_estimate(
            df, means.filter(F.col("depth") == depth), levels[:depth], hot_keys
        )
        df = df.withColumn("_wider", F.coalesce("estimate", "_wider")).drop("estimate")
    return df.withColumnRenamed("_wider", "estimate")


def with_fitted_mean(
    df: DataFrame, means: DataFrame, levels: Sequence[str], hot_keys: Sequence = ()
) -> DataFrame:
    """Add the same estimate as ``with_nested_mean`` in one join. Only valid for training rows."""
    return _with_estimate(
        df, means.filter(F.col("depth") == len(levels)), levels, hot_keys
    )


def _with_estimate(
    df: DataFrame, means: DataFrame, join_keys: Sequence[str], hot_keys: Sequence = ()
) -> DataFrame:
    if not join_keys:
        return df.withColumn("estimate", means.select(F.max("estimate")).scalar())
    return lookup(
        df,
        means.select(*join_keys, "estimate"),
        join_keys,
        nulls_match=True,
        hot=hot_keys,
    )


def fit_factors(
    df: DataFrame, factors: Sequence[str], residual: Column, prior_weight: float
) -> DataFrame:
    """Fit the ``effect`` on the residual of each ``level`` of independent factors in one pass."""
    levels = [F.col(factor).cast("string") for factor in factors]
    groups = df.select(*levels, residual.alias("residual")).groupBy(*factors)
    groups = groups.agg(
        F.count("*").alias("rows"), stable_sum(F.col("residual")).alias("total")
    )
    by_level = groups.unpivot(["rows", "total"], list(factors), "factor", "level")
    return by_level.groupBy("factor", "level").agg(
        F.sum("rows").alias("rows"),
        (F.sum("total") / (F.sum("rows") + prior_weight)).alias("effect"),
    )


def add_factor_effects(
    df: DataFrame, effects: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Add each factor's effect to ``estimate``. Unseen levels contribute 0."""
    for factor in factors:
        factor_effects = effects.filter(F.col("factor") == factor).select(
            "level", "effect"
        )
        df = df.withColumn("level", F.col(factor).cast("string"))
        df = lookup(df, factor_effects, ["level"], nulls_match=True)
        df = df.withColumn("estimate", F.col("estimate") + F.zeroifnull("effect"))
        df = df.drop("level", "effect")
    return df
