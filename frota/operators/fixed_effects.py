"""Two-way fixed effects by least squares: ``value = group effect + level effect``.

For any given level effects, the optimal group effect is the group's mean residual. Substituting it
leaves a linear system in the level effects alone. The solution with the minimum row-weighted norm
has zero mean within each connected component of levels, where shared groups connect levels.

With few levels, tasks accumulate the system matrix in a single pass. With many, a matrix-free
conjugate gradient solver computes the matrix-vector products through joins.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import DENSE_LEVELS
from frota.sources.scratch import checkpoint, create_small_dataframe, staged_table

_NULL_EIGENVALUE = 1e-13
_TOLERANCE = 1e-12
_MAX_STEPS = 10_000


def level_effects(
    df: DataFrame, group_col: str, level_col: str, value: Column
) -> DataFrame:
    """Return each ``level`` with its row count (``rows``) and estimated ``effect``.

    ``level_col`` must contain non-null strings.
    """
    cells = df.groupBy(F.col(group_col).alias("group"), F.col(level_col).alias("level"))
    cells = staged_table(
        cells.agg(F.count("*").alias("rows"), F.avg(value).alias("mean"))
    )
    limit = DENSE_LEVELS.get(df.sparkSession)
    sizes = cells.groupBy("level").agg(F.sum("rows")).take(limit + 1)
    return (
        _solve_directly(cells, sorted(sizes))
        if 0 < len(sizes) <= limit
        else _solve_iteratively(cells)
    )


def _solve_directly(cells: DataFrame, sizes: list[tuple[str, int]]) -> DataFrame:
    levels, counts = zip(*sizes, strict=True)

    def accumulate_system(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Sum the within-group weights of each level pair, with the right-hand side as the last row."""
        total = np.zeros((len(levels) + 1, len(levels)))
        for batch in batches:
            members = batch["members"]
            cell_levels, cell_counts, cell_means = members.flatten().flatten()
            cell_indices = members.value_parent_indices(), pc.index_in(
                cell_levels, pa.array(levels)
            )
            weights, means = np.zeros((2, len(batch), len(levels)))
            weights[cell_indices], means[cell_indices] = cell_counts, cell_means
            shares = weights / weights.sum(axis=1, keepdims=True)
            total[:-1] += shares.T @ weights
            group_means = (shares * means).sum(axis=1, keepdims=True)
            total[-1] += (weights * (means - group_means)).sum(axis=0)
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            [flat_indices, total.flat[flat_indices]], ["place", "value"]
        )

    # collect_list is bounded: a group has at most one cell per level, and the level count was checked.
    groups = cells.groupBy("group").agg(
        F.collect_list(F.struct("level", "rows", "mean"))
    )
    partials = groups.toDF("group", "members").mapInArrow(
        accumulate_system, "place bigint, value double"
    )
    system = np.zeros((len(levels) + 1, len(levels)))
    for flat_index, value in partials.groupBy("place").sum("value").collect():
        system.flat[flat_index] = value

    adjacency = system[:-1]
    scale = 1 / np.sqrt(counts)
    np.fill_diagonal(adjacency, 0)
    eigvals, eigvecs = np.linalg.eigh(
        (np.diag(adjacency.sum(axis=1)) - adjacency) * np.outer(scale, scale)
    )
    eigvecs = eigvecs[:, eigvals > _NULL_EIGENVALUE]
    eigvals = eigvals[eigvals > _NULL_EIGENVALUE]
    effects = scale * (eigvecs @ (eigvecs.T @ (scale * system[-1]) / eigvals))
    rows = zip(levels, counts, effects.tolist(), strict=True)
    return create_small_dataframe(
        cells.sparkSession, rows, "level string, rows bigint, effect double"
    )


def _solve_iteratively(cells: DataFrame) -> DataFrame:
    def weighted_sum(df: DataFrame, value: Column) -> float:
        return df.agg(F.sum(F.col("rows") * value)).first()[0] or 0.0

    def apply_matrix(state: DataFrame) -> DataFrame:
        directions = state.select("level", F.col("direction").alias("mean"))
        product = _mean_group_deviation(
            lookup(cells.drop("mean"), directions, ["level"], "inner"), "change"
        )
        return checkpoint(state.join(product.drop("rows"), "level"))

    residual = F.col("error")
    direction = F.col("direction")
    state = checkpoint(_mean_group_deviation(cells, "error"))
    state = state.withColumns({"effect": F.lit(0.0), "direction": residual})
    sq_norm = weighted_sum(state, residual**2)
    threshold = weighted_sum(state, F.lit(_TOLERANCE**2))
    for _ in range(_MAX_STEPS):
        if sq_norm <= threshold:
            return state.select("level", "rows", "effect")
        state = apply_matrix(state)
        step = sq_norm / weighted_sum(state, direction * F.col("change"))
        state = state.withColumns(
            {
                "effect": F.col("effect") + step * direction,
                "error": residual - step * F.col("change"),
            }
        )
        prev_sq_norm = sq_norm
        sq_norm = weighted_sum(state, residual**2)
        state = state.withColumn(
            "direction", residual + sq_norm / prev_sq_norm * direction
        ).drop("change")
    raise ArithmeticError(f"the effects did not settle within {_MAX_STEPS} steps")


def _mean_group_deviation(cells: DataFrame, output_col: str) -> DataFrame:
    """Return each level's row-weighted average deviation of cell means from their group means."""

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("rows") * value) / F.sum("rows")

    group_means = cells.groupBy("group").agg(
        weighted_mean(F.col("mean")).alias("group_mean")
    )
    by_level = lookup(cells, group_means, ["group"], "inner", nulls_match=True).groupBy(
        "level"
    )
    deviation = weighted_mean(F.col("mean") - F.col("group_mean"))
    return by_level.agg(deviation.alias(output_col), F.sum("rows").alias("rows"))
