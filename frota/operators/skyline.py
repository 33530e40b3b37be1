"""Skyline (Pareto front): the non-dominated rows of each group (Börzsönyi et al., 2001).

A point that is dominated within any partition of its group is also dominated in the whole group.
Groups are therefore pruned per partition over repeated passes, and only the few remaining
candidates are compared with the whole group, in tiles.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import ROWS_PER_TASK
from frota.sources.scratch import checkpoint

# Each tile compares this many candidates with one task-sized partition of the points.
_CANDIDATES_PER_TILE = 1_000


def _count_partitions(
    points: DataFrame, keys: Sequence[str], size: int, name: str
) -> DataFrame:
    return points.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias(name))


def _find_skyline_candidates(
    points: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Return a superset of the skyline, pruning until a pass no longer halves the point count."""

    def compute_local_skyline(partition: pa.Table) -> pa.Table:
        values = np.array(partition["point"].to_pylist())
        remaining = np.lexsort(values.T)
        non_dominated = []
        while len(remaining):
            non_dominated.append(remaining[0])
            remaining = remaining[
                (values[remaining] < values[remaining[0]]).any(axis=1)
            ]
        return partition.take(non_dominated).drop_columns("part")

    previous_count, count = np.inf, points.count()
    while previous_count > size and 2 * count <= previous_count:
        joined = lookup(
            points,
            _count_partitions(points, keys, size, "parts"),
            keys,
            nulls_match=True,
        )
        partition_id = F.pmod(F.xxhash64(F.lit(count), "point"), "parts")
        partitions = (
            joined.withColumn("part", partition_id).drop("parts").groupBy(*keys, "part")
        )
        points = checkpoint(
            partitions.applyInArrow(compute_local_skyline, points.schema)
        )
        previous_count, count = count, points.count()
    return points


def compute_skyline(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Return each group's non-dominated rows, with ``competitors`` and ``beaten`` counts.

    A row dominates another if it is no higher in any measure and lower in at least one, so equal
    rows are kept or dropped together. ``competitors`` counts the group's other rows and ``beaten``
    counts those the row dominates. Measures must be non-null. ``df`` is read twice.
    """
    size = ROWS_PER_TASK.get(df.sparkSession)
    df = df.withColumn("point", F.array(*measures).cast("array<double>"))
    points = checkpoint(df.groupBy(*keys, "point").agg(F.count("*").alias("copies")))
    candidates = _find_skyline_candidates(points, keys, size)
    grid_shape = lookup(
        _count_partitions(points, keys, size, "across"),
        _count_partitions(candidates, keys, min(size, _CANDIDATES_PER_TILE), "down"),
        keys,
        nulls_match=True,
    )

    def assign_tiles(table: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tiled = lookup(table, grid_shape, keys, nulls_match=True)
        tiled = tiled.withColumn(hash_axis, F.pmod(F.xxhash64("point"), hash_axis))
        return tiled.withColumn(
            replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
        )

    def compute_dominance_counts(tile: pa.Table) -> pa.Table:
        values = np.array(tile["point"].to_pylist())
        copies = tile["copies"].to_numpy()
        counts = []
        for point in values[copies == 0]:
            no_higher = (point <= values).all(axis=1)
            no_lower = (point >= values).all(axis=1)
            dominated = copies[no_higher & ~no_lower].sum()
            dominators = (no_lower & ~no_higher).sum()
            counts.append([copies.sum(), dominated, dominators])
        candidate_rows = tile.filter(copies == 0).select([*keys, "point"])
        return candidate_rows.append_column("outcome", pa.array(counts))

    candidate_tiles = assign_tiles(
        candidates.withColumn("copies", F.lit(0)), "down", "across"
    )
    tiles = candidate_tiles.unionByName(assign_tiles(points, "across", "down")).groupBy(
        *keys, "across", "down"
    )
    placeholder = F.lit(None).cast("array<bigint>")
    schema = points.select(*keys, "point", placeholder.alias("outcome")).schema
    partial_counts = tiles.applyInArrow(compute_dominance_counts, schema)
    compared, dominated, dominators = (F.sum(F.col("outcome")[i]) for i in range(3))
    totals = partial_counts.groupBy(*keys, "point").agg(
        (compared - 1).alias("competitors"),
        dominated.alias("beaten"),
        dominators.alias("stronger"),
    )
    skyline = totals.filter("stronger = 0").drop("stronger")
    return lookup(df, skyline, [*keys, "point"], "inner", nulls_match=True).drop(
        "point"
    )
