"""Exact top-k similarity join: find the most similar names in each query name's group.

There is no global minimum score, so an index cannot exclude candidates in advance. Instead, each
query has a threshold (``floor``), a score that it is known to reach, and candidates whose upper
bound is below that threshold are pruned.

Small groups share a tile. In large groups, thresholds are first raised by scoring alphabetical
neighbours. Queries with a close match then retrieve their few candidates from an n-gram index. For
the remaining queries, candidates are sharded by length, and each query searches only the shards
whose lengths can still meet its threshold.
"""

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frota.functions import similarity as scoring
from frota.functions.numbers import tolerant_sort_key
from frota.functions.similarity import NameBatch, similarity
from frota.operators.joins import lookup
from frota.operators.name_index import (
    TRIAL_THRESHOLDS,
    build_ngram_index,
    find_candidate_pairs,
)
from frota.operators.projection import with_columns_evaluated_once
from frota.operators.ranking import top_n_per_group
from frota.settings import NAMES_PER_TILE, shuffle_partitions
from frota.sources.scratch import checkpoint, staged_table

SCORE_TOLERANCE = 1e-9

_HITS_SCHEMA = "group string, name string, candidate string, score double, rank int"

# Maximum rows in a tile with few pairs, as a multiple of the configured tile size.
_MAX_TILE_LENGTH = 16

# Below this many names, a tile's fixed overhead would outweigh its useful work.
_MIN_TILE_SIZE = 256

# Query chunk size per shard, as a fraction of the tile size, to produce many balanced tasks.
_CHUNK_SHARE = 0.25

# Upper bounds held in memory at once per task, and the rounding error allowed below a threshold.
_BOUNDS_PER_STEP = 1 << 18
_THRESHOLD_TOLERANCE = 1e-6


def find_most_similar(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most similar candidates in the same group for each query name.

    ``queries`` has ``group``, ``name`` and ``floor``, the minimum score to return (at most 100, or
    0 for no minimum). ``candidates`` has ``group`` and ``name``. Both may contain duplicates but
    not nulls. Returns ``group``, ``name``, ``candidate``, ``score`` and ``rank``, with one set of
    results per distinct query. Ties are broken by candidate in ascending order.
    """
    # Combine both sides in one table: queries have a ``floor`` and candidates have ``offered`` set.
    query_df = queries.select("group", "name", F.col("floor").cast("double"))
    candidate_df = candidates.select("group", "name", F.lit(True).alias("offered"))
    names = query_df.unionByName(candidate_df, allowMissingColumns=True).groupBy(
        "group", "name"
    )
    names = names.agg(
        F.min("floor").alias("floor"), (F.count("offered") > 0).alias("offered")
    )
    names = checkpoint(names)
    if k > 1:
        return _search_groups(names, k)

    # Only identical names score 100, so a non-blank query with an exact match needs no search.
    has_exact_match = (
        F.col("floor").isNotNull() & F.col("offered") & (F.trim("name") != "")
    )
    exact_hits = names.filter(has_exact_match).select(
        "group", "name", "name", F.lit(100.0), F.lit(1)
    )
    remaining = names.withColumn("floor", F.when(~has_exact_match, F.col("floor")))
    return _search_groups(remaining, k).union(exact_hits)


def _search_groups(names: DataFrame, k: int) -> DataFrame:
    tile_size = NAMES_PER_TILE.get(names.sparkSession)
    num_pairs = F.count("floor").cast("double") * F.count_if("offered")
    is_large = (num_pairs > tile_size**2) | (
        F.count("*") > _MAX_TILE_LENGTH * tile_size
    )
    groups = names.groupBy("group").agg(
        F.count("*").alias("size"), is_large.alias("is_large")
    )
    [(size, any_large)] = groups.agg(
        F.zeroifnull(F.sum("size")), F.bool_or("is_large")
    ).collect()
    num_tiles = size // _MIN_TILE_SIZE + 1
    # Set the count explicitly, or Spark would coalesce these small but CPU-heavy partitions.
    num_tasks = min(shuffle_partitions(names.sparkSession), num_tiles)

    def search(df: DataFrame, *tile_keys: str) -> DataFrame:
        tiles = df.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
        return tiles.applyInArrow(lambda tile: _search_tile(tile, k), _HITS_SCHEMA)

    tiled = names.withColumn("tile", F.pmod(F.xxhash64("group"), F.lit(num_tiles)))
    if not any_large:
        return search(tiled, "tile")

    large_groups = staged_table(groups.filter("is_large").select("group"))
    seeded = checkpoint(
        _raise_thresholds(
            lookup(names, large_groups, ["group"], "left_semi"), k, num_tasks
        )
    )
    index_hits, remaining = _search_index(seeded, k, num_tasks)
    hits = search(
        _assign_length_tiles(remaining, tile_size), "group", "shard", "chunk"
    ).drop("rank")
    order = [tolerant_sort_key(F.col("score"), SCORE_TOLERANCE).desc(), "candidate"]
    merged = top_n_per_group(
        hits.unionByName(index_hits), ["group", "name"], order, k, "rank"
    )
    return merged.unionByName(
        search(lookup(tiled, large_groups, ["group"], "left_anti"), "tile")
    )


def _search_index(
    names: DataFrame, k: int, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return hits for the queries the index resolves, and ``names`` with their ``floor`` cleared.

    High thresholds yield few candidates and are tried first. Only unresolved queries fall back to
    lower thresholds.
    """
    index, hits = build_ngram_index(names), []
    for threshold in TRIAL_THRESHOLDS:
        new_hits, names = _search_at_threshold(names, index, threshold, k, num_tasks)
        hits.append(new_hits)
        if names.filter("floor IS NOT NULL").isEmpty():
            break
    return reduce(DataFrame.union, hits), names


def _search_at_threshold(
    names: DataFrame, index: DataFrame, threshold: float, k: int, num_tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Search the index with every query's threshold raised to at least ``threshold``.

    A query covered by the index is resolved if it has at least ``k`` hits or its threshold did not
    need raising.
    """
    keys = ["group", "name"]
    original = F.col("floor") - _THRESHOLD_TOLERANCE
    trial = F.when(
        original.isNotNull(),
        F.greatest(original, F.lit(threshold + _THRESHOLD_TOLERANCE)),
    )
    trial_df = names.withColumn("floor", trial)
    covered, pairs = find_candidate_pairs(trial_df, index)
    with_thresholds = pairs.join(trial_df.drop("offered"), keys).repartition(
        num_tasks, *keys
    )
    scored = with_columns_evaluated_once(
        with_thresholds, score=similarity(F.col("name"), F.col("candidate"))
    )
    hits = checkpoint(scored.filter("score >= floor").drop("floor"))

    counts = names.join(covered, keys, "left_semi").join(
        hits.groupBy(keys).count(), keys, "left"
    )
    resolved = counts.filter((original == trial) | (F.col("count") >= k)).select(keys)
    remaining = names.join(resolved.withColumn("is_settled", F.lit(True)), keys, "left")
    remaining = remaining.withColumn(
        "floor", F.when(F.col("is_settled").isNull(), F.col("floor"))
    )
    return hits.join(resolved, keys, "left_semi"), checkpoint(
        remaining.drop("is_settled")
    )


def _raise_thresholds(names: DataFrame, k: int, num_tasks: int) -> DataFrame:
    """Raise each threshold to the ``k``-th best score among the query's alphabetical neighbours."""

    def search_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MIN_TILE_SIZE):
                yield from _search_tile(
                    pa.table(batch.slice(start, _MIN_TILE_SIZE)), k
                ).to_batches()

    partitioned = names.repartitionByRange(num_tasks, "group", "name")
    hits = partitioned.sortWithinPartitions("group", "name").mapInArrow(
        search_neighbours, _HITS_SCHEMA
    )
    kth_scores = hits.filter(F.col("rank") == k).select("group", "name", "score")
    threshold = F.when(F.col("floor").isNotNull(), F.greatest("floor", "score"))
    return (
        lookup(names, kth_scores, ["group", "name"])
        .withColumn("floor", threshold)
        .drop("score")
    )


def _assign_length_tiles(names: DataFrame, tile_size: int) -> DataFrame:
    """Assign rows to tiles, each pairing a ``shard`` of candidates with a ``chunk`` of queries."""
    names = names.withColumn("length", F.length("name"))
    queries = names.filter("floor IS NOT NULL").withColumn("offered", F.lit(False))
    candidates = names.filter("offered").withColumn("floor", F.lit(None).cast("double"))

    by_length = Window.partitionBy("group").orderBy("length")
    lengths = candidates.groupBy("group", "length").count()
    lengths = lengths.withColumn(
        "before", F.sum("count").over(by_length) - F.col("count")
    )
    position = F.col("before") + F.pmod(F.xxhash64("name"), F.col("count"))
    candidates = lookup(candidates, lengths, ["group", "length"], "inner")
    candidates = checkpoint(
        candidates.select(*names.columns, F.floor(position / tile_size).alias("shard"))
    )

    shards = candidates.groupBy("group", "shard").agg(
        F.min("length").alias("shortest"), F.max("length").alias("longest")
    )
    max_ratio = _max_length_ratio(F.col("floor") - _THRESHOLD_TOLERANCE)
    length = F.col("length")
    in_range = (F.col("shortest") <= length * max_ratio) & (
        F.col("longest") * max_ratio >= length
    )
    probes = lookup(
        queries, shards, ["group"], "inner", where=max_ratio.isNull() | in_range
    )
    chunk_counts = F.ceil(F.count("*") / (tile_size * _CHUNK_SHARE)).alias("chunks")
    chunk_counts = probes.groupBy("group", "shard").agg(chunk_counts)

    def assign_chunks(df: DataFrame, chunk: Column) -> DataFrame:
        joined = lookup(df, chunk_counts, ["group", "shard"], "inner")
        return joined.select(
            "group", "name", "floor", "offered", "shard", chunk.alias("chunk")
        )

    hashed_chunk = F.pmod(F.xxhash64("name"), F.col("chunks"))
    all_chunks = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return assign_chunks(probes, hashed_chunk).unionByName(
        assign_chunks(candidates, all_chunks)
    )


def _max_length_ratio(threshold: Column) -> Column:
    """Return the largest length ratio at which names can score ``threshold``; null if unbounded."""
    return (
        F.when(threshold > 100 * scoring.REORDER_SCALE, 200 / threshold - 1)
        .when(threshold > 100 * scoring.UNEVEN_SCALE, scoring.UNEVEN_RATIO)
        .when(threshold > 100 * scoring.FAR_SCALE, scoring.FAR_RATIO)
    )


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` candidates from the same group within one tile."""
    query_rows = tile.filter(tile["floor"].is_valid())
    candidate_rows = tile.filter(
        pc.and_(tile["offered"], pc.is_in(tile["group"], query_rows["group"]))
    )
    rows = pa.concat_tables([query_rows, candidate_rows.sort_by("name")])
    query_ids = np.arange(len(query_rows))
    candidate_ids = np.arange(len(query_rows), len(rows))
    hits = [np.zeros((4, 0))]
    if len(candidate_rows):
        batch = NameBatch(rows["name"].to_pylist())
        step = max(1, _BOUNDS_PER_STEP // len(candidate_rows))
        group_ids = pc.index_in(rows["group"], query_rows["group"]).to_numpy()
        thresholds = query_rows["floor"].to_numpy().clip(0) - _THRESHOLD_TOLERANCE
        for chunk in np.split(query_ids, range(step, len(query_ids), step)):
            in_group = group_ids[chunk, None] == group_ids[candidate_ids]
            bounds = np.where(in_group, batch.ceilings(chunk, candidate_ids), -1.0)
            hits.append(
                _best_first_search(
                    batch, chunk, candidate_ids, bounds, thresholds[chunk], k
                )
            )
    query_idx, candidate_idx, score, rank = np.concatenate(hits, axis=1)
    return pa.table(
        {
            "group": rows["group"].take(query_idx.astype(int)),
            "name": rows["name"].take(query_idx.astype(int)),
            "candidate": rows["name"].take(candidate_idx.astype(int)),
            "score": score,
            "rank": rank.astype(np.int32),
        }
    )


def _best_first_search(
    batch: NameBatch,
    query_ids: np.ndarray,
    candidate_ids: np.ndarray,
    scores: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> np.ndarray:
    """Replace upper bounds in ``scores``, highest first, until each query's top ``k`` are exact.

    Returns four rows: the query index, candidate index, score and rank of each hit.
    """

    def encode_priority(scores: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return an integer sort key by score, with ties favouring the earlier candidate."""
        return (
            np.rint(scores / SCORE_TOLERANCE).astype(np.int64) * len(candidate_ids)
            - columns
        )

    def get_top_columns(values: np.ndarray, width: int) -> np.ndarray:
        """Return the column indices of each row's ``width`` highest values, highest first."""
        width = min(width, len(candidate_ids))
        columns = np.argpartition(values, -width, axis=1)[:, -width:]
        return np.take_along_axis(
            columns, (-np.take_along_axis(values, columns, 1)).argsort(1), 1
        )

    priorities = encode_priority(scores, np.arange(len(candidate_ids)))
    pending = (scores >= thresholds[:, None]) & (scores > 0)
    unresolved, width = np.arange(len(query_ids)), 3 * k
    while len(unresolved):
        frontier = get_top_columns(priorities[unresolved], width)
        needs_score = pending[unresolved[:, None], frontier]
        # Prune candidates whose upper bound ranks below ``k`` known scores.
        needs_score &= (~needs_score).cumsum(axis=1) < k
        rows, positions = np.nonzero(needs_score)
        rows, columns = unresolved[rows], frontier[rows, positions]
        scores[rows, columns] = batch.scores(query_ids[rows], candidate_ids[columns])
        priorities[rows, columns] = encode_priority(scores[rows, columns], columns)
        pending[rows, columns] = False
        unresolved, width = unresolved[needs_score.any(axis=1)], width * 8

    top_k = get_top_columns(priorities, k)
    rows, positions = np.nonzero(
        np.take_along_axis(scores, top_k, 1) >= thresholds[:, None]
    )
    columns = top_k[rows, positions]
    return np.stack(
        [query_ids[rows], candidate_ids[columns], scores[rows, columns], positions + 1]
    )


# Serialize these helpers with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
