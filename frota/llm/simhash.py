"""Detect near-duplicate documents with SimHash (Charikar, 2002), bucketed by segment bit counts.

Each fingerprint is split into 32 two-bit segments and mapped to a point whose coordinates are the
segments' bit counts. Flipping a bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

Points within distance ``d`` differ in at most ``d`` coordinates. The coordinates are partitioned
into bands, with one grid per combination of ``d`` ignored bands, so such points share a cell in at
least one grid. Candidate pairs in a cell are filtered by the Manhattan bound and then by exact
Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from frota.llm.batches import with_batch_columns
from frota.llm.columns import (
    broadcast_if_small,
    document_key,
    temp_column_name,
    text_or_empty,
    with_group,
)
from frota.llm.side_table import LookupTable
from frota.operators.components import connected_components, union_links
from frota.operators.joins import lookup
from frota.settings import TuningSetting, shuffle_partitions
from frota.sources.scratch import staged_table

# Cells with more points than this are split into blocks, and each pair of blocks forms a tile.
POINTS_PER_BLOCK = TuningSetting("spark.frota.pointsPerBlock", 4_000)

SEED = 42

_SEGMENTS = 32
_LOW_BITS = int("01" * _SEGMENTS, 2)

# Probability that two random segments have the same bit count.
_EQUAL_COUNT_PROBABILITY = 3 / 8

# Approximate cost of shuffling one point, measured in pairwise comparisons.
_SHUFFLE_COST = 500

# Hash shingles in batches of this size so that the per-bit counts fit in 16 bits.
_SHINGLES_PER_BATCH = 2**16 - 1


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    n_shingles = len(words) - size + 1
    for _ in range(0, n_shingles, _SHINGLES_PER_BATCH):
        batch = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = 4, text_column: str = "text"
) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint``; a bit is set if over half the shingle hashes set it.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every shingle, including
    duplicates, contributes the XXH64 of its space-joined words. A text with too few words forms a
    single shingle, and a text that is null or has no words gets the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_fingerprints(texts: pa.Array) -> list:
        packed = b"".join(
            _fingerprint(text, shingle_words) for text in texts.to_pylist()
        )
        return [np.frombuffer(packed, np.int64)]

    text = text_or_empty(text_column).cast("binary")
    return with_batch_columns(docs, text, compute_fingerprints, "fingerprint bigint")


def _encode_segment_counts(fingerprint: Column) -> Column:
    """Encode segment bit counts in unary (00, 01, 11), so Hamming equals Manhattan distance."""
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def grid_masks(n_points: int, max_distance: int) -> list[int]:
    """Return one signed 64-bit mask per grid, selecting the coordinates that the grid uses.

    More bands mean more grids with sparser cells. The band count is chosen to minimize the
    estimated cost for the corpus size.
    """

    def estimate_cost(n_bands: int) -> float:
        neighbours = n_points * _EQUAL_COUNT_PROBABILITY ** (
            _SEGMENTS * (n_bands - max_distance) / n_bands
        )
        return comb(n_bands, max_distance) * (_SHUFFLE_COST + neighbours)

    n_bands = min(range(max_distance + 1, _SEGMENTS + 1), key=estimate_cost)
    masks = [
        sum(
            0b11 << 2 * segment
            for segment in range(_SEGMENTS)
            if segment % n_bands not in ignored
        )
        for ignored in combinations(range(n_bands), max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_tiles(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    """Explode each fingerprint and its point into one row per ``tile`` in which it is compared."""
    points = fingerprints.select(
        "fingerprint", _encode_segment_counts(F.col("fingerprint")).alias("point")
    )
    cells = [
        F.xxhash64(F.lit(mask), F.col("point").bitwiseAND(F.lit(mask)))
        for mask in masks
    ]
    bucketed = points.withColumn("cell", F.explode(F.array(*cells)))
    n_blocks = F.ceil(F.count("*") / POINTS_PER_BLOCK.get(points.sparkSession)).alias(
        "blocks"
    )
    skewed_cells = staged_table(
        bucketed.groupBy("cell").agg(n_blocks).filter("blocks > 1")
    )
    with_blocks = bucketed.join(
        broadcast_if_small(skewed_cells), "cell", "left"
    ).fillna({"blocks": 1})
    replicated = with_blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block_index = F.pmod(F.xxhash64("fingerprint"), "blocks")
    tile = F.xxhash64(
        "cell", F.least(block_index, "other"), F.greatest(block_index, "other")
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "point")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by tile so that no tile spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_tile_start = buffer[0].searchsorted(buffer[0, -1])
        yield buffer[:, :last_tile_start]
        buffer = buffer[:, last_tile_start:]
    yield buffer


def _spanning_links(batch: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Return a spanning forest of the matches within tiles, with at most one edge per fingerprint.

    Each row is compared with the row ``lag`` positions ahead, vectorized across all tiles. Tiles
    are sorted by descending size, so those larger than the current lag always form a prefix.
    """
    tile_sizes = np.unique_counts(batch[0]).counts
    negated_sizes = np.repeat(-tile_sizes, tile_sizes)
    order = negated_sizes.argsort(kind="stable")
    negated_sizes = negated_sizes[order]
    fingerprints = batch[1, order]
    points = batch[2, order].view(np.uint64)
    distinct, node_ids = np.unique_inverse(fingerprints)
    roots = np.arange(len(distinct))
    for lag in range(1, tile_sizes.max(initial=0)):
        end = negated_sizes.searchsorted(-lag)
        manhattan_distances = np.bitwise_count(points[: end - lag] ^ points[lag:end])
        if len(candidates := np.flatnonzero(manhattan_distances <= max_distance)):
            diff_bits = (
                fingerprints[candidates] ^ fingerprints[candidates + lag]
            ).view(np.uint64)
            candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
            union_links(roots, node_ids[candidates], node_ids[candidates + lag])
    has_parent = roots != np.arange(len(roots))
    return pa.record_batch(
        [distinct[roots[has_parent]], distinct[has_parent]], ["a", "b"]
    )


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as an all-pairs comparison.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 1}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_links(batch, max_distance) for batch in _rebatch_by_tile(batches)
        )

    tiles = _assign_tiles(fingerprints, grid_masks(fingerprints.count(), max_distance))
    partitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_duplicate_groups(
    docs: DataFrame,
    key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and smallest group key (``first``)."""
    texts = docs.select(key.alias("document"), F.col(text_column).alias("text"))
    fingerprinted = staged_table(
        with_fingerprints(texts, shingle_words=shingle_words).drop("text")
    )
    aggregates = [F.min("document").alias("first"), F.count("*").alias("copies")]
    distinct = staged_table(fingerprinted.groupBy("fingerprint").agg(*aggregates))
    nodes = distinct.withColumn("node", F.col("fingerprint"))
    components = connected_components(nodes, link_fingerprints(distinct, max_distance))
    canonical_docs = components.groupBy("component").agg(F.min("first").alias("first"))
    groups = lookup(
        components.select("fingerprint", "component"), canonical_docs, ["component"]
    )
    return with_group(fingerprinted, groups.drop("component"), "fingerprint", distinct)


def group_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Fingerprints are deduplicated before the
    search, so a large group of exact duplicates costs no more to search than one document.

    Texts are not truncated. Null and empty texts have the fingerprint 0 and are linked like any
    other. Rows with a null or duplicate id are grouped by their own text, and ``component_id`` is
    null if every id in the component is. Empty input returns no rows. Other columns are ignored.
    """
    key = document_key(id_column, text_column)
    grouped = _assign_duplicate_groups(
        docs, key, text_column, shingle_words, max_distance
    )
    doc_id = F.col("document.id").alias(id_column)
    component_id = F.col("first.id").alias("component_id")
    return grouped.select(doc_id, "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, with its columns unchanged.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by a hash of
    the text, and arbitrarily among rows with the same id and text.
    """
    key = document_key(id_column, text_column)
    key_col = temp_column_name()
    grouped = _assign_duplicate_groups(
        docs, key, text_column, shingle_words, max_distance
    )
    by_document = grouped.groupBy(
        "document", (F.col("document") == F.col("first")).alias("is_first")
    )
    duplicates = staged_table(by_document.count().filter("NOT is_first OR count > 1"))
    unique_docs = LookupTable(duplicates.select("document"), "document").joined(
        docs, key, "left_anti"
    )
    tied_keys = duplicates.filter("is_first").select("document")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = LookupTable(tied_keys, "document").joined(docs, key, "left_semi")
    return unique_docs.union(
        tied_docs.withColumn(key_col, key).dropDuplicates([key_col]).drop(key_col)
    )
