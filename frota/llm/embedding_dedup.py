"""Exact near-duplicate detection for embeddings, using a tiled similarity join with PCA pruning.

Unit vectors are rotated onto their principal axes, which concentrates the weight in the leading
dimensions and preserves cosine similarity. The dot product over the leading dimensions, plus the
product of the two suffix norms, is an upper bound on the similarity that prunes nearly all pairs.

Vectors are sorted into blocks along the first component. Each pair of blocks close enough to
contain a match forms a tile, which is processed by one task. Vector pairs are never materialized
as rows. The work is evenly distributed, but because the search is exact, it is quadratic in the
number of distinct vectors.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frota.llm.columns import broadcast_if_small, select_evaluated_once, with_group
from frota.operators.components import connected_components, union_links
from frota.operators.joins import lookup
from frota.operators.ordered import with_global_row_number
from frota.settings import TuningSetting, shuffle_partitions
from frota.sources.scratch import create_small_dataframe, staged_table

# Number of vectors per block. A tile compares two blocks.
VECTORS_PER_BLOCK = TuningSetting("spark.frota.vectorsPerBlock", 8_192)

# Caps the size of the broadcast rotation matrix. Any remaining dimensions are left unrotated.
MAX_ROTATION_DIMS = 2_048

# Maximum elements per block. High-dimensional vectors use smaller blocks to meet this limit.
_MAX_BLOCK_ELEMENTS = 2**22

# Side length of a square subtile, chosen so that its matrix products fit in the CPU cache.
_SUBTILE_SIZE = 512

# Far larger than the rotation's rounding error, so that pruning never drops a true match.
_BOUND_TOLERANCE = 1e-9

_LINKS_SCHEMA = "node bigint, root bigint, n_links bigint"


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to keep squares finite."""
    chunked = pa.chunked_array(
        vectors if isinstance(vectors, pa.ChunkedArray) else [vectors]
    )
    matrix = np.asarray(chunked.combine_chunks().flatten(), np.float64).reshape(
        len(vectors), -1
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _principal_axes(vectors: DataFrame, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvectors and eigenvalues of the unit vectors' second moments, largest first.

    The moments are not centred, because centring would change the cosine similarities.
    """

    def sum_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            _l2_normalize(_to_scaled_matrix(batch["vector"]))[:, :n_dims]
            for batch in batches
        )
        moments = sum(
            (matrix.T @ matrix for matrix in normalized), np.zeros((n_dims, n_dims))
        )
        cells = np.flatnonzero(np.tril(moments))
        yield pa.record_batch([cells, moments.flat[cells]], ["cell", "moment"])

    partial_sums = vectors.select("vector").mapInArrow(
        sum_partition_moments, "cell bigint, moment double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("moment").alias("moment")).toArrow()
    moments = np.zeros((n_dims, n_dims))
    moments.flat[totals["cell"].to_numpy()] = totals["moment"].to_numpy()
    eigenvalues, axes = np.linalg.eigh(moments, "L")
    return axes[:, ::-1].copy(), eigenvalues[::-1].clip(0)


def _pruning_dimensions(
    eigenvalues: np.ndarray, n_dims: int, threshold: float
) -> list[int]:
    """Return the numbers of leading dimensions after which the upper bound is checked.

    For unrelated vectors, the bound is about 1 minus the fraction of the eigenvalue sum covered so
    far. The first check runs where that fraction reaches ``4 * (1 - threshold)``.
    """
    first = (
        int(
            np.cumsum(eigenvalues).searchsorted(4 * (1 - threshold) * eigenvalues.sum())
        )
        + 1
    )
    return [
        0,
        *(
            first << step
            for step in range(n_dims.bit_length())
            if first << step < n_dims
        ),
        n_dims,
    ]


class _Tile:
    """The vectors of one tile, with a precomputed matrix for each pruning stage."""

    def __init__(
        self,
        matrix: np.ndarray,
        axes: np.ndarray,
        pruning_dims: list[int],
        threshold: float,
    ):
        self._rows = matrix
        self._norms = np.linalg.norm(matrix, axis=1)
        self._threshold = threshold
        rotated = _l2_normalize(matrix)
        rotated[:, : len(axes)] = rotated[:, : len(axes)] @ axes
        # Append the suffix norm as a column, so that one matrix product computes the bound.
        self._stages = [
            np.column_stack(
                [rotated[:, start:stop], np.linalg.norm(rotated[:, stop:], axis=1)]
            )
            for start, stop in pairwise(pruning_dims)
        ]

    def links(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs (left < right) whose cosine similarity meets the threshold.

        Each stage prunes the vectors that have no remaining candidates.
        """
        partial_dot = None
        for stage in self._stages:
            upper_bound = stage[left] @ stage[right].T
            if partial_dot is not None:
                upper_bound += partial_dot
            elif left[0] == right[0]:
                upper_bound[left[:, None] >= right] = -np.inf
            is_candidate = upper_bound >= self._threshold - _BOUND_TOLERANCE
            row_mask = is_candidate.any(axis=1)
            column_mask = is_candidate.any(axis=0)
            left, right = left[row_mask], right[column_mask]
            if not len(left):
                return left, right
            partial_dot = upper_bound[row_mask][:, column_mask] - np.outer(
                stage[left, -1], stage[right, -1]
            )
        norm_products = np.outer(self._norms[left], self._norms[right])
        similarities = self._rows[left] @ self._rows[right].T / norm_products
        a, b = np.nonzero((similarities >= self._threshold) & (left[:, None] < right))
        return left[a], right[b]


def _iter_subtiles(block_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield subtiles covering all pairs across a tile's two blocks, or within its single block."""

    def split_range(start: int, stop: int) -> list[np.ndarray]:
        return [
            np.arange(i, min(i + _SUBTILE_SIZE, stop))
            for i in range(start, stop, _SUBTILE_SIZE)
        ]

    last_block_start = int(block_ids.searchsorted(block_ids[-1]))
    for left in split_range(0, last_block_start or len(block_ids)):
        for right in split_range(last_block_start or left[0], len(block_ids)):
            yield left, right


def _assign_tiles(
    vectors: DataFrame, n_dims: int, axis: np.ndarray, threshold: float
) -> DataFrame:
    """Assign each vector a ``block`` and replicate it to that block's (``low``, ``high``) tiles."""

    @F.arrow_udf("double")
    def project_onto_axis(batch: pa.Array) -> pa.Array:
        return pa.array(_l2_normalize(_to_scaled_matrix(batch))[:, : len(axis)] @ axis)

    block_size = min(
        VECTORS_PER_BLOCK.get(vectors.sparkSession), _MAX_BLOCK_ELEMENTS // n_dims + 1
    )
    ranked = with_global_row_number(
        vectors.withColumn("lead", project_onto_axis("vector")),
        ["lead", "node"],
        "rank",
    )
    ranked = ranked.withColumn("block", F.floor((F.col("rank") - 1) / block_size))
    block_ranges = ranked.groupBy("block").agg(
        F.min("lead").alias("from"), F.max("lead").alias("to")
    )
    low_block = F.explode(F.sequence(F.lit(0), "block")).alias("low")
    tiles = block_ranges.select(low_block, F.col("block").alias("high"), "from")
    tiles = tiles.join(block_ranges.select(F.col("block").alias("low"), "to"), "low")
    # Matching unit vectors are within this Euclidean distance, and so are their projections.
    tiles = tiles.filter(
        F.col("from") - F.col("to") <= sqrt(2 - 2 * threshold + _BOUND_TOLERANCE)
    )
    block = F.explode(F.array_distinct(F.array("low", "high"))).alias("block")
    tile_blocks = broadcast_if_small(staged_table(tiles.select("low", "high", block)))
    return ranked.select("block", "node", "copies", "vector").join(tile_blocks, "block")


def _link_similar_vectors(
    vectors: DataFrame, n_dims: int, threshold: float
) -> DataFrame:
    """Return the link count and union-find ``root`` of each linked vector within each tile."""
    spark = vectors.sparkSession
    axes, eigenvalues = _principal_axes(vectors, min(n_dims, MAX_ROTATION_DIMS))
    pruning_dims = _pruning_dimensions(eigenvalues, n_dims, threshold)
    axes_bc = spark.sparkContext.broadcast(axes)

    def find_tile_links(tile_rows: pa.Table) -> pa.Table:
        tile_rows = tile_rows.sort_by([("block", "ascending"), ("node", "ascending")])
        nodes = tile_rows["node"].to_numpy()
        copies = tile_rows["copies"].to_numpy()
        tile = _Tile(
            _to_scaled_matrix(tile_rows["vector"]),
            axes_bc.value,
            pruning_dims,
            threshold,
        )
        root = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for left, right in _iter_subtiles(tile_rows["block"].to_numpy()):
            a, b = tile.links(left, right)
            np.add.at(n_links, a, copies[b])
            np.add.at(n_links, b, copies[a])
            union_links(root, a, b)
        result = pa.table({"node": nodes, "root": nodes[root], "n_links": n_links})
        return result.filter(n_links > 0)

    tiles = _assign_tiles(vectors, n_dims, axes[:, 0].copy(), threshold)
    repartitioned = tiles.repartition(shuffle_partitions(spark), "low", "high")
    return repartitioned.groupBy("low", "high").applyInArrow(
        find_tile_links, _LINKS_SCHEMA
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & F.exists(vector, lambda x: x != 0)


def group_similar_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group similar vectors, returning each row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``.
    Each connected component is identified by its smallest id, and the row with that id is kept.
    Identical vectors are linked to each other and deduplicated before comparison.

    Null, empty and zero vectors have no links, nor do vectors with a null or non-finite element.
    Vectors of different lengths are never linked. Rows with duplicate ids are counted separately,
    and a row with a null id is kept only if every id in its component is null. Empty input
    produces empty output, and other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    spark = embeddings.sparkSession
    vector = F.col(vector_column)
    if embeddings.select(vector).dtypes[0][1] != "array<float>":
        vector = vector.cast("array<double>")
    digest = F.concat_ws(" ", F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    columns = [
        vector.alias("vector"),
        F.when(_is_finite_nonzero(vector), digest).alias("digest"),
    ]
    hashed = select_evaluated_once(embeddings, F.col(id_column).alias("id"), *columns)
    valid = hashed.filter("digest IS NOT NULL")
    distinct = valid.groupBy("digest").agg(
        F.first("vector").alias("vector"),
        F.count("*").alias("copies"),
        F.min("id").alias("first"),
    )
    distinct = staged_table(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )

    dim_counts = (
        distinct.groupBy(F.size("vector")).count().filter("count > 1").collect()
    )
    matches = [
        _link_similar_vectors(distinct.filter(F.size("vector") == n), n, threshold)
        for n, _ in dim_counts
    ]
    matches = staged_table(
        reduce(
            DataFrame.union,
            matches or [create_small_dataframe(spark, [], _LINKS_SCHEMA)],
        )
    )
    links = matches.select(F.col("root").alias("a"), F.col("node").alias("b"))
    components = connected_components(distinct.drop("vector"), links)
    component_ids = components.groupBy("component").agg(
        F.min("first").alias("component_id")
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("others"))
    groups = lookup(
        components.join(degrees, "node", "left"), component_ids, ["component"]
    )

    n_links = (F.zeroifnull("others") + F.col("copies") - 1).alias("n_links")
    groups = groups.select("digest", n_links, "component_id")
    grouped = with_group(valid.select("id", "digest"), groups, "digest", distinct).drop(
        "digest"
    )
    invalid = hashed.filter("digest IS NULL").select("id", F.lit(0), "id")
    result = grouped.union(invalid).withColumn(
        "kept", F.col("id").eqNullSafe(F.col("component_id"))
    )
    return result.withColumnRenamed("id", id_column)
