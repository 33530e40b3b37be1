"""Connected components by repeated contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the lowest-priority node reachable within a batch, and
contracts the graph to the edges between merged nodes. Priorities are hashes reseeded on each
iteration, so even a long chain needs only a logarithmic number of iterations. The number of edges
per task is bounded regardless of component size.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frota.operators.joins import lookup
from frota.settings import ROWS_PER_TASK
from frota.sources.scratch import checkpoint


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each string or numeric ``node`` with its ``component``, identified by a member node.

    ``edges`` has the columns ``a`` and ``b``. Edges are undirected and may contain duplicates.
    """
    mappings = []
    edges = checkpoint(_distinct_links(edges))
    while edge_count := edges.count():
        fits_one_task = edge_count <= ROWS_PER_TASK.get(edges.sparkSession)
        mappings.append(
            checkpoint(_find_leaders(edges, seed=len(mappings), at_once=fits_one_task))
        )
        if fits_one_task:
            break
        contracted = _replace_with_leaders(
            _replace_with_leaders(edges, "a", mappings[-1]), "b", mappings[-1]
        )
        edges = checkpoint(_distinct_links(contracted))

    # Compose the mappings in reverse order, since the later ones are smaller.
    leaders = None
    for mapping in reversed(mappings):
        leaders = (
            mapping
            if leaders is None
            else _replace_with_leaders(mapping, "leader", leaders)
        )
    labeled = nodes.withColumn("component", F.col("node"))
    return (
        labeled
        if leaders is None
        else _replace_with_leaders(labeled, "component", leaders)
    )


def union_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge edges into the union-find array ``root`` in place.

    ``root`` maps each index to the lowest index in its component.
    """
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root[:] = root[root]


def _distinct_links(edges: DataFrame) -> DataFrame:
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _replace_with_leaders(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmapped nodes unchanged."""
    renamed = mapping.select(
        F.col("member").alias(column), F.col("leader").alias("_leader")
    )
    joined = lookup(df, renamed, [column])
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _find_leaders(edges: DataFrame, seed: int, at_once: bool) -> DataFrame:
    """Map each node in ``edges`` to its leader, the lowest-priority node reachable within a batch.

    ``at_once`` processes all edges as a single batch; the caller must check that they fit in a task.
    """

    def find_batch_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if at_once:
            batches = pa.Table.from_batches(batches).combine_chunks().to_batches()
        for batch in batches:
            encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
            endpoints = encoded.indices.to_numpy()
            priority = np.empty(len(encoded.dictionary), np.int64)
            priority[endpoints] = np.concatenate(
                [batch["priority_a"], batch["priority_b"]]
            )
            by_priority = priority.argsort()
            root = np.arange(len(priority))
            union_links(root, *by_priority.argsort()[endpoints].reshape(2, len(batch)))
            members = encoded.dictionary.take(by_priority)
            columns = [members, members.take(root), priority[by_priority][root]]
            yield pa.record_batch(columns, ["member", "leader", "priority"])

    node_type = edges.schema["a"].dataType.simpleString()
    df = edges.withColumns(
        {f"priority_{side}": F.xxhash64(F.lit(seed), side) for side in "ab"}
    )
    # Adjacent nodes tend to have similar IDs, so sorting puts most of a component into one batch.
    df = df.coalesce(1) if at_once else df.orderBy("a", "b")
    df = df.mapInArrow(
        find_batch_leaders, f"member {node_type}, leader {node_type}, priority bigint"
    )
    if at_once:
        return df.drop("priority")
    min_by_priority = F.min(F.struct("priority", "leader"))
    return df.groupBy("member").agg(min_by_priority["leader"].alias("leader"))


# Pickle by value: ``union_links`` runs on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
