import math

import numpy as np
import pytest

from frota.llm import jobs
from frota.llm.embedding_dedup import group_similar_vectors
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray, threshold: float):
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    components = enumerate(find_connected_components(adjacency))
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components
    ]


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    """Generate clusters near the cosine threshold (a third in one dense cluster), plus a chain."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(count // 8, dim)) * np.linspace(3, 0.3, dim)
    vectors = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.6, (count, dim)
    )
    vectors[::3] = centroids[0] + rng.normal(0, 0.01, vectors[::3].shape)
    vectors[::6] = centroids[0]
    angles = np.arange(12) * 0.3
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, dim - 2))])
    return rng.permutation(np.vstack([vectors, chain]))


def test_job_matches_brute_force(spark, source):
    rows = sorted(read_rows(source, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]), 0.4)
    assert_same_rows(jobs.embedding_groups(spark, source, threshold=0.4), expected)


@pytest.mark.parametrize(
    ("session", "count", "size"), [("spark", 1500, 48), ("strained", 240, 6)]
)
def test_clusters_match_brute_force(request, session, count, size):
    vectors = generate_clustered_vectors(count, size)
    vectors_df = create_small_dataframe(
        request.getfixturevalue(session), enumerate(vectors.tolist()), VECTOR_SCHEMA
    )
    assert_same_rows(group_similar_vectors(vectors_df), brute_force_dedup(vectors, 0.9))


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (3, [2.99999, -4.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(5, [-1.0, 0.0]), (5, [-1.0, 0.0]), (None, [-2.0, 0.0]), (None, None)]
    expected = [(100 + i, 0, 100 + i, True) for i in range(12)]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    expected += [
        (5, 2, 5, True),
        (5, 2, 5, True),
        (None, 2, 5, False),
        (None, 0, None, True),
    ]
    vectors_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, VECTOR_SCHEMA), "kept"
    )
    assert_same_rows(group_similar_vectors(vectors_df, threshold=0.6 - 1e-15), expected)


def test_empty_input(spark):
    assert (
        group_similar_vectors(
            create_small_dataframe(spark, [], VECTOR_SCHEMA)
        ).collect()
        == []
    )
