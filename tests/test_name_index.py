"""Tests that name search stays exact with index pruning and that long names score correctly."""

import random
import string

import numpy as np
import pytest

from frota import settings
from frota.functions.similarity import NameBatch
from frota.operators.name_index import build_ngram_index, find_candidate_pairs
from frota.operators.similar_names import find_most_similar
from frota.sources.scratch import create_small_dataframe
from tests.brute_force import names as slow
from tests.support import assert_same_rows, session_with_conf

NAME_SCHEMA = "group string, name string, floor double, offered boolean"


def generate_name(rng: random.Random, alphabet: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 8))) for _ in range(num_words)
    )


def add_typo(rng: random.Random, name: str) -> str:
    pos = rng.randrange(len(name))
    return (
        name[:pos] + rng.choice(["", "X", " "]) + name[pos + rng.randint(0, 1) :] or "X"
    )


def searched(session, rows):
    names_df = create_small_dataframe(session, rows, NAME_SCHEMA)
    return find_candidate_pairs(names_df, build_ngram_index(names_df))


def test_index_finds_all_candidates_meeting_threshold(spark):
    rng, names = random.Random(1), {"A", "AB", "AAAAAAAAAAAA", "AAAAAAAAAAAAA B"}
    for _ in range(150):
        words = generate_name(rng, "ABCDEFG", rng.randint(1, 6)).split()
        for _ in range(5):
            variants = [words, words[::-1], words[:-1] or words, words + words[:1]]
            name = " ".join(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                name = add_typo(rng, name)
            names |= {name, name[rng.randrange(len(name)) :]}
    names = sorted(names)
    thresholds = np.array(
        [rng.choice([85.6, 87, 89.9, 90.1, 92, 94.9, 96]) for _ in names]
    )
    session = session_with_conf(spark, {settings.BOUNDS_PER_SCORE.key: 0})
    rows = [
        ("", name, threshold, True)
        for name, threshold in zip(names, thresholds.tolist(), strict=True)
    ]
    indexed_queries, pairs = (set(df.collect()) for df in searched(session, rows))

    batch = NameBatch(names)
    indices = np.arange(len(names))
    left, right = np.nonzero(batch.ceilings(indices, indices) >= thresholds[:, None])
    meets_threshold = batch.scores(left, right) >= thresholds[left]
    expected = {
        ("", names[a], names[b])
        for a, b in zip(left[meets_threshold], right[meets_threshold])
    }
    assert len(indexed_queries) > 0.8 * len(names)
    assert {pair for pair in expected if pair[:2] in indexed_queries} <= pairs


def test_index_prunes_most_candidates_for_near_matches(spark):
    rng = random.Random(2)
    catalog = [
        generate_name(rng, string.ascii_uppercase + string.digits, 4)
        for _ in range(4000)
    ]
    rows = [("", name, None, True) for name in catalog]
    rows += [("", f"{name}Z", 91.0, False) for name in catalog[:1000]]
    indexed_queries_df, pairs_df = searched(spark, rows)
    assert indexed_queries_df.count() > 990 and pairs_df.count() < 3000


def test_short_candidates_pair_only_with_names_containing_them(spark):
    catalog = [a + b for a in string.ascii_uppercase for b in string.digits]
    rows = [("", name, None, True) for name in catalog] + [
        ("", "TURBOX5 SEDAN", 86.0, False)
    ]
    assert_same_rows(searched(spark, rows)[1], [("", "TURBOX5 SEDAN", "X5")])


@pytest.mark.parametrize("count", [1, 2])
def test_search_matches_brute_force_across_thresholds(spark, count):
    rng = random.Random(3)
    catalog = {generate_name(rng, "ABCDEFGHIJ", rng.randint(2, 5)) for _ in range(20)}
    catalog = sorted(catalog | {add_typo(rng, name) for name in sorted(catalog)})
    names = set()
    for i, name in enumerate(catalog):
        for _ in range(1 + i % 4):
            name = add_typo(rng, name)
        names.add(name)
    conf = {settings.BOUNDS_PER_SCORE.key: 0, settings.NAMES_PER_TILE.key: 10}
    session = session_with_conf(
        spark, conf | {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}
    )
    queries_df = create_small_dataframe(
        session, [("", name, 0.0, False) for name in names], NAME_SCHEMA
    )
    candidates_df = create_small_dataframe(
        session, [("", name, None, True) for name in catalog], NAME_SCHEMA
    )
    expected = [
        ("", name, candidate, score, rank)
        for name in names
        for rank, (candidate, score) in enumerate(
            slow.most_similar(name, catalog, count), 1
        )
    ]
    assert_same_rows(find_most_similar(queries_df, candidates_df, count), expected)


@pytest.mark.parametrize("words", [(11, 12), (13, 14), (14, 40), (3, 60), (45, 80)])
def test_long_name_scores_match_reference(words):
    rng = random.Random(words[0])
    names = [
        generate_name(rng, alphabet, n)
        for alphabet in ("ABC", "ABCDEFGHIJ")
        for n in words
    ]
    scores = NameBatch(names).scores(np.array([0, 3]), np.array([1, 2]))
    assert scores == pytest.approx(
        [slow.similarity(*names[:2]), slow.similarity(*names[2:])]
    )
