import random

import numpy as np
import pytest
import xxhash

from frota.llm import jobs, simhash
from frota.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_words,
    documents_from_texts,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, records


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in shingle_starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_job_matches_brute_force(spark, source):
    rows = read_rows(source, "documents")
    docs = sorted((row["doc_id"], fingerprint(row["text"])) for row in rows)
    components = find_connected_components(
        within_hamming_distance([value for _, value in docs], 4)
    )
    expected = [
        (doc_id, f"{value:016x}", docs[component][0])
        for (doc_id, value), component in zip(docs, components)
    ]
    assert_same_rows(jobs.simhash_groups(spark, source), expected)


@pytest.mark.parametrize(("distance", "corpus"), [(0, 1), (4, 1), (4, 10**8), (7, 1)])
def test_link_fingerprints_preserves_connected_components(
    either, monkeypatch, distance, corpus
):
    masks = simhash.grid_masks(corpus, distance)
    monkeypatch.setattr(simhash, "grid_masks", lambda *_: masks)
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < 300:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed_fingerprints = (
        np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    )
    fingerprints_df = create_small_dataframe(
        either, zip(signed_fingerprints), "fingerprint bigint"
    )
    actual = np.eye(len(signed_fingerprints), dtype=bool)
    for a, b in link_fingerprints(fingerprints_df, distance).collect():
        actual[signed_fingerprints.index(a), signed_fingerprints.index(b)] = True
    expected = within_hamming_distance(
        [value % 2**64 for value in signed_fingerprints], distance
    )
    assert find_connected_components(actual | actual.T) == find_connected_components(
        expected
    )


def test_grid_mask_count_grows_with_corpus_size():
    assert [len(simhash.grid_masks(10**power, 4)) for power in (3, 7, 9)] == [5, 15, 70]


def test_edge_case_rows(either):
    long_text = " ".join(generate_words(1, 70_000))
    rows = [(3, None), (2, ""), (4, " \t\x0b\n")]
    rows += [(6, "One Two"), (5, "one\ntwo"), (7, "one\xa0two")]
    rows += [
        (9, long_text),
        (8, f"{long_text} more"),
        (None, long_text),
        (None, "nameless"),
        (10, "É"),
        (10, "é"),
    ]
    rows += [(11, "a b c d e")] * 2 + [
        (doc_id, "a b c d e") for doc_id in range(12, 60)
    ]
    expected_components = [2, 2, 2, 5, 5, 7, 8, 8, 8, None, 10, 10, *[11] * 50]
    docs_df = with_conflicting_columns(
        create_documents_df(either, rows), "component_id"
    )
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in group_near_duplicates(docs_df).collect()
    ]
    assert_same_rows(
        actual,
        [
            (doc_id, fingerprint(text), component_id)
            for (doc_id, text), component_id in zip(rows, expected_components)
        ],
    )

    deduplicated = records(drop_near_duplicates(docs_df))
    assert (
        preserves_conflicting_columns(deduplicated)
        and list(deduplicated[0]) == docs_df.columns
    )
    assert_same_rows(
        [[row["doc_id"]] for row in deduplicated], zip([2, 5, 7, 8, None, 10, 10, 11])
    )


def test_empty_input(spark):
    assert group_near_duplicates(documents_from_texts(spark, [])).collect() == []
