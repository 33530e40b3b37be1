import hashlib
import random
import re
from collections import defaultdict

import pytest

from frota.llm import decontamination, jobs
from frota.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    index_benchmark,
)
from frota.llm.sql import BENCHMARK_OVERLAP
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    run_reference_sql,
    create_documents_df,
    preserves_conflicting_columns,
    generate_words,
    documents_from_texts,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    record_calls,
    executed_plan,
    max_method_bytecode_size,
    read_rows,
    records,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_searcher(items, window_words=10):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_words + 1, 1) if words else 0):
            item_ids_by_window[tuple(words[start : start + window_words])].add(item_id)
    window_lengths = set(map(len, item_ids_by_window))

    def search(text):
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in window_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        return len(words), hit_positions, sorted(matched_ids - {None})

    return search


def assert_matches_brute_force(spark, docs, items, window_words=10, gram_words=5):
    index = index_benchmark(
        create_small_dataframe(spark, items, BENCHMARK_SCHEMA),
        window_words=window_words,
        gram_words=gram_words,
    )
    rows = records(
        find_contamination(
            with_conflicting_columns(create_documents_df(spark, docs), "n_hit"), index
        )
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in rows], docs)
    assert preserves_conflicting_columns(rows)
    search = build_searcher(items, window_words)
    for row in rows:
        hit_positions = {
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        }
        assert (row["n_words"], hit_positions, row["item_ids"]) == search(row["text"])
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
    return index, [(doc_id, text) for doc_id, text in docs if not search(text)[1]]


def test_job_matches_brute_force_and_sql(spark, source):
    search = build_searcher(
        [tuple(row.values()) for row in read_rows(source, "benchmark")]
    )
    expected = []
    for row in read_rows(source, "documents"):
        n_words, hit_positions, item_ids = search(row["text"])
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    actual = jobs.benchmark_overlap(spark, source).toArrow()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, run_reference_sql(source, BENCHMARK_OVERLAP))


def test_edge_case_rows(either):
    long_item = " ".join(generate_words(1, 25))
    filler = " ".join(generate_words(2, 100_000))
    ten_words, nine_words = (" ".join(long_item.split()[3:stop]) for stop in (13, 12))
    items = [
        (10, long_item),
        (9, long_item),
        (9, ten_words),
        (3, "Zwölf"),
        (4, "x Y"),
        (5, "q r s t u v w"),
    ]
    items += [(None, "no name here"), (6, None), (7, " ?! ")]
    docs = [
        (1, None),
        (2, ""),
        (3, nine_words),
        (4, ten_words.upper().replace(" ", "_,\n")),
        (5, "ZWÖLF"),
    ]
    docs += [
        (6, "zwölf x y x-y"),
        (7, f"{filler} {long_item}"),
        (8, "no name here"),
        (8, "clean"),
    ]
    docs += [
        (None, "q r s t u v w"),
        (None, "q r s t u v"),
        *[(11, f"{ten_words} so {ten_words}")] * 30,
    ]
    index, clean_docs = assert_matches_brute_force(either, docs, items)
    assert_same_rows(
        drop_contaminated(create_documents_df(either, docs), index), clean_docs
    )


@pytest.mark.parametrize(
    ("size", "gram", "lengths"), [(10, 5, [10, 40]), (8, 2, [5, 6, 8, 12])]
)
def test_finds_all_windows_when_hashes_tie(spark, size, gram, lengths):
    rng = random.Random(size)
    items = [
        (item_id, " ".join(rng.choices("ab", k=n))) for item_id, n in enumerate(lengths)
    ]
    docs = [(n, " ".join(rng.choices("ab", k=n))) for n in range(150)] + [
        (150, "a " * 40)
    ]
    assert_matches_brute_force(spark, docs, [*items, (99, "a " * 11)], size, gram)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    index = index_benchmark(
        create_small_dataframe(spark, [(1, "some words")], BENCHMARK_SCHEMA)
    )
    assert find_contamination(documents_from_texts(spark, []), index).collect() == []


def test_word_boundaries_match_brute_force(spark):
    # Synthetic input covering control characters, punctuation and non-ASCII characters.
    chars = [*map(chr, range(0x100)), "\u2028", "İ", "Σ", "🚗"]
    docs = [
        (doc_id, f"{char}X{char}{char}y{char}") for doc_id, char in enumerate(chars)
    ]
    docs += [(None, None), (None, "x y"), (1, ""), (1, " ,"), (1, "x")]
    assert_matches_brute_force(spark, docs, [(1, "x y"), (2, "ΣxΣΣyΣ"), (3, "éxééyé")])


@pytest.mark.parametrize(("size", "gram"), [(10, 5), (24, 3)])
def test_fingerprint_codegen_stays_within_jit_limit(spark, monkeypatch, size, gram):
    rng = random.Random(size)
    item_words = rng.choices("abc", k=size + 9)
    docs = [
        (
            n,
            " ".join(
                rng.choices("abc", k=n % 7) + item_words[n % 11 :][: size - 1 + n % 5]
            ),
        )
        for n in range(120)
    ]
    index, _ = assert_matches_brute_force(
        spark, docs, [(1, " ".join(item_words))], size, gram
    )
    staging_calls = record_calls(monkeypatch, decontamination, "staged_table")
    drop_contaminated(create_documents_df(spark, docs), index)
    (hits_df,) = staging_calls[0]
    assert "lambdafunction" not in executed_plan(hits_df)
    assert max_method_bytecode_size(hits_df) <= 8_000
