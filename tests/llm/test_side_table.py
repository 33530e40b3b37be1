from collections import Counter

import pytest
from pyspark.sql import functions as F

from frota.llm.side_table import BLOOM_FILTER_BYTES, LookupTable
from frota.sources.scratch import create_small_dataframe
from tests.llm.conftest import LARGE_CORPUS_CONF
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import executed_plan, records, session_with_conf


def multiples_of_seven(spark):
    return LookupTable(spark.range(0, 70_000, 7), "id")


def test_bloom_filter_passes_all_matches_with_few_false_positives(strained):
    candidates_df, unmatched_df = multiples_of_seven(strained).sift(
        strained.range(70_000), F.col("id")
    )
    candidate_ids = {row[0] for row in candidates_df.collect()}
    assert candidate_ids >= set(range(0, 70_000, 7))
    assert len(candidate_ids) - 10_000 < 60_000 / 100
    assert unmatched_df.count() == 70_000 - len(candidate_ids)
    assert "SortMergeJoin" not in executed_plan(unmatched_df)


@pytest.mark.parametrize("sieve_bytes", [0, 64, 4_000])
def test_undersized_bloom_filter_does_not_change_results(spark, sieve_bytes):
    session = session_with_conf(
        spark, LARGE_CORPUS_CONF | {BLOOM_FILTER_BYTES.key: sieve_bytes}
    )
    matched_df = multiples_of_seven(session).matching(session.range(70_000))
    assert sorted(row[0] for row in matched_df.collect()) == list(range(0, 70_000, 7))


def test_matches_join_keys_of_different_types(strained):
    int_keys_df = strained.range(100).select(F.col("id").cast("int"))
    assert multiples_of_seven(strained).matching(int_keys_df).count() == 15


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(1, "one"), (1, "one"), (2, None), (2, None), (None, "nameless")]),
        ("left_semi", [(1, None), (1, None), (None, None)]),
        ("left_anti", [(2, None), (2, None)]),
    ],
)
def test_join_handles_null_and_duplicate_keys_and_conflicting_columns(
    either, how, expected
):
    docs_df = with_conflicting_columns(
        create_documents_df(either, [(doc_id, None) for doc_id in (1, 1, 2, 2, None)])
    )
    notes = [(1, "one"), (None, "nameless"), (3, "unused")]
    lookup = LookupTable(
        create_small_dataframe(either, notes, "document bigint, note string"),
        "document",
    )
    rows = records(lookup.joined(docs_df, F.col("doc_id"), how))
    assert preserves_conflicting_columns(rows)
    assert Counter((row["doc_id"], row.get("note")) for row in rows) == Counter(
        expected
    )


def test_empty_join_inputs(either):
    assert LookupTable(either.range(0), "id").matching(either.range(5)).collect() == []
    assert multiples_of_seven(either).matching(either.range(0)).collect() == []
