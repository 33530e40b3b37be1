import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from frota.llm import jobs
from frota.llm.huffman import HuffmanCode, code_lengths
from frota.llm.token_files import read_token_files, write_token_files
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import pack_token_ids, with_conflicting_columns
from tests.support import assert_same_rows, read_rows

TOKENIZED_SCHEMA = "doc_id bigint, token_ids binary"


def build_expected_layout(docs):
    offsets = accumulate((len(ids) for _, ids in docs), initial=0)
    return [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]


def test_job_matches_reference_tokenizer(spark, source, library, tmp_path):
    rows = read_rows(source, "documents")
    docs = build_expected_layout(
        sorted((row["doc_id"], [*library.encode(row["text"]).ids, 0]) for row in rows)
    )
    actual_df = jobs.token_shards(spark, source, str(tmp_path))
    assert_same_rows(actual_df, [(*doc[:3], zlib.crc32(doc[3])) for doc in docs])
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("*.huff"))
    assert 8 * total_bytes < 11 * sum(doc[2] for doc in docs)


def test_edge_case_rows_round_trip_in_order(either, tmp_path):
    rng = np.random.default_rng(1)
    docs = [(-(2**63), []), (0, [7]), (0, [7]), (0, [70_000, 0]), (1, [3] * 8), (2, [])]
    docs += [
        (n, (rng.zipf(1.3, n) % 900).tolist()) for n in [*range(3, 200), 1_200_000]
    ]
    docs += [(2**63 - 1, [5]), (None, [6])]
    rows = [(doc_id, pack_token_ids(ids) or None) for doc_id, ids in reversed(docs)]
    tokenized_df = with_conflicting_columns(
        create_small_dataframe(either, rows, TOKENIZED_SCHEMA), "n_tokens"
    )
    output_dir = tmp_path / "a [b]"
    write_token_files(
        tokenized_df, str(output_dir), max_bits=11, block_ids=8, shard_bytes=4_000
    )
    assert len(list(output_dir.glob("*.huff"))) > 5

    # Simulate a partial file left behind by a lost executor.
    (output_dir / "tokens-000000-0000-lost.huff").write_bytes(b"HUFF")
    expected = build_expected_layout(docs)
    assert_same_rows(read_token_files(either, str(output_dir)), expected)
    token_range = range(expected[90][1], expected[120][1])
    assert_same_rows(
        read_token_files(either, str(output_dir), token_range), expected[90:120]
    )
    with pytest.raises(FileExistsError):
        write_token_files(tokenized_df, str(output_dir))


@pytest.mark.parametrize("docs", [[], [(1, [])], [(1, [4, 4, 4])]])
def test_round_trip_with_at_most_one_distinct_token_id(spark, tmp_path, docs):
    write_token_files(
        create_small_dataframe(
            spark,
            [(doc_id, pack_token_ids(ids)) for doc_id, ids in docs],
            TOKENIZED_SCHEMA,
        ),
        str(tmp_path),
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), build_expected_layout(docs)
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_bits):
    candidate_lengths = np.array(
        list(product(range(1, max_bits + 1), repeat=len(counts)))
    )
    min_total_bits = (
        candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts
    ).min()
    lengths = code_lengths(np.array(counts), max_bits).astype(int)
    assert (
        lengths @ counts == min_total_bits
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    stream, _, bit_offsets = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert stream.tolist() == [0b0_10_110_11, 0b1_0000000]
    assert code.decode(stream, bit_offsets[[2, 1]], np.array([2, 1])).tolist() == [
        0,
        3,
        4,
    ]


def test_rejects_too_many_token_ids_for_max_bits():
    with pytest.raises(ValueError, match="5 different ids"):
        code_lengths(np.ones(5, int), 2)
