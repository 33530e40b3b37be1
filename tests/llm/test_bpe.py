import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from frota.llm import bpe, jobs, tokens
from frota.llm.bpe import BytePairTokenizer
from frota.llm.merge_tree import TOMBSTONE, MergeTable
from frota.llm.tokens import tokenize
from frota.sources.scratch import create_small_dataframe
from tests.llm.support import (
    preserves_conflicting_columns,
    documents_from_texts,
    pack_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_rows, records

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000\0",
    "  ",
    "<|endoftext|>",
    "'s",
    "'",
]
TEXT_FRAGMENTS += ["a", "the", "à", "12", "!?", "😀", "語", "<|", ",", ".", "\u0301"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "aaa",
    "aaa",
    "a   b \n\n c  ",
    "x  <|endoftext|> y",
    "".join(TEXT_FRAGMENTS),
]
EDGE_CASE_TEXTS += ["a" * 50_001, "one two, " * 120_000]


@pytest.fixture(scope="module")
def codec(library):
    return bpe._Codec(library.to_str())


@pytest.fixture(scope="module")
def word_by_word(library):
    return tokens._build_library_encoder(library.to_str())


def test_job_matches_reference_tokenizer(spark, source, library):
    expected = []
    for row in read_rows(source, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        outputs = (
            pack_token_ids(ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        digests = (hashlib.sha256(output).hexdigest() for output in outputs)
        expected.append((row["doc_id"], len(ids), *digests))
    assert_same_rows(jobs.bpe_round_trip(spark, source), expected)


def test_edge_case_texts_round_trip(spark, library):
    docs_df = with_conflicting_columns(
        documents_from_texts(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    )
    tokenizer = BytePairTokenizer(spark)
    expected = [
        pack_token_ids(library.encode(text or "").ids) for text in EDGE_CASE_TEXTS
    ]
    for encoded_df in (tokenizer.encode(docs_df), tokenize(docs_df)):
        rows = sorted(
            records(tokenizer.decode(encoded_df)), key=lambda row: row["doc_id"]
        )
        assert [row["token_ids"] for row in rows] == expected
        assert [row["decoded"] for row in rows] == [
            text or "" for text in EDGE_CASE_TEXTS
        ]
        assert preserves_conflicting_columns(rows)
    assert tokenizer.round_trip(documents_from_texts(spark, [])).collect() == []


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer(codec, word_by_word, library, texts):
    expected = [pack_token_ids(library.encode(text).ids) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected
    assert word_by_word(pa.array(texts)).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(word_by_word, library, monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2_000)
    for text in (generate_text(seed % 3, 200) for seed in range(9)):
        assert word_by_word(pa.array([text])).to_pylist() == [
            pack_token_ids(library.encode(text).ids)
        ]


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    assert codec.decode(pa.array([pack_token_ids(ids)])) == [
        library.decode(ids, skip_special_tokens=False)
    ]


@pytest.mark.parametrize("copies", [1, 50])
def test_merges_leftmost_lowest_rank_pair_first(copies):
    symbols = np.tile([0, 0, 0, 1, 0, 0, 0, 2], copies)
    MergeTable([(0, 2, 3), (0, 0, 4), (4, 3, 5)]).merge(symbols, np.full(copies, 8))
    assert symbols[symbols != TOMBSTONE].tolist() == [4, 0, 1, 5] * copies


def test_non_byte_level_tokenizer_falls_back_to_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    text = "Two  Words"
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, path)
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert tokenize(documents_from_texts(spark, [text]), f"file://{path}").first()[
        "token_ids"
    ] == pack_token_ids(ids)


def test_null_token_ids_decode_to_empty_string(spark):
    df = create_small_dataframe(spark, [(None,)], "token_ids binary")
    assert BytePairTokenizer(spark).decode(df).collect() == [(None, "")]
