"""Byte-level BPE encoding and decoding, with token ids matching the ``tokenizers`` library.

Merging and decoding are implemented here. The library is used only for pre-tokenization, because
its definition of a letter depends on its own Unicode version.
"""

import json
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from frota.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_lazy_model,
    sanitize_utf8,
    with_batch_columns,
)
from frota.llm.merge_tree import TOMBSTONE, MergeTable
from frota.llm.tokens import (
    TEXT_BATCH_BYTES,
    TOKEN_ID,
    WordCache,
    build_char_to_byte_map,
    is_plain_byte_level,
    read_tokenizer,
)


class _Codec:
    """Batch encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, tokenizer_json: str):
        tokenizer = json.loads(tokenizer_json)
        char_to_byte = build_char_to_byte_map()
        vocab = tokenizer["model"]["vocab"]
        merges = tokenizer["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )
        max_code_point = max(map(ord, char_to_byte))
        self._symbols = np.array(
            [vocab.get(chr(code), TOMBSTONE) for code in range(max_code_point + 1)]
        )
        self._cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._around_added = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self.encode = WordCache(self._encode_words).encode

        # Out-of-range ids map to an extra empty entry after the last token.
        token_to_id = vocab | self._added
        token_bytes = [b""] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_level = all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens, word_offsets, added_ids = [], [0], {}
        for word in words.to_pylist():
            for part in self._around_added(word):
                if part in self._added:
                    added_ids[len(pre_tokens)] = self._added[part]
                    pre_tokens.append("\0")
                else:
                    pre_tokens += [pre_token for pre_token, _ in self._cut(part)]
            word_offsets.append(len(pre_tokens))
        symbols = self._symbols[
            np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        ]
        sizes = np.fromiter(map(len, pre_tokens), np.int64)
        pre_token_offsets = sizes_to_offsets(sizes)
        symbols[pre_token_offsets[list(added_ids)]] = list(added_ids.values())
        self._merges.merge(symbols, sizes)
        valid_mask = symbols != TOMBSTONE
        offsets = (
            sizes_to_offsets(valid_mask)[pre_token_offsets[word_offsets]]
            * TOKEN_ID.itemsize
        )
        return unflatten_bytes(symbols[valid_mask].astype(TOKEN_ID), offsets)

    def decode(self, token_ids: pa.Array) -> list[str]:
        data, offsets = flatten_bytes(token_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError(f"token ids take {TOKEN_ID.itemsize} bytes each")
        clamped_ids = np.minimum(data.view(TOKEN_ID), len(self._spellings) - 1)
        decoded_bytes, token_offsets = flatten_bytes(self._spellings.take(clamped_ids))
        texts = unflatten_bytes(
            decoded_bytes, token_offsets[offsets // TOKEN_ID.itemsize]
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


class BytePairTokenizer:
    """Encode and decode columns with a byte-level BPE tokenizer file, without a shuffle.

    Texts and words are never truncated. Null texts and null token ids are treated as empty. Pairs
    of equal rank merge leftmost first. Duplicate rows are preserved, and empty input yields empty
    output. Existing columns are preserved unless an output column has the same name.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        tokenizer_json = read_tokenizer(spark, tokenizer_file)
        if not is_plain_byte_level(json.loads(tokenizer_json)):
            raise ValueError("the tokenizer is not a plain byte-level BPE")
        self._codec = broadcast_lazy_model(spark, _Codec, tokenizer_json)

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids``. Special tokens in the text map to their ids, but none are inserted."""
        get_codec = self._codec
        text = sanitize_utf8(text_column)

        def encode_batch(texts: pa.Array) -> list:
            return [get_codec().encode(texts)]

        return with_batch_columns(
            docs, text, encode_batch, "token_ids binary", TEXT_BATCH_BYTES
        )

    def decode(self, docs: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add ``decoded``. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        get_codec = self._codec
        ids = F.coalesce(ids_column, F.lit(b""))
        return with_batch_columns(
            docs, ids, lambda batch: [get_codec().decode(batch)], "decoded string"
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Apply ``encode`` and then ``decode`` in a single Python UDF."""
        get_codec = self._codec
        text = sanitize_utf8(text_column)

        def round_trip_batch(texts: pa.Array) -> list:
            ids = get_codec().encode(texts)
            return [ids, get_codec().decode(ids)]

        schema_ddl = "token_ids binary, decoded string"
        return with_batch_columns(
            docs, text, round_trip_batch, schema_ddl, TEXT_BATCH_BYTES
        )
