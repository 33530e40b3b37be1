"""Tokenize text columns, caching token IDs so that each distinct word is encoded only once.

Throughout the package, a document's token IDs are stored as one binary value of little-endian
unsigned 32-bit integers. Trainers memory-map this layout, and Spark copies it as a single buffer.
"""

import json
import os
from array import array
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from frota.llm.batches import (
    MIB,
    slice_by_bytes,
    unflatten_bytes,
    flatten_bytes,
    sizes_to_offsets,
    broadcast_lazy_model,
    sanitize_utf8,
    with_batch_columns,
)
from frota.sources.filesystem import FileSystem

TOKEN_ID = np.dtype("<u4")

# Larger batches have a lower proportion of distinct words.
TEXT_BATCH_BYTES = 8 * MIB

# Size limit for the words and token IDs that each worker caches across batches.
_CACHE_BYTES = 56 * MIB

# Cache misses are encoded in chunks of this size to bound the encoder's memory usage.
_MAX_UNCACHED_BYTES = MIB // 8
_WORDS_PER_RUN = 64

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Options that make special token matching depend on the surrounding text.
_CONTEXT_OPTIONS = ("lstrip", "rstrip", "single_word")

# Options that make a BPE model do more than apply its merges in order.
_MERGE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)

Encoder = Callable[[pa.Array], pa.Array]


def token_count(ids_column: str) -> Column:
    return (F.length(ids_column) / TOKEN_ID.itemsize).cast("bigint")


def read_tokenizer(spark: SparkSession, path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    ``path`` is a local path or a URI. The file is read once and broadcast, so executors do not
    need their own copy.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    if "://" in path:
        return FileSystem(spark, path).read_text(path)
    return Path(path).read_text(encoding="utf-8")


def build_char_to_byte_map() -> dict[str, int]:
    """Map byte-level vocabulary characters to the bytes they represent.

    Printable, non-space bytes use their own code point; the rest use code points from 256 up.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = enumerate(sorted(set(range(256)) - set(printable)), start=256)
    return {chr(byte): byte for byte in printable} | {
        chr(code): byte for code, byte in remapped
    }


def is_plain_byte_level(definition: dict) -> bool:
    """Return whether tokens reproduce the input byte for byte and never cross word boundaries."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, _MERGE_OPTIONS))
        and model["vocab"].keys() >= build_char_to_byte_map().keys()
        and not any(
            set(token["content"]) & set(" \n,.")
            or any(map(token.get, _CONTEXT_OPTIONS))
            for token in definition["added_tokens"]
        )
    )


def _pretoken_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets guaranteed to start a pre-token, regardless of wider context.

    These are spaces or newlines after a non-whitespace character, and commas or periods after a
    lowercase ASCII letter.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    curr = data[2:]
    is_space = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
    after_non_ascii = np.flatnonzero(is_space & (prev >= 0x80))
    is_space[after_non_ascii] = ~np.isin(prev2[after_non_ascii], _WIDE_SPACE_BYTES)
    is_punct = (
        ((curr == ord(",")) | (curr == ord(".")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[2:-1] = is_space | is_punct
    return is_start


class WordCache:
    """Encodes texts word by word, calling ``encode_words`` only for cache misses."""

    def __init__(self, encode_words: Encoder):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        is_start = _pretoken_start_mask(data)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = unflatten_bytes(data, starts).dictionary_encode()
        cache_indices = self._places_of(words.dictionary)
        ids, word_offsets = flatten_bytes(
            self._ids.take(cache_indices).take(words.indices)
        )
        return unflatten_bytes(ids, word_offsets[starts.searchsorted(offsets)])

    def _places_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Add any missing words to the cache and return each word's cache index."""
        # Frequent words tend to be cached first, so evict the newer half when the cache is full.
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        matches = pc.index_in(self._words, distinct_words)
        indices = np.full(len(distinct_words), -1, np.int32)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = distinct_words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = map(
            self._encode_words,
            slice_by_bytes(misses.cast(pa.large_string()), _MAX_UNCACHED_BYTES),
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return indices


def _encode_words_batched(
    encode: Encoder, token_bytes: np.ndarray, words: pa.Array
) -> pa.Array:
    """Encode concatenated words, then split the token IDs by word. This halves tokenizer time."""
    data, offsets = flatten_bytes(words)
    is_split = ~_pretoken_start_mask(data)[offsets]
    is_split[::_WORDS_PER_RUN] = True
    ids = flatten_bytes(
        encode(unflatten_bytes(data, offsets[is_split]).cast(pa.large_string()))
    )[0]
    token_starts = sizes_to_offsets(token_bytes[ids.view(TOKEN_ID)])
    return unflatten_bytes(ids, token_starts.searchsorted(offsets) * TOKEN_ID.itemsize)


def _build_library_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    config = json.loads(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array(
            [array("I", enc.ids).tobytes() for enc in encodings], pa.large_binary()
        )

    if not is_plain_byte_level(config):
        return lambda texts: pa.concat_arrays(
            list(map(encode, slice_by_bytes(texts, _MAX_UNCACHED_BYTES)))
        )
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_bytes = np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
    )
    return WordCache(partial(_encode_words_batched, encode, token_bytes)).encode


def tokenize(
    docs: DataFrame, tokenizer_file: str | None = None, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the full text encoded by the ``tokenizers`` library.

    No special tokens, truncation or padding are applied. Null or empty text produces no token
    IDs. Duplicate rows are preserved, and empty input returns an empty DataFrame. An existing
    ``token_ids`` column is replaced; other columns are preserved.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_lazy_model(
        spark, _build_library_encoder, read_tokenizer(spark, tokenizer_file)
    )

    def encode_batch(texts: pa.Array) -> list:
        return [get_encoder()(texts)]

    text = sanitize_utf8(text_column)
    return with_batch_columns(
        docs, text, encode_batch, "token_ids binary", TEXT_BATCH_BYTES
    )
