"""Toxicity scoring with two zstandard dictionaries, one for toxic and one for ordinary text.

Toxic text differs from ordinary text in only a few words. A dictionary trained on a single class
fills up with content common to both, and the noise between two such dictionaries outweighs that
signal. They are therefore trained contrastively: the toxic dictionary holds word prefixes that
indicate toxicity, and the ordinary one holds similar substrings from ordinary text.
"""

import heapq
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, chain, groupby
from typing import NamedTuple

import numpy as np
import zstandard

WINDOW_BYTES = 128

# Maximum dictionary content size. The same amount of padding is appended so that every
# back-reference into the content costs the same number of bits.
DICTIONARY_BYTES = 4096

# Spaces are doubled, so the minimum match covers the first four bytes of a word.
_GAP = b"  "
_SHORTEST_MATCH = 6
_LONGEST_SEGMENT = 16

# A segment's minimum toxic document frequency and minimum toxic-to-ordinary likelihood ratio.
_FEWEST_TEXTS, _LEAST_ODDS = 3, 10

# A text's weight decays with each segment that covers it, so similar texts cannot fill the
# dictionary. A segment must cover a minimum absolute weight and a minimum fraction of the total.
_WEIGHT_LEFT = 0.6
_LEAST_WORTH = 1.5
_LEAST_SHARE = 0.005

# Per-byte multiplier on a segment's gain, so a stem is preferred only if it is clearly better.
_LENGTH_BONUS = 1.005

# A text is scored on its most toxic run of this many windows. A few extra neutral windows smooth
# the scores of short texts.
_RUN_WINDOWS, _NEUTRAL_WINDOWS = 64, 4

# Pad each window with repeated bytes so the compressor does not store it as incompressible.
_FRAME_PADDING = b"\1" * 16

_WINDOW_PATTERN = re.compile(
    rb"(?s).{1,%d}(?= |\Z)|.{1,%d}" % (WINDOW_BYTES, WINDOW_BYTES)
)
_NON_ALNUM_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class Dictionaries(NamedTuple):
    toxic: bytes = b""
    ordinary: bytes = b""


def _normalize_text(text: str) -> bytes:
    return f" {text.lower()}".encode().translate(_NON_ALNUM_TO_SPACE)


def _words(text: str) -> set[bytes]:
    return set(_normalize_text(text).split())


def _word_prefixes(word: bytes) -> Iterator[bytes]:
    for size in range(_SHORTEST_MATCH, min(len(_GAP + word), _LONGEST_SEGMENT) + 1):
        yield (_GAP + word)[:size]
    if _SHORTEST_MATCH <= len(padded_word := _GAP + word + _GAP) <= _LONGEST_SEGMENT:
        yield padded_word


def _skip_near_duplicates(texts: Sequence[str]) -> Iterator[str]:
    """Skip near-duplicate texts, whose rare words would otherwise look typical of the class."""
    seen = np.zeros(2 * sum(map(len, texts)) + 1, bool)
    for text in texts:
        words = _normalize_text(text).split()
        trigrams = map(b" ".join, zip(words, words[1:], words[2:]))
        buckets = np.fromiter(map(zlib.crc32, trigrams), np.int64) % len(seen)
        if 2 * seen[buckets].sum() <= len(buckets):
            seen[buckets] = True
            yield text


def _find_toxic_prefixes(
    toxic_texts: Sequence[str], ordinary_counts: Counter, min_odds: float
) -> Iterator[tuple]:
    """Yield (prefix, toxic occurrences, ordinary count) for each prefix that indicates toxicity."""
    toxic_counts = Counter(w for text in toxic_texts for w in _words(text))
    toxic_prefixes = {}
    occurrences = defaultdict(set)
    # Group words by their first two bytes to limit the number of prefixes held in memory.
    for _, group in groupby(
        sorted(chain(ordinary_counts, toxic_counts.keys() - ordinary_counts)),
        lambda w: w[:2],
    ):
        toxic_prefix_counts = defaultdict(int)
        ordinary_prefix_counts = defaultdict(int)
        for word in group:
            toxic_count = toxic_counts.get(word, 0)
            ordinary_count = ordinary_counts.get(word, 0)
            for prefix in _word_prefixes(word):
                toxic_prefix_counts[prefix] += toxic_count
                ordinary_prefix_counts[prefix] += ordinary_count
        for prefix, count in ordinary_prefix_counts.items():
            if toxic_prefix_counts[prefix] >= max(
                _FEWEST_TEXTS, min_odds * (count + 1)
            ):
                toxic_prefixes[prefix] = count
    prefixes_by_word = {
        word: matches
        for word in toxic_counts
        if (matches := toxic_prefixes.keys() & _word_prefixes(word))
    }
    for text_index, text in enumerate(toxic_texts):
        for word in prefixes_by_word.keys() & _words(text):
            for prefix in prefixes_by_word[word]:
                occurrences[prefix].add((text_index, word))
    return (
        (prefix, matches, toxic_prefixes[prefix])
        for prefix, matches in occurrences.items()
    )


def _greedy_set_cover(candidates: Iterable[tuple], text_count: int) -> list[bytes]:
    """Greedily select the segments with the highest weighted coverage of toxic texts.

    A stem replaces longer selected segments if it gains enough from the words they do not cover.
    """
    weights, selected = np.ones(text_count), {}
    heap = sorted((-np.inf, *candidate) for candidate in candidates)
    while heap and sum(map(len, selected)) < DICTIONARY_BYTES:
        _, segment, occurrences, ordinary_count = heapq.heappop(heap)
        subsumed = [other for other in selected if other.startswith(segment)]
        uncovered = sorted(
            {
                text_index
                for text_index, _ in occurrences.difference(
                    *map(selected.get, subsumed)
                )
            }
        )
        gain = (
            weights[uncovered].sum()
            * len(occurrences)
            / (len(occurrences) + ordinary_count + 1)
        )
        gain *= _LENGTH_BONUS ** (len(segment) - _SHORTEST_MATCH)
        if gain < max(_LEAST_WORTH, _LEAST_SHARE * text_count) or segment.startswith(
            tuple(selected)
        ):
            continue
        if heap and gain < -heap[0][0]:
            heapq.heappush(heap, (-gain, segment, occurrences, ordinary_count))
        else:
            selected = {
                other: selected[other] for other in selected if other not in subsumed
            }
            selected[segment] = occurrences
            weights[uncovered] *= _WEIGHT_LEFT
    return list(selected)


def _find_false_positives(
    segments: list[bytes], ordinary_counts: Counter
) -> list[bytes]:
    """Return the longest substrings that benign words share with a segment, most frequent first."""
    substrings = {
        segment[start:stop]
        for segment in segments
        for stop in range(len(segment) + 1)
        for start in range(stop - _SHORTEST_MATCH + 1)
    }
    longest_first = sorted(substrings, key=len, reverse=True)
    find_matches = re.compile(
        b"|".join(map(re.escape, longest_first)) or b"(?!)"
    ).findall
    match_counts = Counter()
    toxic_prefixes = tuple(segments)
    for word, count in ordinary_counts.items():
        padded_word = _GAP + word + _GAP
        ngrams = (
            padded_word[offset : offset + _SHORTEST_MATCH]
            for offset in range(len(word))
        )
        if not substrings.isdisjoint(ngrams) and not padded_word.startswith(
            toxic_prefixes
        ):
            match_counts.update(dict.fromkeys(find_matches(padded_word), count))
    # The compressor checks only one match candidate, so a substring would shadow a longer entry.
    frequent = [match for match in match_counts if match_counts[match] >= _FEWEST_TEXTS]
    maximal = [
        match for match in frequent if sum(match in other for other in frequent) == 1
    ]
    return sorted(maximal, key=lambda match: (-match_counts[match], match))


def _pack_dictionary(segments: list[bytes]) -> bytes:
    """Pack as many segments as fit, in reverse order because the compressor favors later entries."""
    ends = accumulate(len(segment) + 1 for segment in segments)
    return b"\0".join(
        [s for s, end in zip(segments, ends) if end <= DICTIONARY_BYTES][::-1]
    )


def train_dictionaries(
    toxic_texts: Sequence[str], ordinary_texts: Sequence[str]
) -> Dictionaries:
    """Train both dictionaries, returning empty ones if either class has no texts."""
    if not toxic_texts or not ordinary_texts:
        return Dictionaries()
    toxic_texts = list(_skip_near_duplicates(toxic_texts))
    ordinary_counts = Counter(word for text in ordinary_texts for word in _words(text))
    min_odds = (
        _LEAST_ODDS * sum(map(len, toxic_texts)) / max(sum(map(len, ordinary_texts)), 1)
    )
    segments = _greedy_set_cover(
        _find_toxic_prefixes(
            toxic_texts, ordinary_counts, min(min_odds, len(toxic_texts) / 2)
        ),
        len(toxic_texts),
    )
    return Dictionaries(
        _pack_dictionary(segments),
        _pack_dictionary(_find_false_positives(segments, ordinary_counts)),
    )


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    """Build a compressor that stores literals uncompressed, so output size reflects only matches."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_SHORTEST_MATCH,
        hash_log=15,
    )
    padded = content.rjust(DICTIONARY_BYTES + 1, b"\0") + bytes(DICTIONARY_BYTES)
    dictionary = zstandard.ZstdCompressionDict(padded, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=parameters
    ).compress


class CompressionScorer:
    """Score toxicity by comparing each window's compressed size under both dictionaries."""

    def __init__(self, toxic_dictionary: bytes, ordinary_dictionary: bytes):
        self._as_toxic = _build_compressor(toxic_dictionary)
        self._as_ordinary = _build_compressor(ordinary_dictionary)

    def saving(self, text: str) -> float:
        """Return the peak smoothed rolling mean of bytes saved per window by the toxic dictionary."""
        windows = _WINDOW_PATTERN.findall(_normalize_text(text))
        padded_windows = (
            _FRAME_PADDING + window.replace(b" ", _GAP) + _GAP + _FRAME_PADDING
            for window in windows
        )
        savings = [
            max(len(self._as_ordinary(w)) - len(self._as_toxic(w)), 0)
            for w in padded_windows
        ]
        prefix_sums = [0, *accumulate(savings)]
        run_length = min(len(savings), _RUN_WINDOWS)
        max_saving = max(
            end - start for start, end in zip(prefix_sums, prefix_sums[run_length:])
        )
        return max_saving / (run_length + _NEUTRAL_WINDOWS)
