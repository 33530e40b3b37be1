"""Fuzzy name similarity (0-100), computed on executors over batches of pairs.

All scores build on the indel ratio: 200 times the longest common subsequence (LCS) length over the
combined length. Spark has no built-in for it. Names of similar length score the maximum of the
ratio and 0.95 times the token sort or token set ratio. If one is at least 1.5 times as long, the
shorter is instead compared with every window of the longer (partial ratio), at a reduced weight.
Blank names score 0, and only identical names score 100.

Scoring is vectorized, with one array column per pair. Short names use bit-parallel LCS
(Crochemore et al., 2001); long names and partial ratios use semi-local LCS by seaweed combing
(Tiskin, 2008). Both take O(m * n) time for names of lengths m and n.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# The weight for token-based ratios; the length ratio thresholds for moderate and large length
# differences; and the partial ratio weights for those two cases.
REORDER_SCALE = 0.95
UNEVEN_RATIO, FAR_RATIO = 1.5, 8
UNEVEN_SCALE, FAR_SCALE = 0.9, 0.6

_LANE_BITS = 64
_LETTERS_PER_BATCH = 1 << 17


def similarity(left: Column, right: Column) -> Column:
    """Compute the similarity of two normalized names, treating null as blank."""

    @F.arrow_udf("double")
    def score(left_names: pa.Array, right_names: pa.Array) -> pa.Array:
        encoded = (
            pa.concat_arrays([left_names, right_names])
            .fill_null("")
            .dictionary_encode()
        )
        names = encoded.dictionary.to_pylist()
        left_ids, right_ids = (
            encoded.indices.to_numpy().astype(np.int64).reshape(2, len(left_names))
        )
        pairs, row_to_pair = np.unique(
            left_ids * len(names) + right_ids, return_inverse=True
        )
        return pa.array(
            NameBatch(names).scores(*np.divmod(pairs, len(names)))[row_to_pair]
        )

    return score(left, right)


class NameBatch:
    """A batch of distinct names in three forms: original (0), token-sorted (1), token set (2)."""

    def __init__(self, names: Sequence[str]):
        self.names, self._bags = names, []
        sorted_tokens = [sorted(filter(None, name.split(" "))) for name in names]
        token_sets = [list(dict.fromkeys(tokens)) for tokens in sorted_tokens]
        token_set_texts = [
            "".join(token + " " for token in tokens) for tokens in token_sets
        ]
        forms = [*names, *map(" ".join, sorted_tokens), *token_set_texts]
        sizes = np.array([len(form) for form in forms], np.int32)
        self.sizes = sizes.reshape(3, -1)
        self.starts = (sizes.cumsum() - sizes).reshape(3, -1)
        # Character and token IDs start at 1; the 0 appended to both arrays pads short names.
        code_points = _code_points("".join(forms))
        self.letters = np.append(
            np.unique(code_points, return_inverse=True)[1] + 1, 0
        ).astype(np.int32)
        all_tokens = [token for tokens in token_sets for token in tokens]
        vocab = {}
        token_ids = np.array(
            [vocab.setdefault(t, len(vocab) + 1) for t in all_tokens], np.int32
        )
        char_token_ids = token_ids.repeat([len(token) + 1 for token in all_tokens])
        self.word_of_letter = np.pad(
            char_token_ids, (len(code_points) - len(char_token_ids), 1)
        )

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the similarity of each pair of names, given their indices in the batch."""
        result = np.zeros(len(left))
        min_size, max_size = np.sort(self.sizes[0][[left, right]], axis=0)
        non_blank = (self.sizes[1][left] > 0) & (self.sizes[1][right] > 0)
        use_partial = max_size >= UNEVEN_RATIO * min_size
        # Bucket pairs by length, so that one very long name does not force padding on the others.
        widths = _LANE_BITS << np.ceil(np.log2(max_size // _LANE_BITS + 1)).astype(int)
        for scorer, mask in (
            (self._even, non_blank & ~use_partial),
            (self._uneven, non_blank & use_partial),
        ):
            for width in np.unique(widths[mask]):
                pairs = np.flatnonzero(mask & (widths == width))
                pairs = pairs[max_size[pairs].argsort()]
                batch_size = max(1, _LETTERS_PER_BATCH // width)
                for batch in np.split(pairs, range(batch_size, len(pairs), batch_size)):
                    result[batch] = scorer(left[batch], right[batch])
        return result

    def ceilings(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute a cheap upper bound on the score of each left name against each right name.

        The LCS length cannot exceed the number of shared characters. Skipping a character also
        breaks a bigram, so a long LCS requires many shared bigrams.
        """
        self._bags = self._bags or self._fill_bags()
        chars, bigrams, token_chars = (
            _count_shared_items(*bag, left, right) for bag in self._bags
        )

        def max_ratio(total_size: np.ndarray) -> np.ndarray:
            max_lcs = np.minimum(chars, (bigrams + total_size + 1) // 3)
            return _ratio(np.minimum(max_lcs, total_size // 2), total_size)

        sizes_a = self.sizes[:, left, None]
        sizes_b = self.sizes[:, None, right]
        token_bound = np.maximum(
            max_ratio(sizes_a[1] + sizes_b[1]), max_ratio(sizes_a[2] + sizes_b[2] - 2)
        )
        full_bound = REORDER_SCALE * np.maximum(
            token_bound, _subset_ratio(token_chars, sizes_a[2], sizes_b[2])
        )
        min_size = np.minimum(sizes_a[1], sizes_b[1])
        max_window_lcs = np.minimum(
            np.minimum(chars, min_size), (bigrams + min_size + 1) / 2
        )
        partial_bound = np.maximum(
            _ratio(max_window_lcs, min_size + max_window_lcs),
            REORDER_SCALE * 100 * (token_chars > 0),
        )
        scale = _partial_ratio_scale(sizes_a[0], sizes_b[0])
        upper_bound = np.maximum(
            max_ratio(sizes_a[0] + sizes_b[0]),
            np.where(scale > 0, scale * partial_bound, full_bound),
        )
        return upper_bound * (min_size > 0)

    def _fill_bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Build multisets of characters, bigrams and token characters, ignoring token order."""
        name_ids = np.arange(self.sizes.shape[1])
        char_name_ids = name_ids.repeat(self.sizes[0])
        set_name_ids = name_ids.repeat(self.sizes[2])
        padded = _code_points("".join(f" {name} " for name in self.names)).astype(
            np.int64
        )
        bigrams = np.delete(
            padded << 21 | np.roll(padded, -1), (self.sizes[0] + 2).cumsum() - 1
        )
        return [
            _encode_multisets(char_name_ids, self.letters[: len(char_name_ids)]),
            _encode_multisets(name_ids.repeat(self.sizes[0] + 1), bigrams),
            _encode_multisets(
                set_name_ids, self.word_of_letter[-len(set_name_ids) - 1 : -1]
            ),
        ]

    def _places(self, form: int, name_ids: np.ndarray) -> np.ndarray:
        """Return a form's character indices: a row per position, a column per name, -1 padded."""
        sizes = self.sizes[form][name_ids]
        offsets = np.arange(sizes.max())[:, None]
        return np.where(offsets < sizes, self.starts[form][name_ids] + offsets, -1)

    def _texts(self, form: int, *sides: np.ndarray) -> list[np.ndarray]:
        return [self.letters[self._places(form, name_ids)] for name_ids in sides]

    def _plain(self, form: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self.sizes[form]
        return _ratio(
            _lcs_length(*self._texts(form, left, right)), sizes[left] + sizes[right]
        )

    def _even(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices_a = self._places(2, left)
        indices_b = self._places(2, right)
        tokens_a = self.word_of_letter[indices_a]
        tokens_b = self.word_of_letter[indices_b]
        only_in_a = np.ones(indices_a.shape, bool)
        only_in_b = np.ones(indices_b.shape, bool)
        for row, tokens in enumerate(tokens_b):
            differs = tokens_a != tokens
            only_in_a &= differs
            only_in_b[row] = differs.all(axis=0)
        shared_size = (~only_in_a & (indices_a >= 0)).sum(axis=0)
        diff_lcs = _lcs_length(
            self.letters[indices_a] * only_in_a, self.letters[indices_b] * only_in_b
        )
        size_a = self.sizes[2][left]
        size_b = self.sizes[2][right]
        token_set_ratio = np.maximum(
            _ratio(shared_size + diff_lcs - 1, size_a + size_b - 2),
            _subset_ratio(shared_size, size_a, size_b),
        )
        token_score = REORDER_SCALE * np.maximum(
            self._plain(1, left, right), token_set_ratio
        )
        return np.maximum(self._plain(0, left, right), token_score)

    def _uneven(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        tokens_a, tokens_b = (
            self.word_of_letter[self._places(2, side)] for side in (left, right)
        )
        disjoint = np.ones(len(left), bool)
        for tokens in tokens_b:
            disjoint &= (tokens == 0) | (tokens_a != tokens).all(axis=0)
        token_score = np.full(len(left), 100.0)
        if disjoint.any():
            token_score[disjoint] = _partial_ratio(
                *self._texts(1, left[disjoint], right[disjoint])
            )
        partial_score = np.maximum(
            _partial_ratio(*self._texts(0, left, right)), REORDER_SCALE * token_score
        )
        scale = _partial_ratio_scale(self.sizes[0][left], self.sizes[0][right])
        return np.maximum(self._plain(0, left, right), scale * partial_score)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _encode_multisets(
    name_ids: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode multisets as sets by giving each repeat of an item within a name its own ID."""
    order = np.lexsort((items, name_ids))
    name_ids = name_ids[order]
    items = items[order].astype(np.int64)
    positions = np.arange(len(order))
    is_first = (np.diff(name_ids, prepend=-1) != 0) | (np.diff(items, prepend=-1) != 0)
    occurrence = positions - np.maximum.accumulate(positions * is_first)
    item_ids = np.unique(items, return_inverse=True)[1]
    return (
        name_ids,
        np.unique(item_ids * len(order) + occurrence, return_inverse=True)[1],
    )


def _count_shared_items(
    name_ids: np.ndarray, items: np.ndarray, *sides: np.ndarray
) -> np.ndarray:
    """Count the items shared by each left and right name. Both sides must be sorted ascending."""
    masks = [np.isin(name_ids, side) for side in sides]
    size = items.max(initial=0) + 1
    in_both = np.logical_and(
        *(np.bincount(items[mask], minlength=size) for mask in masks)
    )
    columns, matrices = in_both.cumsum() - 1, []
    for side, mask in zip(sides, masks, strict=True):
        mask = mask & in_both[items]
        matrices.append(np.zeros((len(side), in_both.sum()), np.float32))
        matrices[-1][np.searchsorted(side, name_ids[mask]), columns[items[mask]]] = 1
    return (matrices[0] @ matrices[1].T).astype(np.int32)


def _ratio(lcs_length: np.ndarray, total_size: np.ndarray) -> np.ndarray:
    return 200.0 * lcs_length / np.maximum(total_size, 1)


def _subset_ratio(
    shared_size: np.ndarray, size_a: np.ndarray, size_b: np.ndarray
) -> np.ndarray:
    """Score the shared tokens against the smaller token set. All sizes include a trailing space."""
    return _ratio(
        np.maximum(shared_size - 1, 0), shared_size + np.minimum(size_a, size_b) - 2
    )


def _partial_ratio_scale(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the partial ratio weight, or 0 where lengths are too similar for partial matching."""
    min_size = np.minimum(size_a, size_b)
    max_size = np.maximum(size_a, size_b)
    scale = np.where(max_size < FAR_RATIO * min_size, UNEVEN_SCALE, FAR_SCALE)
    return scale * (max_size >= UNEVEN_RATIO * min_size)


def _semi_local_lcs(pattern: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Return, for each text character, the earliest window start for which it extends the LCS.

    A window's LCS length with the pattern is the number of its characters whose value is at most
    the window's start. In seaweed combing, strands run along the rows and columns of the alignment
    grid; two strands that meet cross unless the characters match or they have already crossed.
    """
    rows, columns = len(pattern), len(text)
    strands = np.arange(
        1 - rows, columns + 1, dtype=np.min_scalar_type(-rows - columns)
    )
    horizontal, vertical = np.split(
        np.repeat(strands[:, None], pattern.shape[1], axis=1), [rows]
    )
    pattern = pattern[::-1].copy()
    text = np.where(text > 0, text, -1)
    for diagonal in range(1 - rows, columns):
        start = max(diagonal, 0)
        stop = min(diagonal + rows, columns)
        row_slice = slice(start - diagonal, stop - diagonal)
        delta = vertical[start:stop] - horizontal[row_slice]
        delta *= (pattern[row_slice] == text[start:stop]) | (delta < 0)
        horizontal[row_slice] += delta
        vertical[start:stop] -= delta
    return vertical


def _lcs_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    pattern, text = sorted((left, right), key=len)
    if len(pattern) > _LANE_BITS:
        return (_semi_local_lcs(pattern, text) <= 0).sum(axis=0)
    pair_ids = np.arange(pattern.shape[1])
    char_masks = np.zeros(
        (max(pattern.max(), text.max()) + 1) * len(pair_ids), np.uint64
    )
    for position, indices in enumerate(pattern * len(pair_ids) + pair_ids):
        char_masks[indices] |= 1 << position
    char_masks[pair_ids] = 0
    unmatched = ~np.zeros(len(pair_ids), np.uint64)
    for mask in char_masks[text * len(pair_ids) + pair_ids]:
        matches = unmatched & mask
        unmatched = (unmatched + matches) | (unmatched - matches)
    return np.bitwise_count(~unmatched).astype(int)


def _partial_ratio(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the shorter text's best ratio against any window, prefix or suffix of the longer."""
    result = np.zeros(left.shape[1])
    for pattern, text in ((left, right), (right, left)):
        size = np.count_nonzero(pattern, axis=0)
        text_size = np.count_nonzero(text, axis=0)
        mask = size <= text_size
        if not mask.any():
            continue
        size, text_size = size[mask], text_size[mask]
        starts = _semi_local_lcs(
            pattern[: size.max(), mask], text[: text_size.max(), mask]
        ).clip(0)
        position, pair_id = np.ogrid[: len(starts), : len(size)]
        prefix_ratios = _ratio((starts == 0).cumsum(axis=0), size + position + 1) * (
            position < size
        )
        # A character counts toward every window that contains it, from its earliest start onward.
        first_window = np.maximum(starts, position - size + 1) * len(size) + pair_id
        entry_counts = np.bincount(first_window.ravel(), minlength=starts.size)[
            : starts.size
        ]
        window_lcs = entry_counts.reshape(starts.shape).cumsum(axis=0) - position
        window_ratios = _ratio(
            window_lcs, size + np.clip(text_size - position, 0, size)
        )
        result[mask] = np.maximum(
            result[mask], np.maximum(prefix_ratios, window_ratios).max(axis=0)
        )
    return result


# Pickle this module by value with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
