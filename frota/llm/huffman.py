"""Canonical, length-limited Huffman coding, vectorized over blocks of ids."""

import numpy as np

from frota.llm.batches import sizes_to_offsets

# A code must fit in 32 bits, including an offset of up to 7 bits within its first byte.
MAX_CODE_BITS = 24

# A decoding table entry stores the code length in this many low bits, and the id in the rest.
_LENGTH_BITS = 5


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``, with length 0 for unused ids.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When frequencies are tied, the
    smaller id never gets the shorter code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} different ids cannot have codes of up to {max_bits} bits"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_count]
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = items.argsort(kind="stable")
        levels.append(order < len(leaves))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[ids_by_count[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code for the given lengths, assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths
        self._width = int(lengths.max(initial=1))
        used_ids = np.flatnonzero(lengths)
        ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        spans = 1 << (self._width - lengths[ids].astype(np.int64))
        self._top_aligned = np.zeros(len(lengths), np.uint64)
        self._top_aligned[ids] = sizes_to_offsets(spans)[:-1].astype(np.uint64) << (
            64 - self._width
        )
        self._table = np.repeat(
            (ids << _LENGTH_BITS | lengths[ids]).astype(np.uint32), spans
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode the sequences delimited by ``offsets``, aligning each to a byte boundary.

        Returns the encoded bytes, the byte offset of each sequence, and the bit offset of each id.
        """
        unpadded_offsets = sizes_to_offsets(self._lengths.take(ids))
        byte_offsets = sizes_to_offsets((np.diff(unpadded_offsets[offsets]) + 7) // 8)
        padding = (8 * byte_offsets - unpadded_offsets[offsets])[:-1]
        bit_offsets = unpadded_offsets[:-1] + np.repeat(padding, np.diff(offsets))

        # Pack the codes that start in the same 32-bit word; overflow bits go to the next word.
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        word_indices = bit_offsets >> 5
        word_starts = np.flatnonzero(np.diff(word_indices, prepend=-1))
        shifted = self._top_aligned.take(ids) >> (bit_offsets & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(shifted, word_starts)
        words[word_indices[word_starts]] = packed >> 32
        words[word_indices[word_starts] + 1] |= packed
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            bit_offsets,
        )

    def decode(
        self, stream: np.ndarray, bit_offsets: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Decode and concatenate the blocks that start at ``bit_offsets`` and hold ``sizes`` ids.

        Blocks are independent, so each step decodes the next id of every block in one table lookup.
        """
        padded = np.concatenate([stream, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(stream), ">u4", padded, strides=1).astype(np.uint32)
        offsets = sizes_to_offsets(sizes)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_offsets = bit_offsets[longest_first].astype(np.int64)
        output_offsets = offsets[longest_first]
        active_counts = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ids = np.empty(offsets[-1], np.uint32)
        for step, n_active in enumerate(active_counts.tolist()):
            cursors = bit_offsets[:n_active]
            lookahead = windows.take(cursors >> 3) << (cursors & 7).astype(np.uint32)
            entries = self._table.take(lookahead >> (32 - self._width))
            ids[output_offsets[:n_active] + step] = entries >> _LENGTH_BITS
            cursors += entries & (2**_LENGTH_BITS - 1)
        return ids
