"""Byte-pair merges, ordered by a segment tree over the ranks of adjacent pairs.

Leaf ``i`` represents the pair that starts at position ``i`` and stores ``rank * width + i``; each
internal node stores the minimum of its children. The root therefore identifies the lowest-rank
pair, choosing the leftmost on ties. A merge updates three leaves and their ancestors, so a piece
of ``n`` bytes takes O(n log n) time rather than O(n^2).
"""

import numpy as np

from frota.llm.batches import sizes_to_offsets

# Marks a position whose symbol was merged into its left neighbour.
TOMBSTONE = -1

# With fewer pieces of the same width, vectorization is not worth NumPy's fixed overhead.
_MIN_VECTORIZED_BATCH = 32


class MergeTable:
    """BPE merge rules in rank order, each given as its left, right and merged token ids."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._no_rank = len(merges)
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._joined = np.array([merged for _, _, merged in merges], np.int64)
        sorted_pairs = sorted(
            (left << 32 | right, rank) for (left, right), rank in self._rank.items()
        )
        sorted_pairs.append((np.iinfo(np.int64).max, self._no_rank))
        self._pairs, self._pair_ranks = np.array(sorted_pairs, np.int64).T.copy()

    def merge(self, symbols: np.ndarray, sizes: np.ndarray) -> None:
        """Apply the merges in place to each consecutive piece of ``symbols``."""
        offsets = sizes_to_offsets(sizes)
        heights = np.frexp(sizes - 1)[1]
        for height in np.unique(heights[sizes > 1]).tolist():
            piece_indices = np.flatnonzero((heights == height) & (sizes > 1))
            width = 2**height
            if len(piece_indices) < _MIN_VECTORIZED_BATCH:
                for start, end in zip(
                    offsets[piece_indices], offsets[piece_indices + 1], strict=True
                ):
                    symbols[start:end] = self._merge_one(
                        symbols[start:end].tolist(), width
                    )
                continue
            in_bounds = np.arange(width + 1) < sizes[piece_indices, None]
            positions = (offsets[piece_indices, None] + np.arange(width + 1))[in_bounds]
            batch = np.full(in_bounds.shape, TOMBSTONE)
            batch[in_bounds] = symbols[positions]
            self._merge_in_step(batch, width)
            symbols[positions] = batch[in_bounds]

    def _merge_one(self, piece: list[int], width: int) -> list[int]:
        """Apply the merges to a single piece. Tree updates stop at the first unchanged node."""
        get_rank, no_rank = self._rank.get, self._no_rank
        symbols = [*piece, TOMBSTONE]
        prev_pos = [*range(-1, width)]
        next_pos = [*range(1, width + 1)]
        tree = [no_rank * width] * (2 * width)

        def update_tree(pos: int) -> None:
            node = width + pos
            min_key = (
                get_rank((symbols[pos], symbols[next_pos[pos]]), no_rank) * width + pos
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                if tree[node ^ 1] < min_key:
                    min_key = tree[node ^ 1]
                node >>= 1

        for pos in range(len(piece) - 1):
            update_tree(pos)
        while tree[1] < no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = self._joined.item(rank), TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, max(prev_pos[left], 0), left):
                update_tree(pos)
        return symbols[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], self._no_rank
        )

    def _merge_in_step(self, symbols: np.ndarray, width: int) -> None:
        """Apply the merges to a batch with one piece and tree per row, one merge per row per step."""
        prev_pos = np.tile(np.arange(-1, width).clip(0), (len(symbols), 1))
        next_pos = np.tile(np.arange(1, width + 1), (len(symbols), 1))
        tree = np.zeros((len(symbols), 2 * width), np.int64)
        tree[:, width:] = self._ranks(
            symbols[:, :-1], symbols[:, 1:]
        ) * width + np.arange(width)
        levels = [width >> height for height in range(1, width.bit_length())]
        for level in levels:
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

        rows = np.arange(len(symbols))
        flat_tree = tree.reshape(-1)
        while len(rows := rows[tree[rows, 1] < self._no_rank * width]):
            rank, left = np.divmod(tree[rows, 1], width)
            right = next_pos[rows, left]
            symbols[rows, left], symbols[rows, right] = self._joined[rank], TOMBSTONE
            next_pos[rows, left], prev_pos[rows, next_pos[rows, right]] = (
                next_pos[rows, right],
                left,
            )
            positions = np.stack([prev_pos[rows, left], left, right])
            ranks = self._ranks(
                symbols[rows, positions], symbols[rows, next_pos[rows, positions]]
            )
            row_offsets = rows * 2 * width
            node = width + positions
            flat_tree[row_offsets + node] = ranks * width + positions
            for _ in levels:
                node >>= 1
                child = row_offsets + 2 * node
                flat_tree[row_offsets + node] = np.minimum(
                    flat_tree[child], flat_tree[child + 1]
                )
