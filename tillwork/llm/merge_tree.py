"""Byte-pair encoding (BPE) merges, using a segment tree over the ranks of adjacent pairs.

Each leaf packs the rank of the pair starting at its position with that position, and each internal node holds
the minimum of its children, so the root identifies the leftmost pair with the lowest rank. A merge updates three
leaves, and a word of n symbols takes O(n log n). Words with the same tree height are merged in vectorized batches.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tillwork.llm.batches import lengths_to_offsets

_EMPTY_SLOT = -1
_NO_RANK = (1 << 31) - 1
_SLOTS_PER_BATCH = 1 << 16


class MergeRules:
    """Merge rules ``(left, right, result)`` over token ids, highest priority first."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        left, right, self.results = np.array(rules, np.int64).reshape(-1, 3).T
        pair_keys = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pair_keys, kind="stable")
        self._pairs = pair_keys[self._ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self._pairs.searchsorted(pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_RANK
        )


class MinSegmentTrees:
    """One segment tree per row of ``leaves``, whose width must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        self._width = leaves.shape[1]
        levels = [leaves]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        # Node 1 is the root, and node n has children 2n and 2n + 1. Node 0 is unused padding.
        self._nodes = np.hstack([levels[0], *levels]).ravel()
        self._heights = np.arange(len(levels))

    def roots(self, rows: np.ndarray) -> np.ndarray:
        return self._nodes[2 * self._width * rows + 1]

    def update(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf in each of ``rows`` and recompute its ancestors as a running minimum with their siblings."""
        paths = ((positions + self._width)[:, None] >> self._heights) + (
            2 * self._width * rows
        )[:, None]
        candidates = np.empty_like(paths)
        candidates[:, 0], candidates[:, 1:] = values, self._nodes[paths[:, :-1] ^ 1]
        self._nodes[paths] = np.minimum.accumulate(candidates, axis=1)


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges within each word until no rule matches. Return the resulting tokens and their word offsets."""
    symbols = symbols.copy()
    lengths = np.diff(offsets)
    for width, word_indices in _batch_by_width(lengths):
        has_symbol = np.arange(width) < lengths[word_indices, None]
        positions = (offsets[word_indices, None] + np.arange(width))[has_symbol]
        padded = np.full(has_symbol.shape, _EMPTY_SLOT, np.int64)
        padded[has_symbol] = symbols[positions]
        _merge_rows(padded, merges)
        symbols[positions] = padded[has_symbol]
    is_token = symbols != _EMPTY_SLOT
    return symbols[is_token], lengths_to_offsets(is_token)[offsets]


def _batch_by_width(lengths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (width, word indices) batches, bucketing words by the next power of two above their length."""
    widths = 1 << np.frexp(lengths)[1]
    for width in np.unique(widths[lengths > 1]).tolist():
        word_indices = np.flatnonzero(widths == width)
        batch_size = max(_SLOTS_PER_BATCH // width, 1)
        for start in range(0, len(word_indices), batch_size):
            yield width, word_indices[start : start + batch_size]


def _merge_rows(padded: np.ndarray, merges: MergeRules) -> None:
    """Apply merges in place. Each row must end in an empty slot, which is the sentinel for both word boundaries."""
    symbols, width = padded.ravel(), padded.shape[1]
    slots = np.arange(padded.size).reshape(padded.shape)
    next_slot = np.roll(slots, -1, axis=1).ravel()
    prev_slot = np.roll(slots, 1, axis=1).ravel()

    def encode_leaf(slot: np.ndarray) -> np.ndarray:
        return merges.rank(symbols[slot], symbols[next_slot[slot]]) << 32 | slot

    trees = MinSegmentTrees(encode_leaf(slots))
    rows = np.arange(len(padded))
    while len(rows := rows[trees.roots(rows) < _NO_RANK << 32]):
        rank, left = np.divmod(trees.roots(rows), 1 << 32)
        predecessor = prev_slot[left]
        right = next_slot[left]
        symbols[left], symbols[right] = merges.results[rank], _EMPTY_SLOT
        next_slot[left] = next_slot[right]
        prev_slot[next_slot[right]] = left
        trees.update(rows, right % width, _NO_RANK << 32)
        trees.update(rows, left % width, encode_leaf(left))
        trees.update(rows, predecessor % width, encode_leaf(predecessor))
