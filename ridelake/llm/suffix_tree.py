"""Word-level sparse suffix trees: suffix sampling by minimizers, and repeat detection within a group of suffixes.

Each window of words has an *anchor* (minimizer): the start position of the prefix with the smallest hash. Equal
windows have their anchors at the same offset, so indexing only the suffixes that start at an anchor misses no
repeats. Adjacent windows usually share an anchor, and their union is the *anchor span*.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ridelake.llm.words import Words


@dataclass(frozen=True)
class Anchors:
    """Parallel arrays holding each anchor's text index, position, span bounds and prefix hash."""

    owners: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prefixes: np.ndarray

    @classmethod
    def choose(cls, words: Words, window: int, prefix: int) -> Anchors:
        """Select the anchors of all windows of ``window`` words, hashing prefixes of ``prefix`` words."""
        text_indices = words.owners()
        window_starts = np.flatnonzero(
            np.arange(len(text_indices)) + window <= words.bounds[1:][text_indices]
        )
        if not len(window_starts):
            return cls(*[window_starts] * 5)
        positions = np.arange(len(text_indices) - prefix + 1)
        hashes = words.hashes(positions, positions + prefix).view(np.int64)
        # Pack the position into the low bits so that the sliding minimum breaks ties by leftmost position.
        min_keys = (hashes >> 32 << 32) | positions
        width = 1
        while step := min(width, window - prefix + 1 - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        minimizers = min_keys[window_starts] & 0xFFFFFFFF
        first_indices = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last_indices = np.append(first_indices[1:], len(window_starts)) - 1
        anchors = minimizers[first_indices]
        return cls(
            text_indices[anchors],
            anchors,
            window_starts[first_indices],
            window_starts[last_indices] + window,
            hashes[anchors],
        )

    def take(self, indexer: slice | np.ndarray) -> Anchors:
        """Return the anchors selected by a slice, index array or boolean mask."""
        return Anchors(*(values[indexer] for values in vars(self).values()))

    def in_parts(self, batch_size: int) -> Iterator[Anchors]:
        """Iterate over the anchors in order, in batches of at most ``batch_size``."""
        return (
            self.take(slice(start, start + batch_size))
            for start in range(0, len(self.owners), batch_size)
        )


@dataclass(frozen=True)
class SuffixTree:
    """A compact trie stored as sorted ``leaves`` and their longest common prefix (LCP) array, ``branch_depths``.

    An internal node of depth ``d`` is a maximal run of leaves that share a prefix of length at least ``d``.
    """

    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        direction: int,
    ) -> SuffixTree:
        """Build a trie of the sequences beginning at ``starts``, read forwards (1) or backwards (-1)."""
        offsets = np.arange(lengths.max() + 1)
        paths = symbols.take(starts[:, None] + direction * offsets, mode="clip")
        # End each path with a unique terminator so that no path is a prefix of another.
        paths = np.where(
            offsets < lengths[:, None],
            paths,
            -1 - np.arange(len(starts), dtype=symbols.dtype)[:, None],
        )
        leaves = np.argsort(paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel())
        sorted_paths = paths[leaves]
        return cls(
            leaves,
            np.concatenate(
                [[-1], (sorted_paths[1:] != sorted_paths[:-1]).argmax(axis=1)]
            ),
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at ``depth`` or deeper on each sequence's path."""
        node_ids = np.empty_like(self.leaves)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth) - 1
        return node_ids


def find_anchored_repeats(
    spans: Words, anchor_offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of spans that share a window with another span, and the start and end of each repeat.

    ``anchor_offsets`` gives the number of words before each span's anchor. Suffixes under the same internal node
    share a prefix. That match is extended to the left using a second trie of the words preceding the anchors, and
    is a repeat once node depth plus extension reaches ``window`` words. Words are compared exactly.
    """
    symbols = spans.values.dictionary_encode().indices.to_numpy()
    anchors = spans.bounds[:-1] + anchor_offsets
    forward_tree = SuffixTree.build(
        symbols, anchors, spans.counts() - anchor_offsets, 1
    )
    backward_tree = SuffixTree.build(symbols, anchors - 1, anchor_offsets, -1)

    starts = np.zeros_like(anchors)
    ends = np.zeros_like(anchors)
    for extension in range(anchor_offsets.max() + 1):
        node_ids = forward_tree.nodes_at(window - extension)
        candidates = np.flatnonzero(
            (np.bincount(node_ids)[node_ids] > 1) & (anchor_offsets >= extension)
        )
        window_keys = (
            node_ids[candidates] * len(anchor_offsets)
            + backward_tree.nodes_at(extension)[candidates]
        )
        _, group_ids, occurrences = np.unique(
            window_keys, return_inverse=True, return_counts=True
        )
        matches = candidates[occurrences[group_ids] > 1]
        starts[matches] = anchor_offsets[matches] - extension
        ends[matches] = np.maximum(ends[matches], starts[matches] + window)
    repeat_indices = np.flatnonzero(ends)
    return repeat_indices, starts[repeat_indices], ends[repeat_indices]
