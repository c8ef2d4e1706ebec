"""Suffix array over word ids, with vectorized binary search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from wellspark.llm.arrays import expand_ranges, slice_by_size

# Sentinels; word ids start at 1. Matches never span a BARRIER in the text or an END in the query.
BARRIER, END = 0, -1

# Approximate maximum number of occurrences processed per batch.
OCCURRENCE_BATCH_SIZE = 1 << 20


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Return the word positions of a ``BARRIER``-terminated text in lexicographic suffix order.

    Uses prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes on each pass.
    Every barrier has a unique rank, so ties are resolved by the first barrier at the latest.
    """
    suffixes = np.flatnonzero(text != BARRIER)
    ranks = np.arange(len(text))
    tied_indices = np.arange(len(suffixes))
    tied_suffixes = suffixes.copy()
    keys, prefix_length = text[suffixes], 1
    while len(tied_indices):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = tied_suffixes[order]
        suffixes[tied_indices] = tied_suffixes
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[tied_suffixes] = len(text) + np.maximum.accumulate(
            np.where(is_boundary[:-1], tied_indices, 0)
        )
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied_indices = tied_indices[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            ranks[tied_suffixes] * (2 * len(text))
            + ranks[tied_suffixes + prefix_length]
        )
        prefix_length *= 2
    return suffixes


class SuffixArray:
    """Search index over a single shard of text."""

    def __init__(self, text: np.ndarray) -> None:
        self._text = text
        self._suffixes = sort_suffixes(text)

    def maximal_matches(
        self, query: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield ``(query position, text position, length)`` for each maximal exact match.

        The query must end with ``END``. A match starting at position ``i`` must be at least
        ``min_lengths[i]`` words long. Each query suffix narrows its suffix array range one word at
        a time, so entries that leave the range have a match length equal to the current depth.
        """
        starts = np.flatnonzero(query != END)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self._suffixes))
        depth = 0
        while len(starts):
            target_ids = query[starts + depth]
            next_low = self._bisect(low, high, depth, target_ids)
            next_high = self._bisect(next_low, high, depth, target_ids + 1)
            for begin, end in ((low, next_low), (next_high, high)):
                finished = np.flatnonzero(
                    (begin < end) & (min_lengths[starts] <= depth)
                )
                for query_pos, text_pos in self._openings(
                    query, starts[finished], begin[finished], end[finished]
                ):
                    yield query_pos, text_pos, depth
            active = next_low < next_high
            starts = starts[active]
            low = next_low[active]
            high = next_high[active]
            depth = depth + 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_ids: np.ndarray
    ) -> np.ndarray:
        """Find the first entry in each range whose word id at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_less = self._text[self._suffixes[mid] + depth] < target_ids[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
            active = active[low[active] < high[active]]
        return low

    def _openings(
        self, query: np.ndarray, starts: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the query and text positions of the left-maximal matches in the given ranges."""
        counts = end - begin
        for chunk in slice_by_size(counts, OCCURRENCE_BATCH_SIZE):
            query_pos = np.repeat(starts[chunk], counts[chunk])
            text_pos = self._suffixes[expand_ranges(begin[chunk], counts[chunk])]
            is_left_maximal = self._text[text_pos - 1] != query[query_pos - 1]
            yield from zip(
                query_pos[is_left_maximal].tolist(), text_pos[is_left_maximal].tolist()
            )
