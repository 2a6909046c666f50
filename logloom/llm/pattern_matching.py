"""Internal pattern matching: find the occurrences of a block of a sequence within a window of that sequence.

The suffixes that start with a given block form a contiguous range of the suffix array. A range successor
query on a wavelet tree over that array returns the block's next occurrence at or after a given position
(Keller et al., 2014). All query methods are vectorized.
"""

from typing import NamedTuple

import numpy as np

NOT_FOUND = np.iinfo(np.int64).max


class _WaveletLevel(NamedTuple):
    """A packed bit vector holding one bit of every value, with the rank counts used to descend a level."""

    bit: int
    words: np.ndarray
    ones_before: np.ndarray
    zeros: int

    def children(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map range bounds to the next level, returning the left (bit 0) and right (bit 1) child ranges."""
        word_index = bounds >> 6
        bit_offset = (bounds & 63).astype(np.uint64)
        ones = self.ones_before[word_index] + np.bitwise_count(
            self.words[word_index] & (np.uint64(1) << bit_offset) - np.uint64(1)
        )
        return bounds - ones, self.zeros + ones


class WaveletTree:
    """Wavelet tree over non-negative integers, most significant bit first. Each level is stored contiguously."""

    def __init__(self, values: np.ndarray) -> None:
        self._beyond = int(values.max(initial=0)) + 1
        self._levels = []
        for shift in reversed(range(self._beyond.bit_length())):
            is_set = values & (1 << shift) != 0
            words = np.zeros(len(values) // 64 + 1, "<u8")
            words.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
                is_set, bitorder="little"
            )
            ones = np.bitwise_count(words).astype(np.int64)
            self._levels.append(
                _WaveletLevel(
                    1 << shift,
                    words,
                    np.cumsum(ones) - ones,
                    len(values) - int(ones.sum()),
                )
            )
            values = np.concatenate(
                [
                    values.take(np.flatnonzero(~is_set)),
                    values.take(np.flatnonzero(is_set)),
                ]
            )

    def successor(
        self, starts: np.ndarray, stops: np.ndarray, min_values: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in each ``values[start:stop]`` that is at least ``min_values``, or :data:`NOT_FOUND`."""
        bounds = np.array([starts, stops], np.int64)
        num_smaller = self._count_below(bounds, np.minimum(min_values, self._beyond))
        exists = num_smaller < stops - starts
        successors = np.full(len(starts), NOT_FOUND)
        successors[exists] = self._select(bounds[:, exists], num_smaller[exists])
        return successors

    def _count_below(self, bounds: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(limits), np.int64)
        for level in self._levels:
            left, right = level.children(bounds)
            goes_right = limits & level.bit != 0
            counts += (left[1] - left[0]) * goes_right
            bounds = np.where(goes_right, right, left)
        return counts

    def _select(self, bounds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for level in self._levels:
            left, right = level.children(bounds)
            goes_right = ranks >= left[1] - left[0]
            ranks = ranks - (left[1] - left[0]) * goes_right
            values += level.bit * goes_right
            bounds = np.where(goes_right, right, left)
        return values


class Progressions(NamedTuple):
    """Arithmetic progressions: the block at ``block`` occurs ``count`` times, at ``first``, ``first + step``, etc."""

    block: np.ndarray
    first: np.ndarray
    step: np.ndarray
    count: np.ndarray


class PatternIndex:
    """Index over an integer sequence that ends in a unique sentinel. A level-``k`` block has ``2**k`` symbols.

    The suffix array is built by prefix doubling. Each round ranks every block of its level by the start of
    its suffix array range, and sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        suffixes = np.arange(size, dtype=np.int32)
        ranks = np.zeros(size, np.int32)
        tied, keys = np.arange(size), symbols
        self._names: list[np.ndarray] = []
        while True:
            order = np.argsort(keys)
            keys, suffixes[tied] = keys[order], suffixes[tied[order]]
            is_group_start = np.append(True, keys[1:] != keys[:-1])
            ranks[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
            tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
            if not len(tied):
                break
            keys = (
                ranks[suffixes[tied]].astype(np.int64) * size
                + ranks[suffixes[tied] + (1 << self.levels)]
            )
            self._names.append(ranks.copy())
        self._positions = WaveletTree(suffixes)

    @property
    def levels(self) -> int:
        """The number of levels that contain a repeated block."""
        return len(self._names)

    def occurrences(
        self, level: int, min_distance: int, max_distance: int
    ) -> Progressions:
        """Find where each aligned block of a level recurs, ``min_distance`` to ``max_distance`` positions later.

        The range is searched in windows of the block's length. Occurrences within a window overlap and are
        therefore evenly spaced, so the first two and their match length determine all of them.
        """
        width, ranks = 1 << level, self._names[level]
        rank_counts = np.bincount(ranks)
        repeated = np.flatnonzero(rank_counts[ranks[::width]] > 1) * width
        offsets = np.arange(min_distance, max_distance + 1, width)
        block, begin = (
            np.repeat(repeated, len(offsets)),
            np.add.outer(repeated, offsets).ravel(),
        )
        end = np.minimum(begin + width - 1, block + max_distance)

        def find_next_occurrence(
            blocks: np.ndarray, min_positions: np.ndarray
        ) -> np.ndarray:
            return self._positions.successor(
                ranks[blocks], ranks[blocks] + rank_counts[ranks[blocks]], min_positions
            )

        first = find_next_occurrence(block, begin)
        block, first, end = (values[first <= end] for values in (block, first, end))
        second = find_next_occurrence(block, first + 1)
        has_second = second <= end
        step = np.where(has_second, second - first, 0)
        count = np.ones(len(block), np.int64)
        last = np.minimum(
            second[has_second]
            + self.match_forward(first[has_second], second[has_second])
            - width,
            end[has_second],
        )
        count[has_second] += (last - first[has_second]) // step[has_second]
        return Progressions(block, first, step, count)

    def match_forward(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes starting at two distinct positions."""
        lengths = np.zeros(len(earlier), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            lengths += (ranks[earlier + lengths] == ranks[later + lengths]) * (
                1 << level
            )
        return lengths

    def match_backward(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending just before two distinct positions."""
        lengths = np.zeros(len(earlier), np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            lookback = lengths + (1 << level)
            is_match = ranks.take(earlier - lookback, mode="clip") == ranks.take(
                later - lookback, mode="clip"
            )
            lengths = np.where(is_match & (lookback <= earlier), lookback, lengths)
        return lengths
