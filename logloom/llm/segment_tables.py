"""Multi-index hashing: split binary codes into segments and search one cell of a segment's table in memory."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from logloom.llm.batches import ranges
from logloom.llm.cells import ScoredPairs, top_k_pairs, iter_row_blocks

# Approximate number of segment values compared per batch of candidates.
_VERIFY_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Segments:
    """Layout that splits ``bits``-bit codes into ``count`` segments, whose lowest ``cell_bits`` select a cell."""

    bits: int
    count: int
    cell_bits: int

    @classmethod
    def for_table(cls, bits: int, num_rows: int, max_cell_rows: int) -> "Segments":
        """Choose a layout with about ``num_rows`` possible values per segment and at most ``max_cell_rows`` per cell."""
        count = max(1, round(bits / max(num_rows.bit_length(), 4)))
        return cls(
            bits,
            count,
            min(
                bits // count,
                max(0, -(-bits // count) - max_cell_rows.bit_length() + 1),
            ),
        )

    def width(self, segment: int) -> int:
        return len(range(segment, self.bits, self.count))

    def values(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return segment values indexed by ``[code, segment]``. Bits are assigned round-robin to separate correlated ones."""
        padded = b"".join(
            code.ljust(self.bits // 8, b"\0") for code in codes.to_pylist()
        )
        bit_matrix = np.unpackbits(np.frombuffer(padded, np.uint8)).reshape(
            -1, self.bits
        )
        values = np.zeros(
            (len(bit_matrix), self.count), np.min_scalar_type(2 ** self.width(0) - 1)
        )
        for bit_index in range(self.width(0)):
            bit_plane = bit_matrix[:, bit_index * self.count :][:, : self.count]
            values[:, : bit_plane.shape[1]] |= (
                bit_plane.astype(values.dtype) << bit_index
            )
        return values


@cache
def flips(bits: int, radius: int) -> np.ndarray:
    """Return all ``bits``-bit masks with exactly ``radius`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << bits)) == radius)


class SegmentTable:
    """Index of one cell's codes, keyed by segment value. ``verified`` counts the distances computed so far."""

    def __init__(
        self, segments: Segments, segment: int, ids: np.ndarray, values: np.ndarray
    ) -> None:
        self._segments, self._segment = segments, segment
        self._free_bits = segments.width(segment) - segments.cell_bits
        order = np.argsort(self._keys(values))
        self._ids = ids[order]
        self._values = values[order]
        self._sizes = np.bincount(self._keys(values), minlength=1 << self._free_bits)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self.verified = 0

    def nearest(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        spent: int,
        k: int,
        query_ids: np.ndarray | None = None,
    ) -> ScoredPairs:
        """Return up to ``k`` nearest codes within each query's distance bound, scored by negated Hamming distance.

        ``spent`` is the radius already used to reach this cell. Each code is attributed to the first segment
        in which it is nearest to the query. If that is segment ``j`` at radius ``r``, the code is at least
        ``count * r + j`` bits away, so the radius grows until this lower bound exceeds the k-th distance found.
        The remaining codes in the cell are either farther away or found through another segment.
        """
        bounds, top_k = bounds.copy(), top_k_pairs([], k)
        for radius in range(self._free_bits + 1):
            active = np.flatnonzero(
                bounds >= self._segments.count * (spent + radius) + self._segment
            )
            for query_idx, row_idx in self._candidates(
                self._keys(queries[active]), radius
            ):
                query_idx = active[query_idx]
                distances = np.bitwise_count(
                    queries[query_idx] ^ self._values[row_idx]
                ).sum(axis=1, dtype=np.int64)
                self.verified += len(row_idx)
                is_match = distances <= bounds[query_idx]
                if query_ids is not None:
                    is_match &= self._ids[row_idx] != query_ids[query_idx]
                if is_match.any():
                    top_k = top_k_pairs(
                        [
                            top_k,
                            ScoredPairs(
                                query_idx[is_match],
                                self._ids[row_idx[is_match]],
                                -distances[is_match],
                            ),
                        ],
                        k,
                    )
                    is_kth = (
                        np.arange(len(top_k.query))
                        - np.searchsorted(top_k.query, top_k.query)
                        == k - 1
                    )
                    bounds[top_k.query[is_kth]] = -top_k.score[is_kth]
        return top_k

    def _keys(self, values: np.ndarray) -> np.ndarray:
        return values[:, self._segment].astype(np.int64) >> self._segments.cell_bits

    def _candidates(
        self, keys: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (key index, row index) pairs whose keys differ in exactly ``radius`` bits."""
        masks = flips(self._free_bits, radius)
        for block in iter_row_blocks(len(keys), 4 * len(masks)):
            probe_keys = keys[block, None] ^ masks
            key_idx, mask_idx = np.nonzero(self._sizes[probe_keys])
            buckets = probe_keys[key_idx, mask_idx]
            batch_ids = (
                np.cumsum(self._sizes[buckets])
                * self._segments.count
                // _VERIFY_BATCH_SIZE
            )
            for batch in np.split(
                np.arange(len(buckets)), np.flatnonzero(np.diff(batch_ids)) + 1
            ):
                sizes = self._sizes[buckets[batch]]
                yield np.repeat(block.start + key_idx[batch], sizes), ranges(
                    self._starts[buckets[batch]], sizes
                )
