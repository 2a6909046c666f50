"""Distributed merge sort of suffixes that tracks their longest common prefixes (LCP).

Each task sorts its suffixes into runs, splits the runs at sampled splitters and shuffles each block
front-coded: a suffix is stored as its LCP with the previous suffix plus the remaining bytes. A reducer
merges its blocks with an LCP-aware loser tree, so bytes known to be equal are never compared again
(Bingmann, Sanders and Schimek, 2020). The result is a contiguous range of the suffix array together
with its LCP array.

Splitters include the suffix position, so even identical suffixes are spread across reducers. Once the
splitter limit is reached, each range is hash-partitioned into lanes by the leading bytes of the suffix.

A run is split into at most a few hundred blocks; smaller blocks would not benefit from front coding. With
more reducers than that, the shuffle has multiple levels: a block is sent to any task in a group of reducers,
which merges its input into a new run and partitions that more finely.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise
from math import ceil

import numpy as np
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from logloom.llm.batches import split_batches
from logloom.tasks import Batches, Columns, map_partitions, iter_tuples

# (suffix bytes, row, start, stop). Natural tuple ordering gives the required sort order.
Suffix = tuple[bytes, int, int, int]
# (suffix bytes, LCP with the previous suffix, (row, start, stop)).
SuffixEntry = tuple[bytes, int, Sequence[int]]

_MAX_RANGES = 8192
_FAN_OUT = 512
_SAMPLES_PER_RANGE = 16
_EXHAUSTED = -1
_MESSAGES = "bucket INT, piece BINARY, below ARRAY<INT>, above ARRAY<INT>"


def find_shared_prefixes(
    texts_df: DataFrame,
    min_shared: int,
    backward: bool = False,
    task_suffixes: int = 50_000,
) -> DataFrame:
    """Return ``(row, start, stop, lengths)`` for each suffix sharing at least ``min_shared`` bytes with another.

    ``texts_df`` is a materialized table ``(row, data, spans)``. Each span ``(start, stop)`` is a suffix
    of ``data`` truncated to a bounded length, and is reversed if ``backward`` is set. ``lengths`` lists,
    in ascending order, every distinct LCP of at least ``min_shared`` between the suffix and any other
    suffix. Each task sorts or merges about ``task_suffixes`` suffixes at a time.
    """
    total = texts_df.selectExpr("coalesce(sum(size(spans)), 0)").first()[0]
    num_buckets = max(1, ceil(total / task_suffixes))
    splitters = _sample_splitters(
        texts_df, total, min(num_buckets, _MAX_RANGES), backward
    )
    sorter = _SuffixSorter(
        splitters=texts_df.sparkSession.sparkContext.broadcast(splitters),
        lanes=ceil(num_buckets / _MAX_RANGES),
        min_shared=min_shared,
        backward=backward,
        run_length=task_suffixes,
    )
    group_sizes = [1]
    while group_sizes[-1] * _FAN_OUT < sorter.buckets:
        group_sizes.append(group_sizes[-1] * _FAN_OUT)
    stage_df = texts_df.select("row", "data", "spans.start", "spans.stop")
    stage_fn = sorter.send_runs
    for group in reversed(group_sizes):
        messages_df = map_partitions(
            stage_df, partial(stage_fn, group=group), _MESSAGES
        )
        stage_df = messages_df.repartitionById(sorter.buckets, F.col("bucket"))
        stage_fn = sorter.pass_on
    return map_partitions(
        stage_df,
        sorter.merge_bucket,
        "row BIGINT, start INT, stop INT, lengths ARRAY<INT>",
    )


def common_prefix(left: bytes, right: bytes, offset: int = 0) -> int:
    """Return the common prefix length, assuming the first ``offset`` bytes are equal."""
    limit = min(len(left), len(right))
    if left[offset:limit] == right[offset:limit]:
        return limit
    step = 16
    while left[offset : offset + step] == right[offset : offset + step]:
        offset, step = offset + step, 2 * step
    stop = min(offset + step, limit)
    diff_bits = int.from_bytes(left[offset:stop]) ^ int.from_bytes(right[offset:stop])
    return stop - (diff_bits.bit_length() + 7) // 8


def front_encode(run: Sequence[Suffix]) -> bytes:
    """Front-code and compress sorted suffixes, omitting the prefix each shares with the previous one."""
    previous, metadata, tails = b"", [], []
    for suffix, *position in run:
        lcp = common_prefix(previous, suffix)
        metadata.append((lcp, len(suffix) - lcp, *position))
        tails.append(suffix[lcp:])
        previous = suffix
    table = np.array(metadata, "<i8").T.tobytes()
    return zstandard.compress(b"".join([len(run).to_bytes(8), table, *tails]), 1)


def front_decode(block: bytes) -> Iterator[SuffixEntry]:
    """Decode a block produced by :func:`front_encode`, yielding one suffix at a time."""
    payload = zstandard.decompress(block)
    table = np.frombuffer(payload, "<i8", 5 * int.from_bytes(payload[:8]), 8)
    suffix, cursor = b"", 8 + table.nbytes
    for lcp, tail_length, *position in table.reshape(5, -1).T.tolist():
        suffix = suffix[:lcp] + payload[cursor : cursor + tail_length]
        cursor += tail_length
        yield suffix, lcp, position


def merge_runs(runs: Sequence[Iterator[SuffixEntry]]) -> Iterator[SuffixEntry]:
    """Merge sorted, non-empty runs with an LCP loser tree.

    Each internal node stores the losing run and its LCP with the winning run. Along the previous
    winner's path, all LCPs are relative to the entry just emitted, so the entry with the longer LCP
    sorts first. Bytes are compared only when the LCPs tie, starting after the common prefix.
    """
    num_runs = len(runs)
    heads = [next(run) for run in runs]

    def compare_heads(first: int, second: int, offset: int) -> tuple[int, int, int]:
        left, right = heads[first][0], heads[second][0]
        lcp = common_prefix(left, right, offset)
        if left[lcp : lcp + 1] <= right[lcp : lcp + 1]:
            return first, second, lcp
        return second, first, lcp

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    lcps = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node], lcps[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1], 0
        )

    winner, lcp = winners[1], 0
    while lcp != _EXHAUSTED:
        yield heads[winner][0], lcp, heads[winner][2]
        heads[winner] = next(runs[winner], (b"", _EXHAUSTED, ()))
        lcp, node = heads[winner][1], (num_runs + winner) // 2
        while node:
            if lcps[node] > lcp:
                winner, lcp, losers[node], lcps[node] = (
                    losers[node],
                    lcps[node],
                    winner,
                    lcp,
                )
            elif lcps[node] == lcp != _EXHAUSTED:
                winner, losers[node], lcps[node] = compare_heads(
                    winner, losers[node], lcp
                )
            node //= 2


@dataclass(frozen=True)
class _SuffixSorter:
    """Map and reduce sides of the shuffle. Bucket ``range * lanes + lane`` lies between two splitters.

    Suffixes with a common prefix may fall on both sides of a splitter. Each run therefore also sends the
    two adjacent buckets the LCPs between that splitter and the run's suffixes on the opposite side.
    """

    splitters: Broadcast
    lanes: int
    min_shared: int
    backward: bool
    run_length: int

    @property
    def buckets(self) -> int:
        return (len(self.splitters.value) + 1) * self.lanes

    def send_runs(self, batches: Batches, group: int) -> Iterator[Columns]:
        """Sort suffixes into runs and split each run into one block per ``group`` consecutive buckets."""
        direction = -1 if self.backward else 1
        suffixes = (
            (data[start:stop][::direction], row, start, stop)
            for row, data, starts, stops in iter_tuples(split_batches(batches, "data"))
            for start, stop in zip(starts, stops, strict=True)
        )
        for unsorted_run in batched(suffixes, self.run_length):
            yield list(zip(*self._messages(sorted(unsorted_run), group), strict=True))

    def pass_on(self, batches: Batches, group: int) -> Iterator[Columns]:
        """Merge the blocks from the previous shuffle level into one run and split it for smaller groups."""
        if runs := [front_decode(block) for _, block, *_ in iter_tuples(batches)]:
            # The merge already orders by bytes; this sort only breaks ties by position.
            run = sorted(
                (suffix, *position) for suffix, _, position in merge_runs(runs)
            )
            yield list(zip(*self._messages(run, group), strict=True))

    def merge_bucket(self, batches: Batches) -> Iterator[Columns]:
        messages = list(iter_tuples(batches))
        if not any(block for _, block, *_ in messages):
            return
        (bucket, *_), blocks, lcps_below, lcps_above = zip(*messages, strict=True)
        boundaries = [b"", *(splitter[0] for splitter in self.splitters.value), b""]
        lower_bound, upper_bound = boundaries[bucket // self.lanes :][:2]
        positions, lcps = [], []
        for suffix, lcp, position in merge_runs(
            [front_decode(block) for block in blocks if block]
        ):
            lcps.append(lcp if positions else common_prefix(lower_bound, suffix))
            positions.append(position)
        lcps.append(common_prefix(suffix, upper_bound))
        preceding_lcps = self._sweep(lcps_below, lcps[:-1])
        following_lcps = reversed(self._sweep(lcps_above, lcps[:0:-1]))
        matches = (
            (*position, sorted({*left, *right}))
            for position, left, right in zip(
                positions, preceding_lcps, following_lcps, strict=True
            )
            if left or right
        )
        for rows in batched(matches, 10_000):
            yield list(zip(*rows, strict=True))

    def _messages(self, run: list[Suffix], group: int) -> Iterator[tuple]:
        splitters = self.splitters.value
        split_points = [bisect_left(run, splitter) for splitter in splitters]
        suffixes_by_group = defaultdict(list)
        for index, (start, stop) in enumerate(pairwise([0, *split_points, len(run)])):
            for suffix in run[start:stop]:
                suffixes_by_group[
                    self._bucket(index, suffix[0]) // group * group
                ].append(suffix)
        for start, suffixes in suffixes_by_group.items():
            block = front_encode(suffixes)
            yield start + xxh3_64_intdigest(block) % min(
                group, self.buckets - start
            ), block, [], []
        if group > 1:
            return
        for index, ((boundary, *_), split_point) in enumerate(
            zip(splitters, split_points, strict=True)
        ):
            if lcps_below := list(
                self._lengths_beside(boundary, run, split_point - 1, downward=True)
            ):
                yield self._bucket(index + 1, boundary), None, lcps_below, []
            if lcps_above := list(
                self._lengths_beside(boundary, run, split_point, downward=False)
            ):
                yield self._bucket(index, boundary), None, [], lcps_above

    def _bucket(self, index: int, suffix: bytes) -> int:
        return (
            index * self.lanes
            + xxh3_64_intdigest(suffix[: self.min_shared]) % self.lanes
        )

    def _lengths_beside(
        self, boundary: bytes, run: list[Suffix], cursor: int, downward: bool
    ) -> Iterator[int]:
        """Yield the distinct LCPs between ``boundary`` and the suffixes, scanning outward from ``cursor``."""
        while (
            0 <= cursor < len(run)
            and (lcp := common_prefix(boundary, run[cursor][0])) >= self.min_shared
        ):
            yield lcp
            if downward:
                cursor = bisect_left(run, (boundary[:lcp],)) - 1
            else:
                cursor = bisect_right(
                    run, boundary[:lcp], key=lambda suffix: suffix[0][:lcp]
                )

    def _sweep(
        self, boundary_lcps: Iterable[list[int]], lcps: list[int]
    ) -> list[tuple[int, ...]]:
        """Return each suffix's distinct LCPs with those scanned before it: the running minima of the LCP array.

        ``boundary_lcps`` holds the LCPs between the splitter and suffixes outside the bucket, and
        ``lcps`` starts at that splitter.
        """
        lengths = tuple(sorted(set().union(*boundary_lcps)))
        lengths_per_suffix = []
        for lcp in [min(lcps[0], max(lengths, default=0)), *lcps[1:]]:
            lengths = (
                (*lengths[: bisect_left(lengths, lcp)], lcp)
                if lcp >= self.min_shared
                else ()
            )
            lengths_per_suffix.append(lengths)
        return lengths_per_suffix


def _sample_splitters(
    texts_df: DataFrame, total: int, ranges: int, backward: bool
) -> list[Suffix]:
    """Sample fewer than ``ranges`` suffixes that split the sort order into roughly equal ranges."""
    if ranges == 1:
        return []
    sample_interval = max(1, total // (ranges * _SAMPLES_PER_RANGE))
    sample_expr = f"inline(filter(spans, span -> pmod(xxhash64(row, span), {sample_interval}) = 0))"
    sample_df = texts_df.selectExpr("row", "data", sample_expr).selectExpr(
        "substring(data, start + 1, stop - start)", "row", "start", "stop"
    )
    sample = sorted(
        (bytes(data)[:: -1 if backward else 1], *position)
        for data, *position in sample_df.collect()
    )
    step = max(1, ceil(len(sample) / ranges))
    return sample[step::step]
