"""Search over a table partitioned into cells: each query probes some of the cells, and the results are merged."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns, quote_identifiers

# Approximate upper bound on the number of elements in any intermediate matrix.
_BLOCK_ELEMENTS = 1 << 21


class ScoredPairs(NamedTuple):
    """Parallel arrays of queries, candidate ids and scores. A higher score means a closer candidate."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray


def search_cells(
    index_df: DataFrame,
    probes_df: DataFrame,
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``search_fn`` with the index rows of every probed ``cell`` and each block of that cell's probes.

    The caller must bound the index rows per cell. Probes are unbounded and are split into blocks of about ``block_rows``.
    """
    block_counts = probes_df.groupBy("cell").agg(
        *named_columns(blocks=f"ceil(count(*) / {block_rows})")
    )
    replicated_index = extend(
        index_df.join(block_counts, "cell"), block="explode(sequence(0L, blocks - 1))"
    )
    salted_probes = extend(
        probes_df.join(block_counts, "cell"),
        block=f"pmod(xxhash64({quote_identifiers(*probes_df.columns)}), blocks)",
    )
    index_groups, probe_groups = (
        df.toDF(*df.columns).groupBy("cell", "block")
        for df in (replicated_index, salted_probes)
    )
    return index_groups.cogroup(probe_groups).applyInArrow(
        lambda cell, block: search_fn(cell, block), schema
    )


def iter_row_blocks(num_rows: int, elements_per_row: int) -> Iterator[slice]:
    """Yield consecutive row slices sized to keep a matrix with ``elements_per_row`` columns within the element limit."""
    step = max(1, _BLOCK_ELEMENTS // max(1, elements_per_row))
    return (slice(start, start + step) for start in range(0, num_rows, step))


def top_k_pairs(chunks: Iterable[ScoredPairs], k: int) -> ScoredPairs:
    """Return each query's top ``k`` distinct pairs by highest score, then lowest id, pruning as chunks arrive."""

    def merge_top_k(pair_chunks: list[ScoredPairs]) -> ScoredPairs:
        query, ids, score = map(np.concatenate, zip(*pair_chunks, strict=True))
        order = np.lexsort((ids, -score, query))
        is_distinct = np.ones(len(order), bool)
        is_distinct[1:] = np.any(
            [column[order[1:]] != column[order[:-1]] for column in (query, ids, score)],
            axis=0,
        )
        order = order[is_distinct]
        order = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return ScoredPairs(query[order], ids[order], score[order])

    buffer = [ScoredPairs(*np.empty((2, 0), np.int64), np.empty(0))]
    num_pending = 0
    for chunk in chunks:
        buffer.append(chunk)
        num_pending += len(chunk.id)
        if num_pending > _BLOCK_ELEMENTS // 4:
            buffer, num_pending = [merge_top_k(buffer)], 0
    return merge_top_k(buffer)
