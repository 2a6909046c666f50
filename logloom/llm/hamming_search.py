"""Exact nearest neighbor search over binary codes using multi-index hashing (Norouzi et al., 2012).

Each code is split into ``m`` segments, each with its own table. A code within ``d`` bits of a query is within
``d // m`` bits of it in at least one segment, so the tables are searched at increasing radii until they cover
the k-th distance verified so far (see ``segment_tables``).

Each table is partitioned across the cluster by value: a few bits of the segment select a *cell*. In round ``i``
a query probes only the cells whose bits are at Hamming distance ``i`` from its own, and carries a single upper
bound, the k-th distance over all previous rounds. The query terminates once ``m * (i + 1)`` exceeds that bound.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.llm.cells import iter_row_blocks, search_cells
from logloom.llm.segment_tables import Segments, SegmentTable, flips
from logloom.operators.ranking import validate_limit, top_per_group
from logloom.sources.scratch import Workspace, materialize
from logloom.sources.tables import empty_table
from logloom.tasks import Batches, Columns, map_partitions

_PAIRS_SCHEMA = "query_id BIGINT, id BIGINT, distance INT"
# Use dense_rank so that duplicate pairs found by several tables share one rank.
_RANK = "dense_rank() OVER (PARTITION BY query_id ORDER BY distance, id)"
_ROUTED_SCHEMA = "id BIGINT, code BINARY, bound INT, segment INT, value BIGINT"


def binarize_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding"
) -> DataFrame:
    """Convert vectors to ``(id, code)`` rows with one bit per dimension, set where the value is positive.

    Null and NaN values map to 0, the last byte is zero-padded, and a null or empty vector
    produces a null code.
    """
    byte_expr = " + ".join(
        f"IF(nanvl(get(vector, first + {k}), 0) > 0, {128 >> k}, 0)" for k in range(8)
    )
    hex_bytes_expr = f"transform(sequence(0, size(vector) - 1, 8), first -> lpad(hex({byte_expr}), 2, '0'))"
    return vectors.select(
        F.col(id_column).alias("id"), F.col(column).alias("vector")
    ).selectExpr(
        "id",
        f"IF(size(vector) > 0, unhex(array_join({hex_bytes_expr}, '')), NULL) AS code",
    )


def find_nearest_codes(
    codes: DataFrame,
    queries: DataFrame,
    k: int = 10,
    exclude_self: bool = False,
    cell_rows: int = 65_536,
    block_rows: int = 20_000,
    verified: Accumulator | None = None,
) -> DataFrame:
    """Return each query's ``k`` nearest codes by Hamming distance as ``(query_id, id, distance, rank)``.

    Both inputs need an integer ``id`` and a binary ``code``; other columns are ignored. Ties are broken by
    lowest id, and a query gets fewer than ``k`` rows only if there are too few codes. Rows with a null id or
    code are dropped, and duplicate rows count once. Shorter codes are zero-padded. A query id with several
    codes gets one combined result list. ``exclude_self`` excludes matches with the query's own id.

    A task holds about ``cell_rows`` codes and ``block_rows`` queries at a time; oversized cells are split by
    salting (``lane``). The number of distance computations is added to the ``verified`` accumulator.
    """
    validate_limit(k)
    stat_exprs = {"count": "count(*)", "width": "coalesce(max(length(code)), 0)"}
    with Workspace() as workspace:
        # Ties are broken by lowest id, so only the lowest few ids of each code can appear in any result.
        pruned_codes = top_per_group(
            _clean_codes(codes), k + exclude_self, ["code"], ["id"]
        ).drop("rank")
        codes, code_stats = workspace.measured_table(pruned_codes, **stat_exprs)
        queries, query_stats = workspace.measured_table(
            _clean_codes(queries), **stat_exprs
        )
        segments = Segments.for_table(
            8 * max(code_stats["width"], query_stats["width"], 1),
            code_stats["count"],
            cell_rows,
        )

        routed_codes = workspace.table(
            _route_to_buckets(extend(codes, bound="0"), segments, 0)
        )
        salt_counts = workspace.table(
            routed_codes.groupBy("segment", "value").agg(
                *named_columns(lanes=f"ceil(count(*) / {2 * cell_rows})")
            )
        )
        index_df = _assign_cells(
            routed_codes, salt_counts, "pmod(xxhash64(id, code), lanes)"
        )
        search_fn = partial(
            _search_cell,
            segments=segments,
            k=k,
            exclude_self=exclude_self,
            verified=verified,
        )
        top_k, pending = empty_table(codes.sparkSession, _PAIRS_SCHEMA), extend(
            queries, bound=str(segments.bits)
        )
        for radius in range(segments.cell_bits + 1):
            routed_queries = workspace.table(
                _route_to_buckets(pending, segments, radius)
            )
            probes_df = _assign_cells(
                routed_queries, salt_counts, "explode(sequence(0L, lanes - 1))"
            )
            candidates = search_cells(
                index_df,
                probes_df,
                block_rows,
                partial(search_fn, spent=radius),
                _PAIRS_SCHEMA,
            )
            top_k = (
                extend(candidates.union(top_k.drop("rank")), rank=_RANK)
                .filter(f"rank <= {k}")
                .distinct()
            )
            if radius == segments.cell_bits:
                break
            top_k = workspace.table(top_k)
            bounds = top_k.filter(f"rank = {k}").selectExpr(
                "query_id AS id", "distance AS bound"
            )
            pending = queries.join(bounds, "id", "left").fillna(
                {"bound": segments.bits}
            )
            pending, pending_stats = workspace.measured_table(
                pending.filter(f"bound >= {segments.count * (radius + 1)}"),
                **stat_exprs,
            )
            if not pending_stats["count"]:
                break
        return materialize(top_k)


def _clean_codes(df: DataFrame) -> DataFrame:
    return df.select(*named_columns(id="bigint(id)", code="code")).dropna().distinct()


def _route_to_buckets(df: DataFrame, segments: Segments, radius: int) -> DataFrame:
    """Replicate each row for every ``segment`` and every cell-bit ``value`` at Hamming distance ``radius`` from its own."""

    def route_batches(batches: Batches) -> Iterator[Columns]:
        masks = flips(segments.cell_bits, radius)
        for batch in batches:
            for row_slice in iter_row_blocks(len(batch), segments.bits * len(masks)):
                cell_values = (
                    segments.values(batch["code"][row_slice]).astype(np.int64)
                    & (1 << segments.cell_bits) - 1
                )
                row_idx, segment_idx, mask_idx = np.indices(
                    (*cell_values.shape, len(masks))
                ).reshape(3, -1)
                yield *batch[row_slice].take(row_idx).columns, segment_idx, cell_values[
                    row_idx, segment_idx
                ] ^ masks[mask_idx]

    return map_partitions(
        df.select("id", "code", "bound"), route_batches, _ROUTED_SCHEMA
    )


def _assign_cells(
    routed_df: DataFrame, salt_counts: DataFrame, salt_expr: str
) -> DataFrame:
    salted_df = extend(
        routed_df.join(salt_counts, ["segment", "value"]), lane=salt_expr
    )
    return salted_df.select(
        "id",
        "code",
        "bound",
        "segment",
        *named_columns(cell="concat_ws(' ', segment, value, lane)"),
    )


def _search_cell(
    cell: pa.Table,
    block: pa.Table,
    segments: Segments,
    spent: int,
    k: int,
    exclude_self: bool,
    verified: Accumulator | None,
) -> pa.Table:
    table = SegmentTable(
        segments,
        block["segment"][0].as_py(),
        cell["id"].to_numpy(),
        segments.values(cell["code"]),
    )
    query_ids = block["id"].to_numpy()
    bounds = block["bound"].to_numpy()
    top_k = table.nearest(
        segments.values(block["code"]),
        bounds,
        spent,
        k,
        query_ids if exclude_self else None,
    )
    if verified is not None:
        verified.add(table.verified)
    return pa.table(
        {
            "query_id": query_ids[top_k.query],
            "id": top_k.id,
            "distance": -top_k.score.astype(np.int32),
        }
    )
