"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Vectors with similar directions rank a set of pivots in nearly the same order. Each vector is therefore
encoded as an ordered list of its nearest pivots and added to the inverted files of the first few. A query
probes only the files of its own nearest pivots, ranks their postings by footrule distance, and reranks the
top candidates by exact inner product.

The number of files to probe and the reranking radius depend on the data, so :func:`calibrate_search_params`
estimates both for a target recall. The files are concatenated and partitioned into *cells* with equal numbers
of postings. A skewed file spans multiple cells, and a cell with many queries processes them in blocks.

Input DataFrames need an integer ``id`` and a numeric array ``vector``; other columns are ignored. A row is
dropped if its id is null, or if its vector is null, empty, zero or has a null or non-finite component.
Shorter vectors are zero-padded, and duplicate rows count once.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import ranges, utf8_bytes
from logloom.llm.cells import ScoredPairs, top_k_pairs, iter_row_blocks, search_cells
from logloom.llm.pivots import (
    as_matrix,
    fit_pivots,
    footrule_distance,
    inner_products,
    find_nearest_pivots,
    compute_pivot_ranks,
)
from logloom.operators.joins import union_all
from logloom.operators.ranking import validate_limit
from logloom.sources.scratch import Workspace, materialize, materialize_and_measure
from logloom.sources.tables import empty_table
from logloom.tasks import Batches, Columns, map_partitions

MAX_PIVOTS = 2**15 - 1

_PAIR_SCHEMA = "query_id BIGINT, id BIGINT, score DOUBLE"
_UNBOUNDED_RADIUS = 2**31 - 1
_MIN_CELLS = 12


@dataclass(frozen=True)
class PermutationIndex:
    """Broadcast pivots and an ``entries (id, vector, permutation, files)`` DataFrame with one row per vector."""

    pivots: Broadcast
    entries: DataFrame
    size: int


@dataclass(frozen=True)
class SearchParams:
    """The number of inverted files to probe per query, and the footrule radius within which postings are reranked."""

    probes: int
    radius: int


def build_index(
    vectors: DataFrame,
    pivots: int | None = None,
    prefix: int = 64,
    postings: int = 3,
    sample_rows: int = 32_768,
) -> PermutationIndex:
    """Encode each vector as its ``prefix`` nearest pivots and index it under the first ``postings`` of them.

    Pivots are fitted on at most ``sample_rows`` rows, sampled by id hash. The default pivot count is four
    times the square root of the row count, but at least 256 and at most a quarter of ``sample_rows``. It
    never exceeds the number of distinct directions in the sample.
    """
    if (
        not 1 <= postings <= prefix
        or sample_rows < 1
        or not 1 <= (1 if pivots is None else pivots) <= MAX_PIVOTS
    ):
        raise ValueError(
            f"an index needs a sample, 1 to {MAX_PIVOTS} pivots and 1 <= postings <= prefix"
        )
    with Workspace() as workspace:
        valid_df, stats = workspace.measured_table(
            _filter_valid_vectors(vectors),
            size="count(*)",
            width="coalesce(max(size(vector)), 1)",
        )
        num_pivots = pivots or min(
            max(256, ceil(4 * sqrt(stats["size"]))), ceil(sample_rows / 4), MAX_PIVOTS
        )
        pivot_matrix = fit_pivots(
            as_matrix(
                _sample_vectors(valid_df, sample_rows, 0)["vector"], stats["width"]
            ),
            num_pivots,
        )
        broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivot_matrix)
        entries = map_partitions(
            valid_df,
            partial(
                _encode_permutations,
                pivots=broadcast_pivots,
                prefix=min(prefix, len(pivot_matrix)),
                postings=postings,
            ),
            f"id BIGINT, vector {_get_vector_type(valid_df)}, permutation BINARY, files ARRAY<INT>",
        )
        return PermutationIndex(broadcast_pivots, materialize(entries), stats["size"])


def calibrate_search_params(
    index: PermutationIndex, k: int, recall: float = 0.96, num_queries: int = 256
) -> SearchParams:
    """Estimate the search parameters that reach ``recall``, using ``num_queries`` indexed vectors as queries.

    Ground-truth neighbours come from a single scan of the entries. The allowed recall loss is split evenly
    between unprobed files and postings outside the radius.
    """
    validate_limit(k)
    if not 0 < recall <= 1:
        raise ValueError(f"recall must be above 0 and at most 1, not {recall}")
    pivots = index.pivots.value
    sample = _sample_vectors(index.entries, num_queries, 1).sort_by("id")
    ids = sample["id"].to_numpy()
    vectors = as_matrix(sample["vector"], pivots.shape[1])
    search_partition = partial(_brute_force_search, query_ids=ids, queries=vectors, k=k)
    ground_truth = _top_k_per_query(
        map_partitions(
            index.entries.select("id", "vector"), search_partition, _PAIR_SCHEMA
        ),
        k,
    )
    neighbour_entries = index.entries.join(
        F.broadcast(ground_truth), "id"
    ).dropDuplicates(["query_id", "id"])
    neighbours = neighbour_entries.select("query_id", "permutation", "files").collect()
    if not neighbours:
        return SearchParams(1, _UNBOUNDED_RADIUS)
    ranks = compute_pivot_ranks(vectors, pivots)
    required_params = []
    for query_id, permutation, files in neighbours:
        query_ranks = ranks[:, [np.searchsorted(ids, query_id)]]
        required_params.append(
            (
                query_ranks[files].min() + 1,
                footrule_distance(
                    np.frombuffer(permutation, "<u2")[None], query_ranks
                ).item(),
            )
        )
    return SearchParams(
        *np.quantile(
            required_params, (1 + recall) / 2, axis=0, method="higher"
        ).tolist()
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 20,
    effort: SearchParams | None = None,
    exclude_self: bool = False,
    cell_rows: int = 32_768,
) -> DataFrame:
    """Return the approximate top ``k`` matches per query by inner product, as ``(query_id, rank, id, score)``.

    ``score`` is exact, in double precision, and ties are broken by the smaller id. Queries with fewer than
    ``k`` results are retried with a wider search, so they return fewer rows only if the index has no more.
    A query id with multiple vectors gets a single result list. ``exclude_self`` skips entries whose id
    equals the query id. Each task holds about ``cell_rows`` postings and as many queries at a time.
    """
    validate_limit(k)
    spark = queries.sparkSession
    if not index.size:
        return empty_table(spark, "query_id BIGINT, rank INT, id BIGINT, score DOUBLE")
    effort = effort or calibrate_search_params(index, k)
    num_pivots = len(index.pivots.value)
    postings, cell_ranges = _build_inverted_files(index, k + exclude_self, cell_rows)
    pending = _filter_valid_vectors(queries)
    results = []
    while True:
        with Workspace() as workspace:
            route = partial(
                _route_queries,
                pivots=index.pivots,
                probes=min(effort.probes, num_pivots),
                cell_ranges=cell_ranges,
            )
            routed, query_stats = workspace.measured_table(
                map_partitions(
                    pending,
                    route,
                    f"id BIGINT, vector {_get_vector_type(pending)}, cells ARRAY<BIGINT>",
                ),
                queries="count(*)",
            )
            rank_cell = partial(
                _search_cell,
                pivots=index.pivots,
                effort=effort,
                k=k,
                exclude_self=exclude_self,
            )
            query_cells = routed.selectExpr("id", "vector", "explode(cells) AS cell")
            pairs = search_cells(
                postings, query_cells, cell_rows, rank_cell, _PAIR_SCHEMA
            )
            top_k, result_stats = materialize_and_measure(
                _top_k_per_query(pairs, k), lists=f"count_if(rank = {k})"
            )
        if result_stats["lists"] == query_stats["queries"] or (
            effort.probes >= num_pivots and effort.radius == _UNBOUNDED_RADIUS
        ):
            return union_all([*results, top_k])
        completed_ids = top_k.filter(f"rank = {k}").select("query_id")
        results.append(top_k.join(completed_ids, "query_id", "left_semi"))
        pending = materialize(pending.join(completed_ids.toDF("id"), "id", "left_anti"))
        effort = SearchParams(4 * effort.probes, _UNBOUNDED_RADIUS)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    df = vectors.select(*named_columns(id="bigint(id)", vector="vector"))
    return df.filter(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")


def _get_vector_type(vectors: DataFrame) -> str:
    return vectors.schema["vector"].dataType.simpleString()


def _sample_vectors(vectors: DataFrame, num_rows: int, seed: int) -> pa.Table:
    """Sample the rows with the smallest id hashes. Ids are selected first so no task sends a full sample of vectors."""
    sort_keys = [F.xxhash64("id", F.lit(seed)), "id"]
    sampled_ids = vectors.select("id").orderBy(*sort_keys).limit(num_rows)
    sampled_df = vectors.select("id", "vector").join(
        F.broadcast(sampled_ids), "id", "left_semi"
    )
    return sampled_df.orderBy(*sort_keys, "vector").limit(num_rows).toArrow()


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` pairs per query, deduplicating pairs found in multiple cells."""
    ranked = extend(
        pairs, rank="dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, id)"
    )
    return (
        ranked.filter(f"rank <= {k}")
        .select("query_id", "rank", "id", "score")
        .distinct()
    )


def _build_inverted_files(
    index: PermutationIndex, max_copies: int, cell_rows: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the postings with their assigned ``cell``, and each pivot's first cell and cell count.

    Ties are broken by the smaller id, so only the first ``max_copies`` copies of a vector can appear in a result.
    """
    entries = extend(
        index.entries, copy="dense_rank() OVER (PARTITION BY vector ORDER BY id)"
    )
    entries = entries.filter(f"copy <= {max_copies}").distinct()
    postings = entries.selectExpr(
        "explode(files) AS file", "id", "vector", "permutation"
    )
    file_counts = (
        index.entries.selectExpr("explode(files) AS file")
        .groupBy("file")
        .count()
        .toArrow()
    )
    sizes = np.zeros(len(index.pivots.value), np.int64)
    sizes[file_counts["file"].to_numpy()] = file_counts["count"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    cell_rows = min(cell_rows, ceil(sizes.sum() / _MIN_CELLS))
    layout = pa.table({"file": range(len(sizes)), "start": starts, "size": sizes})
    cell_expr = f"(start + pmod(xxhash64(id), size)) div {cell_rows} AS cell"
    cell_counts = np.where(
        sizes > 0, (starts + sizes - 1) // cell_rows - starts // cell_rows + 1, 0
    )
    joined = postings.join(
        F.broadcast(postings.sparkSession.createDataFrame(layout)), "file"
    )
    return joined.selectExpr(*postings.columns, cell_expr), np.array(
        [starts // cell_rows, cell_counts]
    )


def _encode_permutations(
    batches: Batches, pivots: Broadcast, prefix: int, postings: int
) -> Iterator[Columns]:
    for batch in batches:
        nearest = find_nearest_pivots(
            as_matrix(batch["vector"], pivots.value.shape[1]), pivots.value, prefix
        ).astype("<u2")
        yield batch["id"], batch["vector"], [row.tobytes() for row in nearest], nearest[
            :, :postings
        ].tolist()


def _route_queries(
    batches: Batches, pivots: Broadcast, probes: int, cell_ranges: np.ndarray
) -> Iterator[Columns]:
    for batch in batches:
        for rows in iter_row_blocks(len(batch), probes * cell_ranges[1].max()):
            chunk = batch[rows]
            probed_files = find_nearest_pivots(
                as_matrix(chunk["vector"], pivots.value.shape[1]), pivots.value, probes
            )
            yield chunk["id"], chunk["vector"], [
                np.unique(ranges(*cell_ranges[:, files])) for files in probed_files
            ]


def _search_cell(
    cell: pa.Table,
    block: pa.Table,
    pivots: Broadcast,
    effort: SearchParams,
    k: int,
    exclude_self: bool,
) -> pa.Table:
    """Rank each file's postings by footrule distance to the queries that probe it, then rerank the candidates.

    Candidates are all postings within the radius, and always at least the nearest ``2 * k / probes`` per file.
    """
    cell = cell.sort_by("file")
    dim = pivots.value.shape[1]
    ids = cell["id"].to_numpy()
    vectors = as_matrix(cell["vector"], dim)
    permutations = (
        utf8_bytes(cell["permutation"].combine_chunks())[0]
        .view("<u2")
        .reshape(len(cell) or 1, -1)
    )
    files, starts, sizes = np.unique(
        cell["file"].to_numpy(), return_index=True, return_counts=True
    )

    def rerank_candidates(
        query_ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[ScoredPairs]:
        ranks = compute_pivot_ranks(queries, pivots.value)
        for file, start, size in zip(files, starts, sizes, strict=True):
            probing_queries = np.flatnonzero(ranks[file] < effort.probes)
            min_candidates = min(size, ceil(2 * k / effort.probes))
            for query_slice in iter_row_blocks(len(probing_queries), size):
                distances = footrule_distance(
                    permutations[start : start + size],
                    ranks.take(probing_queries[query_slice], axis=1),
                )
                cutoffs = np.maximum(
                    np.partition(distances, min_candidates - 1, axis=0)[
                        min_candidates - 1
                    ],
                    effort.radius,
                )
                posting_idx, local_query_idx = np.nonzero(distances <= cutoffs)
                posting_idx = start + posting_idx
                query_idx = probing_queries[query_slice][local_query_idx]
                keep_mask = (ids[posting_idx] != query_ids[query_idx]) | (
                    not exclude_self
                )
                posting_idx = posting_idx[keep_mask]
                query_idx = query_idx[keep_mask]
                yield ScoredPairs(
                    query_ids[query_idx],
                    ids[posting_idx],
                    inner_products(queries, query_idx, vectors, posting_idx),
                )

    chunks = (
        block[rows] for rows in iter_row_blocks(len(block), len(pivots.value) // 4)
    )
    scored_pairs = (
        pairs
        for chunk in chunks
        for pairs in rerank_candidates(
            chunk["id"].to_numpy(), as_matrix(chunk["vector"], dim)
        )
    )
    return pa.table(list(top_k_pairs(scored_pairs, k)), ["query_id", "id", "score"])


def _brute_force_search(
    batches: Batches, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[Columns]:
    def score_chunk(chunk: pa.RecordBatch) -> ScoredPairs:
        ids = chunk["id"].to_numpy()
        vectors = as_matrix(chunk["vector"], queries.shape[1])
        approx_scores = np.where(
            query_ids[:, None] == ids, -np.inf, queries @ vectors.T
        )
        top_indices = np.argpartition(-approx_scores, min(k, len(ids)) - 1, axis=1)[
            :, :k
        ]
        query_idx, candidate_idx = np.nonzero(ids[top_indices] != query_ids[:, None])
        row_idx = top_indices[query_idx, candidate_idx]
        return ScoredPairs(
            query_ids[query_idx],
            ids[row_idx],
            inner_products(queries, query_idx, vectors, row_idx),
        )

    yield top_k_pairs(
        (
            score_chunk(batch[rows])
            for batch in batches
            for rows in iter_row_blocks(len(batch), len(queries))
        ),
        k,
    )
