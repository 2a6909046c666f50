"""Tests for the permutation index against brute-force nearest-neighbor search."""

import numpy as np
import pytest

from logloom.llm.permutation_index import (
    SearchParams,
    build_index,
    calibrate_search_params,
    search,
)
from logloom.llm.pivots import (
    fit_pivots,
    footrule_distance,
    find_nearest_pivots,
    compute_pivot_ranks,
)
from tests.builders import make_df, collect_sorted
from tests.llm.brute_force import brute_force_top_k, recall

VECTORS_SCHEMA = "id BIGINT, vector ARRAY<DOUBLE>"


def make_clustered_vectors(count: int) -> dict[int, list[float]]:
    """Generate vectors with widely varying norms, clustered around 40 directions."""
    random = np.random.default_rng(0)
    points = random.normal(size=(40, 24))[
        random.integers(40, size=count)
    ] + 0.4 * random.normal(size=(count, 24))
    return dict(enumerate((points * random.uniform(0.5, 2, (count, 1))).tolist()))


def test_permutations_and_footrule_distance_match_definitions():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(30, 8))
    queries = random.normal(size=(5, 8))
    pivots = fit_pivots(vectors, 12)
    pivot_orders = [
        sorted(range(12), key=lambda pivot: -row @ pivots[pivot])
        for row in (*vectors, *queries)
    ]
    permutations = find_nearest_pivots(vectors, pivots, 4)
    assert permutations.tolist() == [order[:4] for order in pivot_orders[:30]]
    assert footrule_distance(
        permutations, compute_pivot_ranks(queries, pivots)
    ).tolist() == [
        [
            sum(abs(query.index(pivot) - rank) for rank, pivot in enumerate(order[:4]))
            for query in pivot_orders[30:]
        ]
        for order in pivot_orders[:30]
    ]


def test_calibrated_params_reach_target_recall_with_few_probes(spark):
    vectors = make_clustered_vectors(4000)
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    index = build_index(vectors_df, sample_rows=1500)
    queries_df = vectors_df.filter("id % 20 = 0")
    params = calibrate_search_params(index, 10)
    expected = brute_force_top_k(vectors, list(range(0, 4000, 20)), 10)
    assert (
        index.entries.count() == 4000 and params.probes < len(index.pivots.value) / 10
    )
    rows = collect_sorted(search(index, queries_df, 10, params, exclude_self=True))
    assert [row[:2] for row in rows] == [row[:2] for row in expected] and recall(
        rows, expected
    ) >= 0.9
    assert all(
        score == np.cumsum(np.multiply(vectors[query], vectors[neighbor]))[-1]
        for query, _, neighbor, score in rows
    )
    assert (
        collect_sorted(
            search(index, queries_df, 10, SearchParams(256, 10**6), exclude_self=True)
        )
        == expected
    )


def test_duplicate_vectors_break_ties_by_id_across_small_cells(spark):
    vectors = make_clustered_vectors(900)
    vectors |= dict.fromkeys(range(0, 900, 3), [9.0] * 24)
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    neighbors_df = search(
        build_index(vectors_df),
        vectors_df.filter("id % 3 = 0"),
        5,
        exclude_self=True,
        cell_rows=120,
    )
    assert collect_sorted(neighbors_df) == brute_force_top_k(
        vectors, list(range(0, 900, 3)), 5
    )


def test_retries_with_wider_search_when_fewer_than_k_results(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, make_clustered_vectors(200).items())
    rows = collect_sorted(
        search(
            build_index(vectors_df, pivots=16, postings=1),
            vectors_df.filter("id < 10"),
            15,
            SearchParams(1, 0),
        )
    )
    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(10) for rank in range(1, 16)
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 2.0],
        3: [1.0, 0.0],
        -4: [1e-200, 0.0],
        5: [3.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [
        *(valid_vectors | {5: [3.0]}).items(),
        (1, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'mine' AS cell", "'mine' AS rank", "'mine' AS files"
    )
    assert collect_sorted(
        search(build_index(vectors_df), vectors_df, exclude_self=True)
    ) == brute_force_top_k(valid_vectors, sorted(valid_vectors), 20)


def test_handles_empty_input_and_invalid_postings(spark):
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [2.0])])
    assert collect_sorted(search(build_index(empty_df), single_row_df)) == []
    index = build_index(single_row_df)
    assert (
        collect_sorted(search(index, empty_df))
        == collect_sorted(search(index, single_row_df, exclude_self=True))
        == []
    )
    with pytest.raises(ValueError, match="postings"):
        build_index(single_row_df, prefix=2, postings=3)
