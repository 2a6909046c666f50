"""Tests for Hamming search with multi-index hashing, checked against a brute-force scan."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.cells import top_k_pairs
from logloom.llm.hamming_search import find_nearest_codes, binarize_vectors
from logloom.llm.segment_tables import Segments, SegmentTable
from tests.builders import make_df, collect_sorted
from tests.comparison import count_rows_shuffled

CODES_SCHEMA = "id BIGINT, code BINARY"
# Use few distinct segment values so that most codes have duplicates and most distances tie.
COLLIDING_CODES = st.lists(st.sampled_from([0, 1, 2, 0xFFFF]), min_size=2, max_size=2)


def brute_force_knn(
    codes: list[tuple], queries: list[tuple], k: int, exclude_self: bool
) -> list[tuple]:
    neighbours = []
    for query_id, query in queries:
        distances = sorted(
            (
                (
                    int.from_bytes(query, "little") ^ int.from_bytes(code, "little")
                ).bit_count(),
                code_id,
            )
            for code_id, code in codes
            if not (exclude_self and code_id == query_id)
        )
        neighbours += [
            (query_id, code_id, dist, rank)
            for rank, (dist, code_id) in enumerate(distances[:k], 1)
        ]
    return sorted(neighbours)


@pytest.mark.parametrize(("width", "exclude_self"), [(1, True), (8, True), (13, False)])
def test_knn_matches_brute_force_across_cells_and_blocks_with_hot_key(
    spark, width, exclude_self
):
    rng = Random(width)
    codes = [
        (n, bytes(width) if n % 3 == 0 else rng.randbytes(width))
        for n in range(-20, 700)
    ]
    queries = codes[::20]
    input_dfs = make_df(spark, CODES_SCHEMA, codes), make_df(
        spark, CODES_SCHEMA, queries
    )
    result_df = find_nearest_codes(
        *input_dfs, 7, exclude_self, cell_rows=128, block_rows=20
    )
    assert collect_sorted(result_df) == brute_force_knn(codes, queries, 7, exclude_self)


@settings(deadline=None)
@given(
    st.lists(COLLIDING_CODES, min_size=1, max_size=60),
    COLLIDING_CODES,
    st.integers(1, 8),
)
def test_duplicate_and_equidistant_codes_are_ranked_by_row_id(codes, query, k):
    codes, query = np.array(codes, np.uint16), np.array(query, np.uint16)
    tables = (
        SegmentTable(Segments(32, 2, 0), segment, np.arange(len(codes)), codes)
        for segment in (0, 1)
    )
    top_k = top_k_pairs(
        (table.nearest(query[None], np.array([32]), 0, k) for table in tables), k
    )
    row_ids, distances = top_k.id, -top_k.score
    expected = brute_force_knn(
        list(enumerate(map(bytes, codes))), [(0, bytes(query))], k, False
    )
    assert [
        (0, *pair, rank) for rank, pair in enumerate(zip(row_ids, distances), 1)
    ] == sorted(expected, key=lambda row: row[-1])


def test_knn_matches_brute_force_when_skewed_cell_is_split(spark):
    rng = Random(0)
    codes = [(n, bytes(4) + rng.randbytes(4)) for n in range(1_000)]
    result_df = find_nearest_codes(
        make_df(spark, CODES_SCHEMA, codes),
        make_df(spark, CODES_SCHEMA, codes[:30]),
        3,
        cell_rows=64,
    )
    assert collect_sorted(result_df) == brute_force_knn(codes, codes[:30], 3, False)


def test_queries_with_close_neighbours_probe_few_cells_and_verify_few_candidates(spark):
    rng = Random(0)
    actual = []
    num_verified = spark.sparkContext.accumulator(0)
    centres = [rng.getrandbits(64) for _ in range(2_000)]
    codes = [
        (n, (centres[n % 2_000] ^ 1 << n // 2_000).to_bytes(8)) for n in range(20_000)
    ]
    input_dfs = make_df(spark, CODES_SCHEMA, codes), make_df(
        spark, CODES_SCHEMA, codes[:2_000]
    )
    num_shuffled = count_rows_shuffled(
        spark,
        lambda: actual.extend(
            collect_sorted(
                find_nearest_codes(*input_dfs, 5, cell_rows=256, verified=num_verified)
            )
        ),
    )
    assert actual[:100] == brute_force_knn(codes, codes[:20], 5, False)
    # Probing all 1,024 cells for every query would shuffle two million rows.
    assert num_shuffled < 300_000 and num_verified.value < 100 * 2_000


def test_ignores_nulls_and_duplicate_rows_and_may_return_fewer_than_k(spark):
    valid_rows = [(1, b"\xff\xff"), (2, b"\x01"), (3, b"")]
    codes_df = make_df(
        spark, CODES_SCHEMA, [*valid_rows, valid_rows[0], (None, b"\0"), (4, None)]
    ).selectExpr("*", "1 AS cell")
    assert collect_sorted(find_nearest_codes(codes_df, codes_df, 5)) == brute_force_knn(
        valid_rows, valid_rows, 5, False
    )


def test_empty_codes_or_queries_return_no_rows(spark):
    codes_df = make_df(spark, CODES_SCHEMA, [(1, b"a")])
    empty_df = make_df(spark, CODES_SCHEMA, [])
    assert (
        collect_sorted(find_nearest_codes(codes_df, empty_df))
        == collect_sorted(find_nearest_codes(empty_df, codes_df))
        == []
    )


def test_binarize_vectors_sets_one_bit_per_positive_value(spark):
    vectors = [(1, [1, -1, 0, None, float("nan"), 0, 0, 2, 3]), (2, []), (3, None)]
    codes_df = binarize_vectors(
        make_df(spark, "vec_id BIGINT, embedding ARRAY<FLOAT>", vectors)
    )
    assert collect_sorted(codes_df) == [(1, b"\x81\x80"), (2, None), (3, None)]
