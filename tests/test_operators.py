"""Tests for ranking, counter, summary and order-dependent operators against plain Python results."""

import math
from itertools import accumulate
from random import Random

import pytest

from logloom.operators.frequencies import aggregate_counters
from logloom.operators.ordered import with_previous, with_running_total
from logloom.operators.percentiles import exact_percentiles
from logloom.operators.ranking import bottom_n, top_n, top_per_group
from logloom.operators.reports import build_report
from logloom.operators.sessions import sessionize_requests
from logloom.operators.summaries import (
    merge_stored_summaries,
    merge_summaries,
    summarize_lines,
)
from logloom.sources.tables import load_table
from tests.builders import at, make_df, make_request_row, collect_sorted

HITS_SCHEMA = "key STRING, hits BIGINT"


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing so that groups span multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 9)


def test_top_n_and_bottom_n_break_ties_by_key_including_at_the_limit(spark):
    counts = make_df(
        spark, HITS_SCHEMA, [("e", 1), ("d", 9), ("c", 4), ("b", 4), ("a", 4)]
    )
    assert collect_sorted(top_n(counts, 3)) == [(1, "d", 9), (2, "a", 4), (3, "b", 4)]
    assert collect_sorted(bottom_n(counts, 2)) == [(1, "e", 1), (2, "a", 4)]
    assert top_n(counts, 50).count() == 5
    assert top_n(make_df(spark, HITS_SCHEMA, []), 3).count() == 0


@pytest.mark.parametrize("rank", [top_n, bottom_n])
def test_limit_below_one_raises(spark, rank):
    with pytest.raises(ValueError):
        rank(make_df(spark, HITS_SCHEMA, []), 0)


@pytest.mark.parametrize("limit", [3, 1_200])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, limit):
    df = spark.range(12_000).selectExpr("id % 2 AS side", "id")
    expected = [
        (n % 2, 11_998 + n % 2 - n // 2 * 2, n // 2 + 1) for n in range(2 * limit)
    ]
    assert collect_sorted(top_per_group(df, limit, ["side"], ["-id"])) == sorted(
        expected
    )


def test_aggregate_counters_starts_at_zero_and_deduplicates_changes(spark):
    changes = [
        (1, "a", 5),
        (1, "a", 5),
        (2, "a", None),
        (3, "b", 0),
        (4, None, 7),
        (5, "a", 2**32 - 1),
    ]
    changes_df = make_df(
        spark, "counter_changes", [(*change, at(0)) for change in changes]
    )
    assert collect_sorted(aggregate_counters(changes_df)) == [
        ("a", 2**32 + 5, 3),
        ("b", 0, 1),
    ]


def test_merged_partial_summaries_equal_the_full_summary(spark, awkward_dir):
    lines = load_table(spark, awkward_dir, "access_lines")
    partial_summaries = summarize_lines(lines, by=["host_id", "file_id"])
    assert collect_sorted(merge_summaries(partial_summaries)) == collect_sorted(
        summarize_lines(lines)
    )


def test_merge_finds_top_client_that_ranks_first_in_no_partial_summary(spark):
    totals = [
        (1, 1, 9, 1, at(0), 60, at(9), 60, 100),
        (2, 1, 9, 2, at(50), 0, at(99), None, None),
    ]
    hits = [
        (1, "ips", "a", 5),
        (1, "ips", "c", 4),
        (2, "ips", "b", 5),
        (2, "ips", "c", 4),
    ]
    merged = merge_stored_summaries(
        make_df(spark, "summary_totals", totals * 2),
        make_df(spark, "summary_hits", hits * 2),
    )
    report = build_report(merged, top=1).first()
    assert (report.ips, report.uniqueIps, report.totalRequests) == ([(8, "c")], 3, 18)
    assert report.timeRange == ("2024-03-04T01:00:00+01:00", "2024-03-04T00:01:39Z")
    assert report.processingStats == (100, 3)


def test_running_totals_carry_across_partitions(spark, many_slices):
    rng = Random(1)
    rows = sorted((rng.choice([0, 0, 0, rng.randrange(50)]), key) for key in range(600))
    result = with_running_total(
        make_df(spark, "size BIGINT, key INT", rows), ["size", "key"], "size"
    )
    running_totals = list(accumulate(size for size, _ in rows))
    assert collect_sorted(
        result.select("size", "key", "rank", "running_total", "grand_total")
    ) == [
        (*row, index + 1, running_totals[index], running_totals[-1])
        for index, row in enumerate(rows)
    ]


@pytest.mark.parametrize("hot_rows", [0, 100, 10_000])
def test_with_previous_is_independent_of_hot_key_splitting(
    spark, many_slices, hot_rows
):
    rng = Random(2)
    rows, expected, last_value_by_key = [], [], {}
    for position in range(1_500):
        key = rng.choice([None, None, "hot", "hot", f"k{rng.randrange(30)}"])
        # A long run of nulls forces one value to be forward-filled across several partitions.
        value = position if rng.random() < 0.2 and not 300 < position < 1_300 else None
        rows.append((position, key, value))
        expected.append((position, key, value, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    df = make_df(spark, "position INT, key STRING, value INT", rows)
    assert (
        collect_sorted(with_previous(df, ["key"], ["position"], "value", hot_rows))
        == expected
    )


def test_percentiles_are_exact_across_buckets_and_ties(spark):
    rng = Random(3)
    boundary_values = [0, 65_535, 65_536, 2**32 - 1]

    def sample_value() -> int:
        return rng.choice(
            [*boundary_values, rng.randrange(2**19), rng.randrange(2**32)]
        )

    group_sizes = {None: 900, 1: 1, 2: 2, 3: 20, 4: 21, 5: 100}
    groups = {
        key: sorted(sample_value() for _ in range(size))
        for key, size in group_sizes.items()
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(6, None)]
    percentiles = {"lowest": 1, "median": 50, "tail": 95, "highest": 100}
    result = exact_percentiles(
        make_df(spark, "key INT, size BIGINT", rows), ["key"], "size", **percentiles
    )
    assert {key: actual for key, *actual in collect_sorted(result)} == {
        key: [
            values[math.ceil(p * len(values) / 100) - 1] for p in percentiles.values()
        ]
        for key, values in groups.items()
    }


def test_gap_equal_to_timeout_continues_the_session(spark):
    events = [(2, 10, "/b"), (1, 10, "/a?x"), (3, 1_810, "/c"), (4, 3_611, "/d")]
    requests = make_df(
        spark,
        "request_archive",
        [make_request_row(n, second, uri=uri) for n, second, uri in events],
    )
    assert collect_sorted(sessionize_requests(requests).drop("ip")) == [
        (1, at(10), at(1_810), 3, 300, "/a", "/c"),
        (2, at(3_611), at(3_611), 1, 100, "/d", "/d"),
    ]
