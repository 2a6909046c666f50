"""Tests that sketch estimates are within their error bounds of exact results computed in Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from logloom.analytics import sketches
from logloom.functions.sql import named_columns
from logloom.functions.times import utc_date
from logloom.functions.urls import request_path
from logloom.plans import sketches as plans
from logloom.plans.inputs import (
    read_archived_requests,
    read_logged_requests,
    read_site_requests,
)
from tests.builders import make_df, collect_sorted


def approx_count(exact: int, of: int | None = None):
    return pytest.approx(exact, abs=max(2, 0.05 * (exact if of is None else of)))


def group_by_site_and_day(spark, data_dir: str, column: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    requests_df = read_site_requests(spark, data_dir).filter(f"{column} IS NOT NULL")
    for site, day, value in collect_sorted(
        requests_df.select("site", *named_columns(day=utc_date("ts")), column)
    ):
        groups[site, day].append(value)
    return groups


def test_distinct_counts_per_host_and_overall(spark, any_dir):
    groups = defaultdict(list, {("all", None): []})
    requests_df = read_logged_requests(spark, any_dir)
    for host_id, *values in collect_sorted(
        requests_df.select("host_id", "ip", "user_agent", "uri")
    ):
        groups["host", host_id].append(values)
        groups["all", None].append(values)
    assert {
        row[:2]: row[2:]
        for row in collect_sorted(plans.approx_unique_counts(spark, any_dir))
    } == {
        key: (
            len(rows),
            *(approx_count(len({row[i] for row in rows})) for i in range(3)),
        )
        for key, rows in groups.items()
    }


def test_daily_sketches_merge_into_weekly_and_all_time_counts(spark, any_dir):
    ips_by_site_day = group_by_site_and_day(spark, any_dir, "ip")

    def expected_distinct(site, day, window_days: int):
        window_ips = (
            ips
            for (s, d), ips in ips_by_site_day.items()
            if s == site and 0 <= (day - d).days < window_days
        )
        return approx_count(len(set().union(*window_ips)))

    assert {
        row[:2]: row[2:]
        for row in collect_sorted(plans.approx_unique_merge(spark, any_dir))
    } == {
        key: (
            len(ips),
            expected_distinct(*key, 1),
            expected_distinct(*key, 7),
            expected_distinct(*key, 9_999),
        )
        for key, ips in ips_by_site_day.items()
    }


def test_site_overlap(spark, any_dir):
    ips_by_site = defaultdict(set)
    for site, ip in collect_sorted(
        read_site_requests(spark, any_dir)
        .filter("site IS NOT NULL")
        .select("site", "ip")
    ):
        ips_by_site[site].add(ip)
    expected = []
    for a, b in combinations(sorted(ips_by_site), 2):
        union_size = len(ips_by_site[a] | ips_by_site[b])
        intersection_size = len(ips_by_site[a] & ips_by_site[b])
        expected.append(
            (
                a,
                b,
                approx_count(union_size),
                approx_count(intersection_size, of=union_size),
            )
        )
    assert collect_sorted(plans.approx_site_overlap(spark, any_dir)) == expected


def test_estimates_are_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    requests_df = spark.range(900_000).selectExpr(
        "1L AS host_id",
        "IF(id < 500000, 'a', 'b') AS site",
        "string(id % 700000) AS ip",
        "'' AS user_agent",
        "ip AS uri",
    )
    assert collect_sorted(sketches.site_overlap(requests_df)) == [
        ("a", "b", approx_count(700_000), approx_count(200_000, of=700_000))
    ]
    overall, _ = collect_sorted(sketches.approx_distinct_counts(requests_df))
    assert overall == (
        "all",
        None,
        900_000,
        approx_count(700_000),
        1,
        approx_count(700_000),
    )


def assert_heavy_clients(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {ip for ip, hits in exact_counts.items() if hits * 500 >= total} <= {
        ip for ip, _, _ in actual
    }
    for ip, estimate, reported_total in actual:
        assert reported_total == total
        assert exact_counts[ip] * 1_000 >= total
        assert 0 <= (estimate - exact_counts[ip]) * 1_000 <= total


def test_heavy_hitter_clients(spark, any_dir):
    exact_counts = Counter(
        ip
        for (ip,) in collect_sorted(read_logged_requests(spark, any_dir).select("ip"))
    )
    assert_heavy_clients(
        collect_sorted(plans.approx_heavy_clients(spark, any_dir)), exact_counts
    )


def test_detects_heavy_hitter_at_threshold_when_clients_far_exceed_counters(spark):
    ip_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1500 = 1 THEN 'light' ELSE string(id) END AS ip"
    requests_df = spark.range(0, 300_000, numPartitions=6).selectExpr(ip_expr)
    actual = collect_sorted(sketches.heavy_hitter_clients(requests_df))
    assert_heavy_clients(actual, Counter(ip for (ip,) in collect_sorted(requests_df)))


def test_size_quantiles(spark, any_dir):
    sizes_by_site_day = group_by_site_and_day(spark, any_dir, "resp_bytes")
    actual = collect_sorted(plans.approx_size_quantiles(spark, any_dir))
    assert [row[:2] for row in actual] == list(sizes_by_site_day)
    for site, day, count, *estimates, max_size in actual:
        values = sizes_by_site_day[site, day]
        assert (count, max_size) == (len(values), values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.002) * count + 1
            assert bisect_right(values, estimate) >= (quantile - 0.002) * count - 1


def assert_count_min_error_bound(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert [(key, reported_total) for key, _, reported_total in actual] == [
        (key, total) for key in sorted(exact_counts)
    ]
    errors = [estimate - exact_counts[key] for key, estimate, _ in actual]
    assert min(errors, default=0) >= 0
    assert sum(error * 10_000 > total for error in errors) <= len(exact_counts) / 100


def test_count_min_path_estimates(spark, any_dir):
    paths_df = read_archived_requests(spark, any_dir).select(
        *named_columns(path=request_path("uri"))
    )
    exact_counts = Counter(path for (path,) in collect_sorted(paths_df))
    assert_count_min_error_bound(
        collect_sorted(plans.approx_tally_lookup(spark, any_dir)), exact_counts
    )


def test_count_min_error_bound_holds_with_more_keys_than_counters(spark):
    keys_df = spark.range(400_000).selectExpr("IF(id % 2 = 0, id, id % 5000) AS key")
    sketch_df = sketches.build_count_min_sketch(keys_df, "key")
    assert sketch_df.count() <= 163_840
    actual = collect_sorted(
        sketches.query_count_min_sketch(sketch_df, keys_df.distinct(), "key")
    )
    assert_count_min_error_bound(
        actual, Counter(key for (key,) in collect_sorted(keys_df))
    )


def test_count_min_estimates_zero_for_unseen_key(spark):
    sketch_df = sketches.build_count_min_sketch(
        make_df(spark, "path STRING", [("/a",), ("/a",)]), "path"
    )
    unseen_df = make_df(spark, "path STRING", [("/b",)])
    assert collect_sorted(
        sketches.query_count_min_sketch(sketch_df, unseen_df, "path")
    ) == [("/b", 0, 2)]
