"""Boundary-value tests for the analytics functions, with hand-computed expected results."""

import json
from datetime import timedelta
from itertools import count

import pytest

from logloom.analytics import (
    behaviour,
    clients,
    content,
    navigation,
    networks,
    quality,
    traffic,
)
from logloom.analytics.caching import cache_savings
from logloom.operators.frequencies import union_distinct_keys, union_hits
from logloom.operators.joins import with_site
from logloom.operators.saved_reports import client_hit_bounds, parse_saved_reports
from tests.builders import (
    START,
    at,
    make_df,
    make_line_row,
    log_line,
    make_request_row,
    collect_sorted,
)

HOUR, DAY = 3_600, 86_400
TODAY = START.date()
SITE = "a.example"


@pytest.fixture
def hosts(spark):
    return make_df(spark, "web_hosts", [(1, "web1", SITE), (2, "web2", "b.example")])


@pytest.fixture
def requests(spark, hosts):
    """Return a factory that builds requests with increasing IDs from ``(row count, second, columns)`` groups."""

    def build_requests(*groups: tuple[int, int, dict]):
        ids = count()
        rows = [
            make_request_row(next(ids), second, **columns)
            for n, second, columns in groups
            for _ in range(n)
        ]
        return with_site(make_df(spark, "request_archive", rows), hosts)

    return build_requests


def test_peak_rate_window_spans_59_but_not_60_seconds_across_hour_boundary(requests):
    df = requests((2, HOUR - 30, {}), (1, HOUR + 29, {}), (1, HOUR + 30, {}))
    assert collect_sorted(clients.client_peak_rates(df, limit=2)) == [
        ("10.0.0.1", 4, 3, at(HOUR + 29), 1)
    ]


def test_sessions_split_on_gap_over_1800_seconds_and_by_user_agent(requests):
    agent_a = {"user_agent": "A/1"}
    agent_b = {"user_agent": "B/1", "uri": "/b"}
    df = requests(
        (1, 0, agent_a),
        (1, 0, agent_a | {"uri": "/ "}),
        (1, 1_800, agent_a),
        (1, 3_601, agent_a),
        (1, 5, agent_b),
    )
    assert collect_sorted(navigation.entry_pages(df)) == [
        (f"{SITE}/", 2, 0.5, 2, 900),
        (f"{SITE}/b", 1, 1, 1, 0),
    ]


def test_line_is_late_when_delay_exceeds_3600_seconds(spark):
    delays = (HOUR, HOUR + 1, -5)
    rows = [
        make_line_row(n, log_line(time=START), shipped_at=at(delay))
        for n, delay in enumerate(delays)
    ]
    lines_df = make_df(
        spark, "access_lines", [*rows, rows[0], make_line_row(9, "junk")]
    )
    files_df = make_df(
        spark, "log_files", [(1, 1, "busy.log", TODAY), (2, 1, "silent.log", TODAY)]
    )
    assert collect_sorted(quality.parse_health(lines_df, files_df)) == [
        (1, "busy.log", 5, 1, 1, 0.2, "bad_ip", 1),
        (2, "silent.log", 0, 0, 0, None, None, 0),
    ]
    assert collect_sorted(quality.shipping_delays(lines_df)) == [
        (1, 3, 1, HOUR + 1, HOUR, HOUR + 1, HOUR + 1)
    ]


def test_space_or_quote_fails_export_round_trip(requests):
    df = requests(
        (1, 0, {}), (1, 0, {"uri": "/a b"}), (1, 0, {"user_agent": 'say "hi"'})
    )
    assert collect_sorted(quality.find_round_trip_failures(df)) == [
        (1, "rejected", "bad_status"),
        (2, "changed", "user_agent"),
    ]


def test_incident_requires_three_errors_and_20_percent_error_rate(requests):
    error = {"status": 500}
    other_client_error = {"status": 599, "ip": "10.0.0.2"}
    df = requests(
        (3, 0, error),
        (12, 599, {}),
        (3, 600, other_client_error),
        (3, 1_200, error),
        (13, 1_200, {}),
        (2, DAY, error),
    )
    assert collect_sorted(traffic.error_incidents(df)) == [
        (SITE, at(0), at(1_200), 18, 6, 2)
    ]


def test_rolling_error_rate_covers_exactly_24_hours_of_gap_filled_series(requests):
    df = requests(
        (1, 0, {"status": 500}), (3, 23 * HOUR, {}), (1, 25_000 * HOUR, {"status": 404})
    )
    series = collect_sorted(traffic.status_time_series(df))
    assert [row[1] for row in series] == [at(hour * HOUR) for hour in range(25_001)]
    assert [series[hour][-1] for hour in (0, 22, 23, 24, 46, 47, 25_000)] == [
        1,
        1,
        0.25,
        0,
        0,
        None,
        0,
    ]
    assert series[23][2:-1] == (3, 3, 0, 0, 0)


def test_detects_traffic_gaps_within_and_across_days(requests):
    df = requests(
        *((2, second, {}) for second in (10, 110, DAY - 50, DAY + 50, 4 * DAY))
    )
    gaps_df = traffic.host_traffic_gaps(df, top=3).select(
        "rank", "start_ts", "gap_seconds"
    )
    assert collect_sorted(gaps_df) == [
        (1, at(DAY + 50), 3 * DAY - 50),
        (2, at(110), DAY - 160),
        (3, at(10), 100),
    ]


def test_rollup_subtotals_count_distinct_clients(requests):
    df = requests(
        (1, 0, {}),
        (1, DAY, {"host_id": 2}),
        (1, DAY, {"ip": "::1", "resp_bytes": None}),
    )
    rollup_df = (
        traffic.traffic_rollup(df)
        .filter("host_id IS NULL AND status IS NULL")
        .drop("host_id", "status")
    )
    assert collect_sorted(rollup_df) == [
        (None, 3, 200, 2),
        (TODAY, 1, 100, 1),
        (at(DAY).date(), 2, 100, 2),
    ]


def test_top_path_reports_previous_day_rank_outside_top_n(requests):
    df = requests(
        *((2, 0, {"uri": f"/{n}"}) for n in range(12)),
        (1, 0, {"uri": "/x"}),
        (1, DAY, {"uri": "/x?y"}),
    )
    top_paths_df = content.top_paths_by_day(df).filter("path = '/x'")
    assert collect_sorted(top_paths_df) == [(SITE, at(DAY).date(), 1, "/x", 1, 1, 13)]


def test_path_statistics_and_field_shares(requests):
    sized_groups = [
        (1, 0, {"resp_bytes": size, "status": 304 if size == 1 else 200})
        for size in range(1, 21)
    ]
    df = requests(
        *sized_groups,
        (5, 0, {"resp_bytes": None, "status": 404, "ip": "::1", "method": "HEAD"}),
    )
    assert collect_sorted(content.path_statistics(df)) == [
        (SITE, "/", 25, 2, 5, 1, 210, 10, 19)
    ]
    assert collect_sorted(
        content.top_request_fields(df, 1, ["method", "referrer"])
    ) == [("method", 1, "GET", 20, 0.8)]


def test_referrer_sources_broken_links_and_hotlinks(requests, hosts):
    df = requests(
        (2, 0, {"uri": "/static/a.png", "referrer": "HTTP://Thief.example/page"}),
        (
            1,
            0,
            {
                "uri": "/files/b.iso",
                "referrer": "https://thief.example",
                "resp_bytes": 900,
            },
        ),
        (1, 0, {"uri": "/static/a.png", "referrer": "https://b.example/"}),
        (
            1,
            7,
            {"uri": "/gone?x", "referrer": f"https://{SITE}/list#top", "status": 410},
        ),
        (5, 0, {"status": 404, "referrer": "-"}),
    )
    assert collect_sorted(content.hotlinking_hosts(df, hosts)) == [
        (SITE, "thief.example", 3, 1_100, 2, "/files/b.iso")
    ]
    assert collect_sorted(content.broken_links(df)) == [
        (SITE, "/gone", f"{SITE}/list", True, 1, 1, at(7), at(7))
    ]
    shares = dict(
        collect_sorted(content.referrer_sources(df).select("source", "share"))
    )
    assert shares == {
        "(direct)": 0.5,
        "(internal)": 0.1,
        "b.example": 0.1,
        "thief.example": 0.3,
    }


def test_agent_families_distinguish_browsers_with_same_first_token(requests):
    # Synthetic user agents that follow the standard format.
    engine = "Mozilla/5.0 (X11; rv:9) AppleWebKit/5 (KHTML, like Gecko)"
    agents = [f"{engine} Chrome/{n} Safari/5" for n in (1, 2)]
    agents += [
        f"{engine} Chrome/1 Safari/5 Edg/1",
        f"{engine} Version/9 Mobile/1 Safari/6",
        "curl/8 libcurl/8",
    ]
    agents += [
        "Mozilla/5.0 (compatible; FindBot/2; +http://find.example/)",
        "Base/6 Core/3 Brand/7",
        "bare word",
        None,
    ]
    families_df = clients.agent_families(
        requests(*((1, 0, {"user_agent": agent}) for agent in agents))
    )
    single_version = dict.fromkeys(
        ["edg", "safari", "curl", "findbot", "brand", "bare"], 1
    )
    assert dict(collect_sorted(families_df.select("family", "versions"))) == {
        "chrome": 2,
        None: 0,
        **single_version,
    }


def test_client_stays_in_rolling_weekly_window_for_seven_days(requests):
    df = requests((1, 0, {}), (3, 0, {"ip": "::1"}), (1, 8 * DAY, {}))
    daily_rows = collect_sorted(clients.daily_active_clients(df))
    assert [row[4] for row in daily_rows] == [2] * 7 + [0, 1]
    assert daily_rows[-1] == (TODAY + timedelta(8), 1, 0, 1, 1, 2)
    assert collect_sorted(clients.client_retention(df)) == [
        (TODAY, 0, 2, 2, 1),
        (TODAY, 8, 2, 1, 0.5),
    ]
    assert collect_sorted(clients.bandwidth_by_client(df)) == [
        ("10.0.0.1", 200, 2, 500, 1),
        ("::1", 300, 1, 300, 0.6),
    ]
    assert collect_sorted(clients.client_profiles(df))[0] == (
        "10.0.0.1",
        2,
        at(0),
        at(8 * DAY),
        2,
        1,
        0,
        0,
        200,
        0,
        "/",
    )


def test_traffic_changes_exclude_unchanged_clients(spark, requests):
    previous_df = make_df(
        spark,
        "hit_key STRING, hits BIGINT",
        [("same", 2), ("up", 1), ("down", 3), ("gone", 1)],
    )
    current_df = requests(
        *((2, 0, {"ip": name}) for name in ("same", "up", "down", "new"))
    )
    changes_df = (
        clients.client_traffic_changes(previous_df, current_df)
        .filter("ip = movement")
        .select("ip", "hits_change")
    )
    assert dict(collect_sorted(changes_df)) == {
        "up": 1,
        "down": -1,
        "gone": -1,
        "new": 2,
    }


def test_scanner_requires_ten_missing_paths_and_50_percent_error_rate(requests):
    def make_scan_groups(ip: str, num_paths: int, num_successes: int) -> list[tuple]:
        return [
            *(
                (1, n, {"ip": ip, "uri": f"/{n}", "status": 404})
                for n in range(num_paths)
            ),
            (num_successes, 0, {"ip": ip}),
        ]

    df = requests(
        *make_scan_groups("::1", 10, 10),
        *make_scan_groups("::2", 10, 11),
        *make_scan_groups("::3", 9, 0),
    )
    assert collect_sorted(clients.detect_scanners(df)) == [
        ("::1", TODAY, 20, 10, 10, 1, at(0), at(9))
    ]


def test_subnet_hits_exclude_nested_heavy_hitters(requests):
    hits = {
        "10.0.0.1": 4,
        "10.0.0.2": 2,
        "10.0.0.3": 2,
        "10.0.1.1": 3,
        "10.0.16.1": 1,
        "11.0.0.1": 3,
        "12.0.0.1": 1,
    }
    df = requests(
        *((n, 0, {"ip": ip}) for ip, n in {**hits, "2001:db8:5:6::1": 9}.items())
    )
    assert collect_sorted(networks.heavy_hitter_subnets(df, one_in=4)) == [
        ("10.0.0.0/16", 4, 12),
        ("10.0.0.0/28", 4, 8),
        ("10.0.0.1/32", 4, 4),
    ]
    assert collect_sorted(networks.hits_by_subnet(df).filter("hits > 3")) == [
        ("10.0.0.0/24", 8, 3, 800),
        ("2001:db8:5::/48", 9, 1, 900),
    ]


def test_precision_and_recall_use_only_held_out_labels(spark):
    cases = [
        (0.9, True),
        (0.8, True),
        (0.7, False),
        (0.2, True),
        (0.2, False),
        (0.1, True),
    ]
    scores_df = make_df(
        spark,
        "ip STRING, bot_score DOUBLE",
        [(str(n), s) for n, (s, _) in enumerate(cases * 2)],
    )
    labels_df = make_df(
        spark,
        "client_labels",
        [(str(n), is_bot, n < 6) for n, (_, is_bot) in enumerate(cases * 2)],
    )
    metrics_df = behaviour.held_out_quality(
        scores_df.selectExpr("*", "bot_score >= 0.5 AS predicted_bot"), labels_df
    )
    assert collect_sorted(metrics_df) == [(4, 2, 4.5 / 8, 2 / 3, 0.5)]


def test_unions_sum_hits_by_key_and_flag_sources(spark):
    schema = "dimension STRING, hit_key STRING, hits BIGINT"
    old_df = make_df(
        spark, schema, [("ips", "a", 2), ("ips", "a", 1), ("codes", "a", 7)]
    )
    new_df = make_df(spark, schema, [("ips", "a", 4)])
    assert collect_sorted(union_hits(old_df, new_df)) == [
        ("codes", "a", 7, 1),
        ("ips", "a", 7, 2),
    ]
    assert collect_sorted(union_distinct_keys(old=old_df, new=new_df)) == [
        ("codes", "a", True, False),
        ("ips", "a", True, True),
    ]


def test_saved_reports_keep_valid_entries_despite_malformed_fields(spark):
    # Deliberately corrupted: duplicate unknown fields, entries of the wrong type and a total that overflows BIGINT.
    double_encoded = json.dumps('{"hits": 9, "key": "d"}')
    payloads = [
        """{"totalRequests": 9, "ips": [{"x": 1, "x": {"y": 1, "y": 2}, "hits": 5, "key": "a"},
            {"hits": 2, "key": "b"}], "processingStats": {"x": 1, "x": 2, "fileSize": 70}}""",
        f"""{{"timeRange": 7, "ips": [7, null, [1], {double_encoded}, {{"hits": "1", "key": "d"}},
            {{"x": 1, "x": 1, "hits": 3, "key": "c"}}], "totalRequests": 4}}""",
        f"""{{"totalRequests": {2**64 - 1}, "ips": [{{"hits": 8, "key": "c"}}, {{"hits": 1, "key": "a"}}]}}""",
        """{"totalRequests": 4.0, "ips": [{"hits": 4, "key": "e"}]}""",
    ]
    reports_df = make_df(
        spark,
        "saved_reports",
        [(n, 1, START, 2, True, "none", text) for n, text in enumerate(payloads)],
    )
    columns = (
        "readable",
        "total_requests",
        "file_size",
        "ip_entries",
        "first_ip",
        "first_ip_hits",
    )
    assert collect_sorted(
        parse_saved_reports(reports_df).select("report_id", *columns)
    ) == [
        (0, True, 9, 70, 2, "a", 5),
        (1, True, 4, None, 6, None, None),
        (2, True, None, None, 2, "c", 8),
        (3, False, None, None, None, None, None),
    ]
    assert collect_sorted(client_hit_bounds(reports_df)) == [
        ("a", 2, 6, 6),
        ("b", 1, 2, 3),
        ("c", 2, 11, 13),
    ]


@pytest.mark.parametrize("block_seconds", [100, DAY])
def test_cache_entry_expires_exactly_one_ttl_after_miss(requests, block_seconds):
    seconds = (50, 50, 109, 110, 169, 170, 229, 1_000)
    cacheable = [(1, second, {"resp_bytes": 2**n}) for n, second in enumerate(seconds)]
    uncacheable = [
        (1, 40, {"status": 404}),
        (1, 40, {"remote_user": "ann"}),
        (1, 40, {"method": "get"}),
    ]
    df = requests(
        *cacheable,
        *uncacheable,
        (1, 51, {"uri": "/?x"}),
        (1, 0, {"host_id": 9, "status": 500}),
    )
    assert collect_sorted(cache_savings(df, [60, 100], block_seconds)) == [
        (None, 60, 1, 0, 0, 0, 0),
        (None, 100, 1, 0, 0, 0, 0),
        (SITE, 60, 12, 9, 4, 2 + 4 + 16 + 64, 4 / 12),
        (SITE, 100, 12, 9, 5, 2 + 4 + 8 + 32 + 64, 5 / 12),
    ]
