"""Tests for funnel analysis, checked against a brute-force search over all page view combinations."""

from itertools import combinations
from random import Random

import pytest

from logloom.analytics.funnels import FunnelStep, visit_funnel
from tests.builders import at, make_df, collect_sorted

PAGE_VIEWS_SCHEMA = "request_id BIGINT, site STRING, ip STRING, user_agent STRING, ts TIMESTAMP, uri STRING, referrer STRING"
STEPS = [
    FunnelStep("/"),
    FunnelStep("/a", is_prefix=True),
    FunnelStep("/a/b"),
    FunnelStep("/a/b"),
]


def reaches(views: list[tuple], num_steps: int, window_seconds: int) -> bool:
    def matches_step(view: tuple, step: FunnelStep) -> bool:
        return view[2].startswith(step.path) if step.is_prefix else view[2] == step.path

    candidates = combinations(sorted(views), num_steps)
    return any(
        seq[-1][0] - seq[0][0] <= window_seconds and all(map(matches_step, seq, STEPS))
        for seq in candidates
    )


@pytest.mark.parametrize("hot_rows", [100, 5])
def test_funnel_matches_brute_force_with_and_without_hot_keys(spark, hot_rows):
    rng = Random(0)
    request_ids = iter(rng.sample(range(10_000), 2_000))
    views_by_visitor = {
        (f"10.0.0.{n // 2}", (None, "Reader")[n % 2]): [
            (
                rng.randrange(0, 100, 10),
                next(request_ids),
                rng.choice(["/", "/a", "/a/b", "/a/b", "/c"]),
            )
            for _ in range(rng.randint(1, 14))
        ]
        for n in range(120)
    }
    rows = [
        (request_id, "s", *visitor, at(second), f"{path}?q", None)
        for visitor, views in views_by_visitor.items()
        for second, request_id, path in views
    ]
    counts = [
        sum(reaches(views, num_steps, 30) for views in views_by_visitor.values())
        for num_steps in (1, 2, 3, 4)
    ]
    conversion_rates = [None, *(counts[n] / counts[n - 1] for n in (1, 2, 3))]
    assert counts[-1] > 0
    assert collect_sorted(
        visit_funnel(make_df(spark, PAGE_VIEWS_SCHEMA, rows), STEPS, 30, hot_rows)
    ) == [("s", n + 1, counts[n], conversion_rates[n]) for n in range(4)]


def test_zero_fills_sites_without_funnel_entries_and_omits_sites_without_page_views(
    spark,
):
    requests = [(1, "s", "/c"), (2, "t", "/static/x"), (3, None, "/")]
    views_df = make_df(
        spark,
        PAGE_VIEWS_SCHEMA,
        [
            (request_id, site, "10.0.0.1", None, at(0), uri, None)
            for request_id, site, uri in requests
        ],
    )
    assert collect_sorted(visit_funnel(views_df, STEPS[:2])) == [
        ("s", 1, 0, None),
        ("s", 2, 0, None),
    ]
    assert collect_sorted(visit_funnel(views_df, [FunnelStep("/c")], within=0)) == [
        ("s", 1, 1, None)
    ]
    with pytest.raises(ValueError, match="at least one step"):
        visit_funnel(views_df, [])
