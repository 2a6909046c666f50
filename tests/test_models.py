"""Tests for the learned models: accuracy on held-out data and recovery of known structure."""

import json
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.analytics import behaviour, seasonality, templates
from logloom.jobs.bot_scores import classify_clients
from logloom.operators.parsing import rejected_lines
from logloom.plans import content, loads
from logloom.plans.clients import CLIENT_MEASURES_SQL, client_clusters
from logloom.plans.inputs import read_archived_requests, read_site_requests
from logloom.plans.traffic import FORECAST_CUTOFF
from logloom.sources.tables import load_table
from tests.builders import (
    START,
    at,
    make_df,
    make_lines_df,
    log_line,
    make_request_row,
    collect_sorted,
)
from tests.comparison import assert_matches_sql

HOURS_PER_WEEK = 168


def test_bot_scores_rank_held_out_bots_first_without_label_leakage(
    spark, sample_dir, tmp_path
):
    requests = read_archived_requests(spark, sample_dir)
    labels = load_table(spark, sample_dir, "client_labels")
    scores = classify_clients(requests, labels, tmp_path)
    assert collect_sorted(scores.select("ip", "hits")) == collect_sorted(
        requests.groupBy("ip").count()
    )
    held_out = scores.join(
        labels.where("held_out AND is_bot IS NOT NULL"), "ip"
    ).toPandas()
    margins = np.subtract.outer(
        *(
            held_out.bot_score[held_out.is_bot == label].to_numpy()
            for label in (True, False)
        )
    )
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc >= 0.85
    model_metadata = json.loads((tmp_path / "model.json").read_text())
    assert model_metadata["held_out_quality"]["roc_auc"] == pytest.approx(roc_auc)

    flipped_labels = labels.withColumn("is_bot", F.expr("is_bot != held_out"))
    assert collect_sorted(
        classify_clients(requests, flipped_labels, tmp_path / "flipped")
    ) == collect_sorted(scores)


@pytest.mark.parametrize(
    "labels", [[], [("10.0.0.1", False, False), ("10.9.9.9", True, False)]]
)
def test_predicts_no_bots_unless_both_classes_have_training_examples(spark, labels):
    features = behaviour.build_bot_features(
        make_df(spark, "request_archive", [make_request_row(1)])
    )
    model = behaviour.train_bot_model(features, make_df(spark, "client_labels", labels))
    [(_, hits, score, predicted)] = collect_sorted(
        behaviour.score_bots(features, model)
    )
    assert (hits, predicted) == (1, False)
    assert 0 < score < 0.5


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_client_clusters_have_low_within_cluster_variance(spark, request, tables):
    clients = behaviour.cluster_clients(
        read_archived_requests(spark, request.getfixturevalue(tables))
    ).toPandas()
    log_counts = np.log1p(clients[["hits", "unique_paths", "active_hours"]])
    points = np.column_stack([log_counts, clients.error_share, clients.direct_share])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert sorted(clients.cluster.unique()) == [0, 1, 2, 3, 4]
    centroids = np.array(
        [points[clients.cluster == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clients.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), clients.cluster].sum()
        <= 0.4 * (points**2).sum()
    )


def test_client_features_match_reference_sql(spark, any_dir):
    assert_matches_sql(
        client_clusters(spark, any_dir).drop("cluster"), CLIENT_MEASURES_SQL, any_dir
    )


def test_clients_with_identical_features_form_one_cluster(spark):
    requests = make_df(
        spark,
        "request_archive",
        [make_request_row(n, ip=f"10.0.0.{n}") for n in range(3)],
    )
    assert (
        collect_sorted(behaviour.cluster_clients(requests).select("cluster"))
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("tables", "of_the_means_error"), [("sample_dir", 1.0), ("large_dir", 0.8)]
)
def test_forecast_beats_seasonal_naive_and_mean_baselines_without_leakage(
    spark, request, tables, of_the_means_error
):
    requests = read_site_requests(spark, request.getfixturevalue(tables))
    forecast = collect_sorted(seasonality.traffic_forecast(requests, FORECAST_CUTOFF))
    sites = sorted({site for site, *_ in forecast})
    hits = np.zeros((len(sites), 4 * HOURS_PER_WEEK))
    for site, ts in collect_sorted(
        requests.where("site IS NOT NULL").select("site", "ts")
    ):
        hits[
            sites.index(site),
            int((ts - FORECAST_CUTOFF).total_seconds() // 3_600) + 3 * HOURS_PER_WEEK,
        ] += 1
    history = hits[:, :-HOURS_PER_WEEK]
    holdout = hits[:, -HOURS_PER_WEEK:]
    actual, predicted = (
        np.reshape([row[n] for row in forecast], holdout.shape) for n in (2, 3)
    )
    assert (actual == holdout).all() and (predicted >= 0).all()
    squared_error = ((predicted - holdout) ** 2).sum()
    assert squared_error < 0.6 * ((history[:, -HOURS_PER_WEEK:] - holdout) ** 2).sum()
    assert (
        squared_error
        < of_the_means_error
        * ((history.mean(axis=1, keepdims=True) - holdout) ** 2).sum()
    )

    history_forecast = seasonality.traffic_forecast(
        requests.where(F.col("ts") < FORECAST_CUTOFF), FORECAST_CUTOFF
    )
    assert [row[3] for row in collect_sorted(history_forecast)] == pytest.approx(
        predicted.ravel()
    )


def test_constant_traffic_forecast_is_unaffected_by_clock_reset(spark):
    every_20_minutes = f"timestamp_seconds({int(START.timestamp())} + id * 1200) AS ts"
    steady_df = spark.range(-2 * HOURS_PER_WEEK * 3, 0).selectExpr(
        "'a' AS site", every_20_minutes
    )
    edge_cases_df = make_df(
        spark,
        "site STRING, ts TIMESTAMP",
        [("a", START.replace(year=1970)), ("new", START)],
    )
    forecast = collect_sorted(
        seasonality.traffic_forecast(steady_df.union(edge_cases_df), START).drop(
            "hour_start"
        )
    )
    assert forecast == [("a", 0, pytest.approx(3))] * HOURS_PER_WEEK
    with pytest.raises(ValueError):
        seasonality.traffic_forecast(steady_df, datetime(2024, 3, 4))


def test_forecast_zero_fills_weeks_without_traffic(spark):
    every_6_minutes = f"timestamp_seconds({int(START.timestamp())} + id * 360) AS ts"
    requests = spark.range(
        -3 * HOURS_PER_WEEK * 10, -2 * HOURS_PER_WEEK * 10
    ).selectExpr("'a' AS site", every_6_minutes)
    forecast = [
        row[3] for row in collect_sorted(seasonality.traffic_forecast(requests, START))
    ]
    assert forecast == pytest.approx(
        [10 * 0.85**2 / (1 + 0.85 + 0.85**2)] * HOURS_PER_WEEK
    )


def test_outlier_effect_on_forecast_decays_smoothly_with_age(spark):
    ages = (10, 52, 53, 54, 55)
    every_6_minutes = f"timestamp_seconds({int(START.timestamp())} + id * 360) AS ts"
    recent_df = spark.range(-HOURS_PER_WEEK * 10, 0).selectExpr(
        f"explode(array{ages}) AS site", every_6_minutes
    )
    outliers_df = make_df(
        spark,
        "site INT, ts TIMESTAMP",
        [(age, at(-age * HOURS_PER_WEEK * 3_600)) for age in ages],
    )
    forecast = [
        row[3]
        for row in collect_sorted(
            seasonality.traffic_forecast(recent_df.union(outliers_df), START)
        )[::HOURS_PER_WEEK]
    ]
    assert 9 < forecast[0] < 10 and forecast[1:] == pytest.approx([10] * 4, rel=1e-3)


def test_forecast_preserves_sharp_nightly_peak(spark):
    nightly_rows = [("a", at(-day * 86_400 + 3 * 3_600)) for day in range(1, 15)] * 40
    requests = make_df(spark, "site STRING, ts TIMESTAMP", nightly_rows)
    forecast = [
        row[3] for row in collect_sorted(seasonality.traffic_forecast(requests, START))
    ]
    assert forecast == pytest.approx(
        [40 * (hour % 24 == 3) for hour in range(HOURS_PER_WEEK)], abs=1e-6
    )


def test_route_templates_replace_ids_and_slugs_and_keep_static_segments(spark):
    words = [first + second for first in "ghijklm" for second in "nopqrst"]
    expected = {
        "/": ["/", "/?page=2"],
        "/shop/cart": ["/shop/cart"],
        "/shop/help": ["/shop/help"],
        "/item/{id}/photos": [f"/item/{item_id}/photos" for item_id in range(3)],
        "/item/{id}/offers": ["/item/00c0ffee/offers"],
        "/blog/{slug}.html": [f"/blog/{word}.html" for word in words],
        "/user/{slug}/posts/": [f"/user/{word}/posts/" for word in words],
        "*": ["*"],
    }
    rows = [("a", uri, 200, 1) for uris in expected.values() for uri in uris]
    probes = [("a", f"/{word}/login.cgi", 404, None) for word in words]
    requests = make_df(
        spark, "site STRING, uri STRING, status INT, resp_bytes BIGINT", rows + probes
    )
    assert dict(
        collect_sorted(
            templates.infer_route_templates(requests).select("route", "hits")
        )
    ) == {
        "/{slug}/login.cgi": len(words),
        **{route: len(uris) for route, uris in expected.items()},
    }


def test_served_static_routes_are_preserved_under_skewed_traffic(spark):
    slug_expr = "translate(string(id % 5000), '0123456789', 'ghijklmnop')"
    uri_expr = f"""CASE WHEN id < 3 THEN '/checkout' WHEN id < 6 THEN '/shop/terms'
        WHEN id < 5006 THEN '/user/' || {slug_expr} WHEN id < 5200 THEN '/user/login' ELSE '/shop/cart' END"""
    requests = spark.range(1_000_000).selectExpr(
        "'a' AS site", f"{uri_expr} AS uri", "200 AS status", "1L AS resp_bytes"
    )
    assert dict(
        collect_sorted(
            templates.infer_route_templates(requests).select("route", "hits")
        )
    ) == {
        "/checkout": 3,
        "/shop/terms": 3,
        "/user/{slug}": 5_000,
        "/user/login": 194,
        "/shop/cart": 994_800,
    }


def test_static_routes_with_equal_traffic_are_not_merged_at_any_cardinality(spark):
    words = [
        first + second + third
        for first in "ghijklm"
        for second in "nopqrst"
        for third in "uvwxyz"
    ]
    rows = [
        (str(page_count), f"/{word}", 200, 1)
        for page_count in (30, 31, 290)
        for word in words[:page_count]
    ] * 3
    requests = make_df(
        spark, "site STRING, uri STRING, status INT, resp_bytes BIGINT", rows
    )
    assert collect_sorted(
        templates.infer_route_templates(requests).groupBy("site").count()
    ) == [("290", 290), ("30", 30), ("31", 31)]


def test_each_request_maps_to_exactly_one_route(spark, any_dir):
    hits_by_site = (
        content.route_templates(spark, any_dir)
        .groupBy("site")
        .agg(F.sum("hits").alias("hits"))
    )
    assert collect_sorted(hits_by_site) == collect_sorted(
        read_site_requests(spark, any_dir).groupBy("site").count()
    )


def test_reject_patterns_keep_common_tokens_and_mask_variable_tokens(spark):
    # Synthetic test data: an unsupported log format and malformed lines.
    pools = enumerate(["red", "blue", "green"])
    unsupported_lines = [
        f"[note] pool {name} lost 10.0.0.{n} after {n}ms" for n, name in pools
    ]
    missing_size_lines = [
        log_line(f"10.0.0.{n}", request=f"GET /{n} HTTP/1.1", size="-")
        for n in range(4)
    ]
    lines = make_lines_df(
        spark,
        [
            *unsupported_lines,
            *missing_size_lines,
            "",
            None,
            "one of a kind",
            log_line(),
        ],
    )
    patterns = templates.cluster_rejected_lines(rejected_lines(lines))
    assert collect_sorted(
        patterns.select("reject_reason", "pattern", "line_count", "example_line")
    ) == [
        (
            "bad_bytes",
            "<ip> - - <time> <request> <n> - <quoted> <quoted>",
            4,
            missing_size_lines[0],
        ),
        ("bad_ip", "(other)", 1, "one of a kind"),
        ("bad_ip", "[note] pool <*> lost <ip> after <n>ms", 3, unsupported_lines[1]),
        ("empty_line", "(blank)", 2, ""),
    ]


def test_unsupported_formats_keep_their_patterns_regardless_of_reject_volume(spark):
    # Synthetic test data: two unsupported log formats and three kinds of invalid IP address.
    address_expr = (
        "elt(int(id % 3) + 1, 'relay.example', '10.0.0.1, 10.0.0.2', '[::1]:80')"
    )
    line_expr = f"""CASE WHEN id < 1000 THEN 'worker ' || id || ' lost its backend' WHEN id < 1030 THEN 'disk=full'
        WHEN id < 1090 THEN {address_expr} || '{log_line("")}' ELSE '' END"""
    lines = spark.range(250_000).selectExpr(
        f"{line_expr} AS raw_line", "timestamp_seconds(id) AS shipped_at"
    )
    assert dict(
        collect_sorted(
            templates.cluster_rejected_lines(rejected_lines(lines)).select(
                "pattern", "line_count"
            )
        )
    ) == {
        "worker <n> lost its backend": 1_000,
        "disk=full": 30,
        "<*> - - <time> <request> <n> <n> <quoted> <quoted>": 60,
        "(blank)": 248_910,
    }


def test_bounded_number_of_patterns_covers_all_rejected_lines(spark, any_dir):
    counts = [row.line_count for row in loads.reject_patterns(spark, any_dir).collect()]
    assert (
        sum(counts)
        == rejected_lines(load_table(spark, any_dir, "access_lines")).count()
    )
    assert len(counts) <= 60
