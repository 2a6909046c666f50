"""Tests for random sampling and the sample log: distributions, field independence and reproducibility."""

import math
from collections import Counter
from collections.abc import Iterable

import pytest

from logloom.functions import draws
from logloom.jobs import synthesize
from logloom.operators.parsing import valid_requests
from logloom.plans import sampling
from logloom.plans.inputs import read_archived_requests
from logloom.sources.log_files import read_log_lines
from logloom.sources.tables import load_table
from tests.builders import START, collect_sorted

METHOD_WEIGHTS = {"GET": 80, "POST": 15, "PUT": 3, "DELETE": 2}
STATUS_WEIGHTS = {200: 5, 304: 1, 404: 1, 500: 1}


def assert_matches_distribution(values: Iterable, weights: dict) -> None:
    counts = Counter(values)
    assert counts.keys() <= weights.keys()
    total_weight = sum(weights.values())
    for value, weight in weights.items():
        expected = counts.total() * weight / total_weight
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - weight / total_weight)) + 3
        ), value


def uniform_weights(values: Iterable) -> dict:
    return dict.fromkeys(values, 1)


def test_weighted_samples_match_weights_and_are_independent(spark, large_dir):
    _, methods, slots, fallbacks = zip(
        *collect_sorted(sampling.weighted_choice(spark, large_dir)), strict=True
    )
    slot_weights = {slot: 27 - slot for slot in range(1, 27)}
    assert_matches_distribution(methods, METHOD_WEIGHTS)
    assert_matches_distribution(slots, slot_weights)
    assert_matches_distribution(fallbacks, uniform_weights("abc"))
    joint_weights = {
        (m, s): a * b
        for m, a in METHOD_WEIGHTS.items()
        for s, b in slot_weights.items()
    }
    assert_matches_distribution(zip(methods, slots, strict=True), joint_weights)


def test_uniform_samples_cover_their_ranges(spark, large_dir):
    samples_df = sampling.uniform_draw(spark, large_dir).join(
        read_archived_requests(spark, large_dir), "request_id"
    )
    age_expr = "floor((unix_seconds(ts) - unix_seconds(drawn_ts)) / 3600) AS hours"
    sizes, statuses, ages = zip(
        *collect_sorted(samples_df.selectExpr("drawn_bytes", "drawn_status", age_expr)),
        strict=True,
    )
    assert_matches_distribution(sizes, uniform_weights(range(200, 5_200)))
    assert (min(sizes), max(sizes)) == (200, 5_199)
    assert_matches_distribution(statuses, STATUS_WEIGHTS)
    assert_matches_distribution(ages, uniform_weights(range(24)))


@pytest.mark.parametrize(
    ("items", "weights"), [([], []), (["a"], [0]), (["a", "b"], [3, -1])]
)
def test_weighted_choice_rejects_invalid_weights(items, weights):
    with pytest.raises(ValueError):
        draws.weighted_choice("0", items, weights)


def test_sample_log_is_valid_and_matches_expected_distributions(spark, tmp_path):
    synthesize.write_sample_log(spark, tmp_path, 10, end=START)
    synthesize.write_sample_log(spark, tmp_path, 30_000, end=START)
    columns = (
        valid_requests(read_log_lines(spark, tmp_path), clean=True)
        .toArrow()
        .to_pydict()
    )
    path_weights = Counter()
    for index, path in enumerate(synthesize.PATHS):
        path_weights[path] += 26 - index
    assert (len(columns["ip"]), len(synthesize.PATHS), len(path_weights)) == (
        30_000,
        26,
        18,
    )
    assert_matches_distribution(
        columns["ip"],
        dict(zip(synthesize.CLIENTS, synthesize.CLIENT_WEIGHTS, strict=True)),
    )
    assert_matches_distribution(columns["uri"], path_weights)
    assert_matches_distribution(columns["method"], METHOD_WEIGHTS)
    assert_matches_distribution(columns["status"], STATUS_WEIGHTS)
    assert_matches_distribution(
        columns["referrer"], uniform_weights(synthesize.REFERRERS)
    )
    assert_matches_distribution(
        columns["user_agent"], uniform_weights(synthesize.AGENTS)
    )
    assert_matches_distribution(
        ((START - ts).total_seconds() // 3_600 for ts in columns["ts"]),
        uniform_weights(range(24)),
    )


def test_sample_rows_depend_only_on_seed_and_row_number(spark):
    baseline = collect_sorted(
        synthesize.generate_sample_requests(spark, 50, seed=1, end=START)
    )
    assert (
        collect_sorted(
            synthesize.generate_sample_requests(spark, 999, seed=1, end=START)
        )[:50]
        == baseline
    )
    assert (
        collect_sorted(
            synthesize.generate_sample_requests(spark, 50, seed=2, end=START)
        )
        != baseline
    )


def test_log_synthesize_matches_source_row_count(spark, any_dir):
    row_numbers = collect_sorted(
        sampling.log_synthesize(spark, any_dir).select("row_no")
    )
    assert row_numbers == [
        (row_no,)
        for row_no in range(load_table(spark, any_dir, "access_lines").count())
    ]
