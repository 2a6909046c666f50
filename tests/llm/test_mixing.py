"""Tests for source mixing with Poisson resampling."""

from collections import Counter
from math import exp, factorial

import numpy as np
import pytest

from logloom.functions.draws import random_bits
from logloom.llm.mixing import mix_sources, compute_sampling_rates, poisson_resample
from tests.builders import make_df, collect_sorted
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    collect_dicts,
)


@pytest.fixture
def uneven(spark):
    """Return a skewed corpus with sources of 16,000, 3,000 and 1,000 documents; the last is null with longer texts."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", source_expr, "IF(source IS NULL, 'éé', 'x') AS text"
    )


def test_sampling_rates_scale_sources_to_target_weights(uneven):
    rates_df = compute_sampling_rates(
        uneven, {"web": 1, None: 3, "absent": 9}, epochs=2
    )
    assert collect_sorted(rates_df.select("source", "weight", "rate")) == [
        (None, 0.75, 0.75 * 46_000 / 4_000),
        ("books", 0, 0),
        ("web", 0.25, 0.25 * 46_000 / 16_000),
    ]


def test_default_weights_are_proportional_to_sqrt_of_source_size(uneven):
    weights = dict(
        collect_sorted(compute_sampling_rates(uneven).select("source", "weight"))
    )
    assert weights["web"] == pytest.approx(2 * weights[None])


def test_mixture_and_its_prefix_match_target_weights_and_are_deterministic(
    uneven, configure
):
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    mixed_rows = collect_sorted(
        mix_sources(uneven, weights).select(
            "position", "source", "text", "doc_id", "copy"
        )
    )
    assert [row[0] for row in mixed_rows] == list(range(len(mixed_rows)))
    for rows, expected_bytes in (
        (mixed_rows, 23_000),
        (mixed_rows[: len(mixed_rows) // 4], 5_750),
    ):
        bytes_by_source = Counter(
            source for _, source, text, *_ in rows for _ in text.encode()
        )
        assert bytes_by_source == pytest.approx(
            {name: weight * expected_bytes for name, weight in weights.items()},
            rel=0.12,
        )
    configure("spark.sql.shuffle.partitions", 19)
    rerun_df = mix_sources(uneven.repartition(7), weights)
    assert (
        collect_sorted(rerun_df.select("position", "source", "text", "doc_id", "copy"))
        == mixed_rows
    )


def test_copy_counts_follow_poisson_distribution(spark, uneven):
    resampled_df = poisson_resample(
        uneven, make_df(spark, "source STRING, rate DOUBLE", [("web", 1.5)])
    )
    histogram = dict(
        collect_sorted(
            resampled_df.groupBy("doc_id")
            .count()
            .toDF("doc_id", "n")
            .groupBy("n")
            .count()
        )
    )
    for count in range(1, 5):
        assert histogram[count] == pytest.approx(
            16_000 * exp(-1.5) * 1.5**count / factorial(count), rel=0.1
        )


def test_copy_counts_match_inverse_cdf_of_row_hash_and_output_is_ordered_by_hash(spark):
    docs_df = make_df(
        spark,
        "doc_id BIGINT, source STRING, text STRING",
        [(n if n < 300 else None, str(n % 2), hex(n)) for n in range(600)],
    )
    rates = {"0": 0.4, "1": 3.0}
    row_key_expr = "xxhash64(string(doc_id), text)"
    sort_keys_expr = f"transform(sequence(0, 30), copy -> {random_bits(f'{row_key_expr}, copy', 'order', 5)})"
    expected = []
    hashed_df = docs_df.selectExpr(
        "source", "text", random_bits(row_key_expr, "copies", 5), sort_keys_expr
    )
    for source, text, bits, sort_keys in hashed_df.collect():
        rate = rates[source]
        remaining_prob = (bits % 2**64 >> 11) / 2**53
        copy_index = 0
        while (
            remaining_prob := remaining_prob
            - exp(-rate) * rate**copy_index / factorial(copy_index)
        ) >= 0:
            expected.append((sort_keys[copy_index], text, copy_index))
            copy_index += 1
    resampled_df = poisson_resample(
        docs_df, make_df(spark, "source STRING, rate DOUBLE", rates.items()), seed=5
    )
    assert collect_sorted(resampled_df.select("position", "text", "copy")) == [
        (n, *row[1:]) for n, row in enumerate(sorted(expected))
    ]
    assert len(expected) == pytest.approx(300 * 3.4, rel=0.1)


def test_preserves_mean_and_variance_when_rate_underflows_naive_formula(spark, uneven):
    resampled_df = poisson_resample(
        uneven.limit(200),
        make_df(spark, "source STRING, rate DOUBLE", [("web", 900.0)]),
    )
    counts = np.array(
        [count for _, count in collect_sorted(resampled_df.groupBy("doc_id").count())]
    )
    assert (counts.mean(), counts.var()) == (
        pytest.approx(900, rel=0.01),
        pytest.approx(900, rel=0.3),
    )


def test_resamples_edge_case_rows(spark):
    rows = collect_dicts(
        mix_sources(
            edge_case_documents(spark).selectExpr("*", "'old' AS copy"),
            epochs=20,
            temperature=1,
        )
    )
    assert {row["doc_id"] for row in rows} == {None, -(2**63), *range(1, 9)}
    assert sorted(row["position"] for row in rows) == list(range(len(rows)))
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_zero_byte_corpus_returns_no_rows(spark, texts):
    assert collect_dicts(mix_sources(documents(spark, texts))) == []


def test_rejects_negative_weights(uneven):
    with pytest.raises(ValueError):
        mix_sources(uneven, {"web": -1})
