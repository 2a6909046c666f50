"""Tests for quality metrics against a pure-Python reference, and for filtering prose from low-quality text."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.quality import (
    METRIC_COLUMNS,
    apply_quality_rules,
    build_language_profiles,
    compute_text_metrics,
)
from tests.builders import collect_sorted
from tests.comparison import get_executed_plan
from tests.llm.brute_force import reference_quality_metrics
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    generate_prose,
    collect_dicts,
)

BASE_COLUMNS = (*METRIC_COLUMNS, "base_failed")


def measured(spark, texts: list[str]) -> DataFrame:
    return compute_text_metrics(documents(spark, texts))


def distance(left: list[int], right: list[int]) -> float:
    def entropy(probs: np.ndarray) -> float:
        return -sum(prob * np.log2(prob) for prob in probs if prob)

    p = np.divide(left, sum(left))
    q = np.divide(right, sum(right))
    return np.sqrt(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2)


@pytest.fixture(scope="module")
def references(spark):
    return build_language_profiles(
        measured(spark, [generate_prose(Random(seed), 300) for seed in range(30)]), 7
    )


def test_base_metrics_match_reference_implementation(spark, references):
    random = Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é\U0001f600",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "#|",
        "a b\n",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randint(0, 200))) for _ in range(300)
    ]
    unique_words = [f"w{n}" for n in range(60)]
    texts += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words[:45] + unique_words[:15],
            ["a"] * 4,
        )
    ]
    texts += [
        " ".join(unique_words[:44] + unique_words[:15]),
        " ".join(str(n % 199_990) for n in range(200_000)),
    ]
    # "plumless" and "buckeroo" have the same CRC-32.
    texts += [
        "plumless a b . buckeroo a b , plumless a b",
        "plumless a b . buckeroo a b",
    ]
    result_df = apply_quality_rules(measured(spark, texts), references).select(
        "doc_id", *BASE_COLUMNS
    )
    assert collect_sorted(result_df) == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in enumerate(texts)
    ]


def test_profiles_and_distances_match_hand_computed_values(spark):
    texts = ["The the of, 12 #! " * 10, "the Of elsewhere é € " * 20]
    metrics_df = measured(spark, texts)
    profiles_df = build_language_profiles(metrics_df, common_words=2, min_documents=2)
    [profile] = collect_dicts(profiles_df)
    assert (profile["common"], profile["word_counts"]) == (
        ["the", "elsewhere"],
        [90, 40, 20],
    )
    assert profile["char_counts"] == [150, 350, 30, 20, 10, 10, 10, 20]
    first_row = apply_quality_rules(metrics_df, profiles_df).orderBy("doc_id").first()
    assert first_row.word_distance == pytest.approx(
        distance([30, 20, 0], profile["word_counts"])
    )
    assert first_row.char_distance == pytest.approx(
        distance([50, 70, 10, 20, 10, 10, 10, 0], profile["char_counts"])
    )


@pytest.mark.parametrize("text", ["a, a, a,b c ", "lengthy wording "])
def test_text_has_zero_distance_from_its_own_profile(spark, text):
    metrics_df = measured(spark, [text * 30])
    result_df = apply_quality_rules(
        metrics_df, build_language_profiles(metrics_df, min_documents=1)
    )
    assert collect_sorted(result_df.select("char_distance", "word_distance")) == [
        (0, 0)
    ]


def test_common_words_have_no_length_limit(spark):
    texts = [
        f"{generate_prose(Random(n), 60)} {'werden through ' * 5} durch durch {'x' * 40} {'x' * 40}"
        for n in range(25)
    ]
    counts = Counter(" ".join(texts).lower().split())
    [profile] = collect_dicts(build_language_profiles(measured(spark, texts), 12))
    assert (
        profile["common"] == sorted(counts, key=lambda word: (-counts[word], word))[:12]
    )
    assert {"durch", "werden", "through", "x" * 40} <= set(profile["common"])


def test_filter_matches_pure_python_and_rare_language_is_not_its_own_baseline(spark):
    random = Random(3)

    def generate_corrupted_text(fraction: float) -> str:
        corrupt = random.choice([str.upper, "{}##".format, "{}ness".format])
        return " ".join(
            corrupt(word) if random.random() < fraction else word
            for word in generate_prose(random, 120).split()
        )

    def count_char_classes(text: str) -> list[int]:
        counts = [
            len(re.findall(f"[{char_class}]", text))
            for char_class in (" ", "a-zé", "A-ZÉ", "0-9", ".", "!?", "#")
        ]
        return [*counts, len(text) - sum(counts)]

    def is_within_threshold(
        counts: list[int], baseline: list[int], threshold: float
    ) -> bool:
        return (
            distance(counts, baseline) ** 2
            - (len(counts) - 1) / (8 * np.log(2) * sum(counts))
            <= threshold**2
        )

    # Corruption rates deliberately range from 0% to 100%. The last two texts are the only ones in their language.
    texts = [generate_prose(random, 150) for _ in range(150)] + [
        generate_corrupted_text(n / 40) for n in range(41)
    ]
    rare_language_texts = [
        " ".join(f"##{n}##" for n in range(80)),
        generate_prose(random, 80),
    ]
    word_counts = Counter(" ".join(texts).lower().split())
    common_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:7]

    def count_words(text: str) -> list[int]:
        common_counts = [text.lower().split().count(word) for word in common_words]
        return [len(text.split()) - sum(common_counts), *common_counts]

    char_baseline = count_char_classes("".join(texts))
    word_baseline = count_words(" ".join(texts))
    expected = [
        is_within_threshold(count_char_classes(text), char_baseline, 0.28)
        and is_within_threshold(count_words(text), word_baseline, 0.38)
        for text in texts
    ]
    metrics_df = compute_text_metrics(
        documents(spark, texts + rare_language_texts).withColumn(
            "lang", F.expr(f"string(doc_id < {len(texts)})")
        )
    )
    result_df = apply_quality_rules(
        metrics_df, build_language_profiles(metrics_df, 7)
    ).select("doc_id", "kept")
    assert [kept for _, kept in collect_sorted(result_df)] == [*expected, False, True]
    assert 5 < expected.count(False) < 35


def test_keeps_prose_of_any_length_and_rejects_low_quality_text(spark, references):
    random = Random(1)
    prose_texts = [
        generate_prose(random, n_words) for n_words in [50] * 40 + [200, 5_000]
    ]
    words = generate_prose(random, 300).split()
    # Deliberately corrupted: all caps, excess symbols, a navigation menu, a keyword list and a table of numbers.
    low_quality_texts = [
        " ".join(words).upper(),
        "### ".join(words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words if len(word) > 3),
        " ".join(map(str, range(300))),
    ]
    result_df = apply_quality_rules(
        measured(spark, prose_texts + low_quality_texts), references
    ).where("NOT base_failed")
    assert [kept for _, kept in collect_sorted(result_df.select("doc_id", "kept"))] == [
        True
    ] * len(prose_texts) + [False] * len(low_quality_texts)


def test_falls_back_to_base_rules_without_language_profile(spark, references):
    unknown_language_df = measured(
        spark, [generate_prose(Random(2), 60).upper(), "short"]
    ).replace("en", "xx")
    result_df = apply_quality_rules(unknown_language_df, references).select(
        "doc_id", "char_distance", "word_distance", "kept"
    )
    assert collect_sorted(result_df) == [(0, None, None, True), (1, None, None, False)]


def test_handles_edge_case_rows_and_empty_input(spark):
    metrics_df = compute_text_metrics(
        edge_case_documents(spark).selectExpr("*", "7 AS kept")
    )
    empty_df = measured(spark, [])
    rows = collect_dicts(
        apply_quality_rules(metrics_df, build_language_profiles(metrics_df))
    )
    for row in rows:
        assert tuple(row[name] for name in BASE_COLUMNS) == reference_quality_metrics(
            row["text"]
        )
        assert row["kept"] is not row["base_failed"]
    assert_extra_columns_preserved(rows)
    assert (
        collect_dicts(apply_quality_rules(empty_df, build_language_profiles(empty_df)))
        == []
    )


def test_filter_plan_has_no_python_udfs_and_splits_text_once(spark, references):
    plan = get_executed_plan(
        apply_quality_rules(measured(spark, ["a b"]), references).where("kept")
    )
    assert not re.search("Python|Pandas|MapInArrow", plan)
    assert plan.count("array_remove(split(") == 1
