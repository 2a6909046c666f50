"""Tests for range successor queries, pattern occurrences and periodic runs against brute-force search."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.pattern_matching import NOT_FOUND, PatternIndex, WaveletTree
from logloom.llm.periodic_runs import (
    find_runs_in_texts,
    find_periodic_runs,
    find_runs_in_sequence,
)
from tests.comparison import get_executed_plan
from tests.llm.brute_force import brute_force_periodic_runs, collapsed
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

REPEATED_UNITS = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 12)
)
REPETITIVE_SEQUENCES = st.builds(
    lambda units, repeats: [symbol for unit, count in units for symbol in unit * count]
    * repeats,
    st.lists(REPEATED_UNITS, max_size=5),
    st.integers(1, 3),
)


def runs_of(symbols: list[int], min_length: int) -> list[tuple]:
    return list(
        map(tuple, find_runs_in_sequence(np.array([*symbols, -1]), min_length).tolist())
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300), max_size=200),
    st.integers(0, 200),
    st.integers(0, 200),
    st.integers(0, 600),
)
def test_successor_returns_smallest_value_in_range_at_or_above_threshold(
    values, bound_a, bound_b, threshold
):
    start, stop = sorted(min(bound, len(values)) for bound in (bound_a, bound_b))
    result = WaveletTree(np.array(values, int)).successor(
        np.array([start]), np.array([stop]), np.array([threshold])
    )
    assert result.item() == min(
        (value for value in values[start:stop] if value >= threshold), default=NOT_FOUND
    )


@settings(deadline=None)
@given(REPETITIVE_SEQUENCES)
def test_occurrence_progressions_match_brute_force(symbols):
    index = PatternIndex(np.array([*symbols, -1]))
    for level in range(index.levels):
        width = 2**level
        progressions = zip(*index.occurrences(level, 2, 3 * width), strict=True)
        assert [
            (block, first + n * step)
            for block, first, step, count in progressions
            for n in range(count)
        ] == [
            (block, pos)
            for block in range(0, len(symbols) - width + 1, width)
            for pos in range(block + 2, block + 3 * width + 1)
            if symbols[pos : pos + width] == symbols[block : block + width]
        ]


@settings(deadline=None, max_examples=300)
@given(
    REPETITIVE_SEQUENCES | st.lists(st.integers(0, 1), max_size=120), st.integers(2, 30)
)
def test_runs_match_brute_force(symbols, min_length):
    assert runs_of(symbols, min_length) == brute_force_periodic_runs(
        symbols, min_length
    )


@pytest.mark.parametrize("min_length", [2, 12])
def test_highly_repetitive_sequences_match_brute_force(min_length):
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [number.bit_count() % 2 for number in range(512)]
    for symbols in (
        fibonacci,
        thue_morse,
        [0, 1] * 90 + [0] + [0, 1] * 70,
        [0] * 200 + [1] + [0] * 200,
    ):
        assert runs_of(symbols, min_length) == brute_force_periodic_runs(
            symbols, min_length
        )


def test_runs_stop_at_text_boundaries_and_collapse_to_one_period():
    texts = [
        "go " * 11,
        "go " * 12,
        " so a\tb\nc " + "a b c " * 3 + "a end",
        "Go go " * 6,
        "x\xa0" * 30,
        None,
    ]
    rows = find_runs_in_texts(pa.array(texts), 12).to_pylist()
    assert [[tuple(run.values()) for run in row["runs"]] for row in rows] == [
        [],
        [(0, 12, 1)],
        [(1, 13, 3)],
        [(0, 12, 2)],
        [],
        [],
    ]
    assert [row["collapsed"] for row in rows] == [
        texts[0].strip(),
        "go",
        "so a b c end",
        "Go go",
        texts[4],
        "",
    ]
    assert [row["n_words"] for row in rows] == [11, 12, 15, 12, 1, 0]


def test_nested_and_overlapping_runs_match_brute_force(spark):
    random = Random(0)
    texts = [
        " ".join(
            f"{generate_prose(random, random.randint(1, 9))} " * random.randint(1, 7)
            for _ in range(4)
        )
        * (1 + n % 3)
        for n in range(60)
    ]
    for row in collect_dicts(find_periodic_runs(documents(spark, texts))):
        words = texts[row["doc_id"]].encode().split()
        assert [
            tuple(run.values()) for run in row["runs"]
        ] == brute_force_periodic_runs(words)
        assert row["collapsed"] == collapsed(words, brute_force_periodic_runs(words))


def test_long_repetition_is_detected_as_single_run(spark):
    unit = " ".join(map(str, range(70_001)))
    runs_df = find_periodic_runs(
        documents(spark, [f"start {unit} {unit} {unit} 0", "again " * 100_000])
    )
    assert [
        (row["runs"], row["collapsed"])
        for row in collect_dicts(runs_df.orderBy("doc_id"))
    ] == [
        ([{"start": 1, "length": 210_004, "period": 70_001}], f"start {unit}"),
        ([{"start": 0, "length": 100_000, "period": 1}], "again"),
    ]
    assert (
        get_executed_plan(runs_df.filter("size(runs) > 0")).count("ArrowEvalPython")
        == 1
    )


def test_handles_edge_case_rows_empty_input_and_invalid_min_length(spark):
    rows = collect_dicts(
        find_periodic_runs(
            edge_case_documents(spark).selectExpr(
                "*", "'mine' AS found", "'replaced' AS runs"
            )
        )
    )
    assert len(rows) == len(edge_case_rows())
    assert_extra_columns_preserved(rows)
    for row in rows:
        words = (row["text"] or "").encode().split()
        assert (row["found"], row["n_words"], row["runs"]) == ("mine", len(words), [])
        assert row["collapsed"] == collapsed(words, [])
    assert collect_dicts(find_periodic_runs(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least two"):
        find_periodic_runs(documents(spark, []), 1)
