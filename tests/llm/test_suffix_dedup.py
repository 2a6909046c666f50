"""Tests for suffix sorting and duplicate passage removal against brute force."""

from itertools import pairwise
from os.path import commonprefix
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import suffix_dedup, suffix_sort
from logloom.llm.suffix_dedup import (
    remove_duplicate_spans,
    deduplicate_passages,
    with_duplicate_spans,
    select_anchors,
)
from logloom.llm.suffix_sort import (
    common_prefix,
    front_encode,
    front_decode,
    merge_runs,
    find_shared_prefixes,
)
from tests.builders import make_df, collect_sorted
from tests.llm.brute_force import brute_force_substring_dedup
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

BYTE_STRINGS = st.text("ab\0", max_size=40).map(str.encode)


def outcome(row: dict) -> tuple[list[tuple[int, int]], bytes]:
    return [(span["start"], span["stop"]) for span in row["spans"]], row["kept"]


@settings(deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS, min_size=1, max_size=8), min_size=1, max_size=9))
def test_merging_front_coded_runs_returns_sorted_order_and_common_prefix_lengths(runs):
    encoded_runs = [
        front_encode([(string, 0, 0, 0) for string in sorted(run)]) for run in runs
    ]
    merged = [
        entry[:2]
        for entry in merge_runs([front_decode(encoded) for encoded in encoded_runs])
    ]
    sorted_strings = sorted(string for run in runs for string in run)
    assert merged == [
        (current, len(commonprefix([previous, current])))
        for previous, current in pairwise([b"", *sorted_strings])
    ]


def test_loser_tree_does_not_recompare_known_prefixes(monkeypatch):
    random, matched_lengths = Random(0), []
    runs = [
        sorted((b"p" * 1000 + random.randbytes(3), 0, 0, 0) for _ in range(50))
        for _ in range(8)
    ]
    encoded_runs = [front_encode(run) for run in runs]

    def common_prefix_spy(left: bytes, right: bytes, known_length: int) -> int:
        matched_lengths.append(common_prefix(left, right, known_length) - known_length)
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(suffix_sort, "common_prefix", common_prefix_spy)
    assert (
        len(list(merge_runs([front_decode(encoded) for encoded in encoded_runs])))
        == 400
    )
    assert sum(matched_lengths) <= 7 * 1000 + 400 * 3


@pytest.mark.parametrize(
    ("backward", "ranges", "fan_out"),
    [(False, 100, 512), (True, 5, 512), (False, 8, 3)],
)
def test_shared_prefix_lengths_are_complete_across_partitions_and_levels(
    spark, monkeypatch, backward, ranges, fan_out
):
    monkeypatch.setattr(suffix_sort, "_FAN_OUT", fan_out)
    monkeypatch.setattr(suffix_sort, "_MAX_RANGES", ranges)
    random = Random(1)
    texts = ["".join(random.choices("aaab", k=40)).encode() for _ in range(8)] + [
        b"a" * 40
    ] * 2
    spans = [(start, start + random.randint(1, 12)) for start in range(28)]
    spans_df = make_df(
        spark,
        "row BIGINT, data BINARY, spans ARRAY<STRUCT<start: INT, stop: INT>>",
        [(row, data, spans) for row, data in enumerate(texts)],
    )
    suffixes = {
        (row, *span): data[slice(*span)][:: -1 if backward else 1]
        for row, data in enumerate(texts)
        for span in spans
    }
    expected = []
    for key, suffix in suffixes.items():
        lengths = {
            len(commonprefix([suffix, other]))
            for other_key, other in suffixes.items()
            if other_key != key
        }
        expected += (
            [(*key, qualifying_lengths)]
            if (qualifying_lengths := sorted(n for n in lengths if n >= 3))
            else []
        )
    assert (
        collect_sorted(find_shared_prefixes(spans_df, 3, backward, task_suffixes=20))
        == expected
    )


def test_anchors_are_content_defined_and_independent_of_block_boundaries(monkeypatch):
    data = generate_prose(Random(2), 300).encode()

    def get_anchor_offsets(text: bytes) -> list[int]:
        anchors, first_windows = select_anchors(text, 40, 10)
        return [
            anchors[first_windows <= pos][-1] - pos for pos in range(len(text) - 39)
        ]

    expected_offsets = get_anchor_offsets(data)
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_BLOCK", 64)
    assert get_anchor_offsets(data[17:]) == expected_offsets[17:]
    assert 0 <= min(expected_offsets) and max(expected_offsets) <= 30


@pytest.mark.parametrize("length", [1, 14, 60])
def test_removed_spans_match_brute_force(spark, length):
    random = Random(length)
    texts = [
        "".join(random.choices("abé", k=random.randint(0, 250))) for _ in range(25)
    ]
    for _ in range(60):
        source = random.choice(texts)
        target = random.randrange(len(texts))
        start = random.randint(0, len(source))
        insert_pos = random.randint(0, len(texts[target]))
        passage = source[start : start + random.randint(length // 2, length)]
        texts[target] = (
            texts[target][:insert_pos] + passage + texts[target][insert_pos:]
        )
    texts += texts[:6] + texts[:2]
    texts += ["z" * length, "y" * (length + 1), "wx" * 2 * length + "v"]
    texts += [
        "".join(
            random.choice(["p", "pq", "qpr"]) * random.randint(1, 3 * length)
            for _ in range(12)
        )
    ]
    deduplicated_df = remove_duplicate_spans(
        documents(spark, texts), length, task_suffixes=1_500
    ).orderBy("doc_id")
    assert list(
        map(outcome, collect_dicts(deduplicated_df))
    ) == brute_force_substring_dedup(texts, length)

    min_lengths = {"short": length, "longer": length + 3, "longest": 2 * length + 5}
    rows = collect_dicts(
        with_duplicate_spans(
            documents(spark, texts), min_lengths, task_suffixes=1_500
        ).orderBy("doc_id")
    )
    for column, min_length in min_lengths.items():
        spans = [[tuple(span.values()) for span in row[column]] for row in rows]
        assert spans == [
            expected for expected, _ in brute_force_substring_dedup(texts, min_length)
        ]


def test_duplicates_need_at_least_400_bytes_and_do_not_cross_document_boundaries(spark):
    long, short, split = (Random(seed).randbytes(250).hex() for seed in range(3))
    texts = [
        f"<{long[:400]}>",
        f"[{long[:400]}]",
        f"<{short[:399]}>",
        f"[{short[:399]}]",
    ]
    texts += [split, split[:250], split[250:]]
    rows = collect_dicts(
        remove_duplicate_spans(documents(spark, texts)).orderBy("doc_id")
    )
    assert [row["kept"].decode() for row in rows] == ["<>", "[]", *texts[2:]]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = collect_dicts(
        remove_duplicate_spans(edge_case_documents(spark).selectExpr("*", "1 AS spans"))
    )
    texts = [text for _, text in edge_case_rows()]
    assert sorted(map(outcome, rows)) == sorted(brute_force_substring_dedup(texts, 400))
    assert_extra_columns_preserved(rows)
    assert collect_dicts(remove_duplicate_spans(documents(spark, []))) == []


def test_deduplication_keeps_valid_utf8_and_drops_fully_duplicated_documents(spark):
    texts = ["1 shared passage é", "2 shared passage è!", " shared passage ", "", None]
    deduplicated_df = deduplicate_passages(documents(spark, texts), 10)
    assert deduplicated_df.columns == documents(spark, []).columns
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == [
        (0, "1"),
        (1, "2!"),
        (3, ""),
        (4, None),
    ]
