"""Tests for the prefix-tree Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm import shingles
from logloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_pairs,
)
from logloom.llm.prefix_tree import find_similar_sets
from logloom.llm.shingles import exact_shingle_sets, hashed_shingle_sets
from tests.builders import collect_sorted
from tests.comparison import count_rows_shuffled
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

TEXTS = st.none() | st.text("aAbÉé \n\x0b\x1c\xa0\0", max_size=30)


def reference_shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + bool(words))
    )


def brute_force_jaccard_join(
    sets: list[frozenset], threshold: float
) -> list[tuple[int, int, int]]:
    return [
        (left_id, right_id, len(left_set & right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(sets), 2
        )
        if left_set
        and len(left_set & right_set)
        >= Fraction(str(threshold)) * len(left_set | right_set)
    ]


def reference_connected_components(
    num_nodes: int, edges: list[tuple[int, int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for left, right, _ in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate near-duplicates by lightly editing earlier texts, deriving a third of them from the first text."""
    rng = Random(seed)
    texts = [
        generate_prose(rng, num_words).split()
        for num_words in (90, 1, 2, 6, 14, 40, 200)
    ]
    for i in range(220):
        words = list(rng.choice(texts) if i % 3 else texts[0])
        for _ in range(rng.randint(0, 2)):
            position = rng.randint(0, len(words))
            words[position : position + rng.randint(0, 1)] = generate_prose(
                rng, rng.randint(0, 1)
            ).split()
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=2, max_size=4), st.integers(1, 3))
def test_hashed_shingle_sets_match_reference_sizes_and_overlaps(texts, size):
    hashed_sets = hashed_shingle_sets(pa.array(texts, pa.string()), size)
    expected_sets = [reference_shingles(text, size) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, expected_sets))
    assert len(np.intersect1d(*hashed_sets[:2])) == len(
        expected_sets[0] & expected_sets[1]
    )


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=2, max_size=4), st.integers(1, 3))
def test_exact_shingle_sets_match_reference_when_all_hashes_collide(texts, size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shingles, "_mixed", np.zeros_like)
        exact_sets = exact_shingle_sets([(text or "").encode() for text in texts], size)
    expected_sets = [reference_shingles(text, size) for text in texts]
    assert list(map(len, exact_sets)) == list(map(len, expected_sets))
    assert len(np.intersect1d(*exact_sets[:2])) == len(
        expected_sets[0] & expected_sets[1]
    )


@settings(deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([0.3, 0.8, 1]),
)
def test_prefix_tree_finds_all_similar_pairs_and_overlaps(sets, threshold):
    all_ids = np.arange(len(sets))
    arrays = [np.array(sorted(elements)) for elements in sets]
    actual = [
        (set_id, match_id, overlap)
        for set_id, match_ids, overlaps in find_similar_sets(
            arrays, all_ids, all_ids, Fraction(str(threshold))
        )
        for match_id, overlap in zip(match_ids, overlaps, strict=True)
    ]
    expected = brute_force_jaccard_join(sets, threshold)
    assert sorted(actual) == sorted(
        [*expected, *((right, left, n) for left, right, n in expected)]
    )


@pytest.mark.parametrize(
    ("words", "threshold", "cell"), [(3, 0.9, 200_000), (5, 0.8, 500)]
)
def test_components_match_brute_force_with_and_without_cell_splitting(
    spark, words, threshold, cell
):
    texts = generate_near_duplicates(words)
    sets = [reference_shingles(text, words) for text in texts]
    component_ids = reference_connected_components(
        len(sets), brute_force_jaccard_join(sets, threshold)
    )
    components_df = find_jaccard_components(
        documents(spark, texts), words, threshold, cell
    ).drop("text_hash")
    assert collect_sorted(components_df) == list(
        zip(range(len(sets)), map(len, sets), component_ids, strict=True)
    )


def test_pairs_include_all_matches_between_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(0)
    sets = [reference_shingles(text, 2) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else None for shingle_set in sets
    ]
    pairs_df, members_df = find_jaccard_pairs(
        documents(spark, texts), 2, 0.6, cell_shingles=2_000
    )
    assert collect_sorted(members_df) == list(enumerate(canonical_ids))
    expected = [
        pair
        for pair in brute_force_jaccard_join(sets, 0.6)
        if pair[0] in canonical_ids and pair[1] in canonical_ids
    ]
    assert collect_sorted(pairs_df.drop("similarity")) == expected


@pytest.mark.parametrize("own_words", [[20], range(4, 31)])
def test_shuffle_size_scales_linearly_for_templated_documents(spark, own_words):
    template = " ".join(f"t{n}" for n in range(104))
    shuffle_counts = []
    for num_docs in (1_000, 4_000):
        suffix_lengths = [
            own_words[doc_id % len(own_words)] for doc_id in range(num_docs)
        ]
        docs_df = documents(
            spark,
            [
                " ".join([template, *(f"{n}-{i}" for i in range(suffix_lengths[n]))])
                for n in range(num_docs)
            ],
        )
        results = []
        shuffle_counts.append(
            count_rows_shuffled(
                spark,
                lambda: results.append(
                    find_jaccard_components(docs_df, cell_shingles=5_000)
                ),
            )
        )
        # The template has 100 shingles, so two texts match if their suffixes add at most 25 unique shingles in total.
        expected = [
            (doc_id, 0 if suffix_lengths[doc_id] + suffix_lengths[0] <= 25 else doc_id)
            for doc_id in range(num_docs)
        ]
        assert collect_sorted(results[0].select("doc_id", "component_id")) == expected
    assert shuffle_counts[1] < 4.5 * shuffle_counts[0]


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in zip("aAbb", (10, 9, 9, 8))
    ]
    components_df = find_jaccard_components(
        documents(spark, texts), words=1, threshold=0.9
    )
    assert collect_sorted(components_df.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_drops_only_the_duplicate_row_from_edge_cases(spark):
    deduplicated_rows = collect_dicts(drop_near_duplicates(edge_case_documents(spark)))
    assert Counter(
        (row["doc_id"], row["text"]) for row in deduplicated_rows
    ) == Counter(set(edge_case_rows()))
    assert_extra_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_components(spark):
    assert collect_dicts(find_jaccard_components(documents(spark, []))) == []


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError):
        find_jaccard_components(documents(spark, []), threshold=80)
