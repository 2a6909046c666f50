"""Tests for sequence packing: the subset-sum solver, the cached encoder and document round trips."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logloom.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_chunks,
    plan_packing_patterns,
)
from logloom.llm.vocabulary import get_tokenizer_path
from logloom.llm.word_encoder import encoder_for
from tests.builders import make_df, collect_sorted
from tests.llm.brute_force import BYTE_BPE_TOKENIZER, encode_text, tokenizer
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

CHUNKS_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT"
HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 5), max_size=4)
FRAGMENTS = [
    *"aZ9.,'\n\t é×\x1c\x85\xa0\u2003\u3000漢\U0001f600",
    "'s",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize("name", [BYTE_BPE_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoder_matches_tokenizers_library(name):
    rng = Random(0)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3_000)),
    ]
    encoded = encoder_for(tokenizer(name)).encode(pa.array(["skipped", *texts])[1:])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        encode_text(text, name) for text in texts
    ]


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 60))
def test_subset_sum_minimizes_unused_capacity(histogram, capacity):
    solution = solve_subset_sum(histogram, capacity)
    subset_sums = (
        np.dot(list(histogram), counts)
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert solution <= Counter(histogram)
    assert sum(solution.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None)
@given(HISTOGRAMS)
def test_packing_plan_uses_each_chunk_once_within_capacity(histogram):
    plan = list(plan_packing_patterns(histogram, 30))
    assert (
        sum(
            (pattern for pattern, num_sequences in plan for _ in range(num_sequences)),
            Counter(),
        )
        == histogram
    )
    assert all(sum(pattern.elements()) <= 30 for pattern, _ in plan)


def test_minimum_slack_packing_fills_sequences_that_first_fit_decreasing_cannot(spark):
    lengths = [5, 4, 3, 3, 3, 2] * 50
    packed_df = pack_chunks(
        make_df(
            spark, CHUNKS_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
        ),
        10,
    )
    assert collect_sorted(packed_df.groupBy("sequence_id").sum("length")) == [
        (sequence_id, 10) for sequence_id in range(100)
    ]


def test_documents_round_trip_through_densely_packed_sequences(spark):
    rng = Random(1)
    texts = [generate_prose(rng, int(rng.expovariate(1 / 30))) for _ in range(300)]
    packed_df = pack_chunks(
        tokenize_and_chunk(
            documents(spark, texts), get_tokenizer_path(BYTE_BPE_TOKENIZER), 1, 128
        ),
        128,
    )
    sequences = collect_dicts(assemble_sequences(packed_df).orderBy("sequence_id"))
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    token_counts = [row["n_tokens"] for row in sequences]
    assert max(token_counts) == 128 and np.mean(token_counts) > 127

    tokens_by_doc, offsets = defaultdict(dict), []
    for row in sequences:
        token_ids = np.frombuffer(row["ids"], "<u4").tolist()
        offset = 0
        for doc_id, start, length in zip(
            row["doc_ids"], row["starts"], row["lengths"], strict=True
        ):
            tokens_by_doc[doc_id].update(
                enumerate(token_ids[offset : offset + length], start)
            )
            offsets.append((doc_id, start, offset))
            offset += length
    assert tokens_by_doc == {
        doc_id: dict(enumerate([*encode_text(text), 1]))
        for doc_id, text in enumerate(texts)
    }
    assert collect_sorted(packed_df.select("doc_id", "start", "offset")) == sorted(
        offsets
    )


def test_packs_all_edge_case_rows_and_empty_input_returns_no_rows(spark):
    tokenizer_path = get_tokenizer_path(BYTE_BPE_TOKENIZER)
    expected = Counter()
    for doc_id, text in edge_case_rows():
        expected[doc_id] += len(encode_text(text)) + 1
    packed_df = pack_chunks(
        tokenize_and_chunk(edge_case_documents(spark), tokenizer_path, 1).selectExpr(
            "*", "'mine' AS rank"
        )
    )
    assert (
        dict(
            collect_sorted(
                packed_df.filter("rank = 'mine'").groupBy("doc_id").sum("length")
            )
        )
        == expected
    )
    assert (
        collect_dicts(
            assemble_sequences(
                pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_path, 1))
            )
        )
        == []
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_chunks(make_df(spark, CHUNKS_SCHEMA, [(1, 0, length)]), 10)
