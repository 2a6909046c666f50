"""Tests for chunked token counting against the tokenizer libraries' full-text counts."""

from collections import Counter
from random import Random

import pytest

from logloom.llm.token_counts import count_tokens
from logloom.llm.vocabulary import get_tokenizer_path
from tests.builders import collect_sorted
from tests.llm.brute_force import make_token_counter
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    edge_case_rows,
    generate_prose,
    collect_dicts,
)

SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_TOKENIZER, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_counts_are_exact_regardless_of_chunk_boundaries(spark, name):
    random = Random(0)
    fragments = [
        "a",
        "the",
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "é",
        "e\u0301",
        "漢",
        "\U0001d518",
        "▁",
    ]
    fragments += ["12", "=", "<|endoftext|>"]
    texts = [
        "".join(random.choices(fragments, k=random.randint(1, 400))) for _ in range(150)
    ]
    texts += [
        generate_prose(random, 500),
        "a" * 1001,
        "x" + " " * 700 + "y",
        "ab" * 333,
        "\U0001d518" * 200,
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        get_tokenizer_path(name),
        chunk_chars=101,
        overlap_chars=50,
    )
    expected = map(make_token_counter(name), texts)
    assert collect_sorted(counts_df.select("doc_id", "n_tokens")) == list(
        enumerate(expected)
    )


def test_overlap_widens_only_for_misaligned_chunks(spark):
    random = Random(1)
    texts = [
        generate_prose(random, 900),
        generate_prose(random, 400) + "=" * 301 + generate_prose(random, 400),
    ]
    counts_df = count_tokens(
        documents(spark, texts),
        get_tokenizer_path(SENTENCEPIECE_TOKENIZER),
        chunk_chars=101,
        overlap_chars=40,
    )
    prose_row, separator_row = collect_dicts(counts_df.orderBy("doc_id"))
    assert (prose_row["overlap"], separator_row["overlap"]) == (
        40,
        320,
    ) and separator_row["n_chunks"] > 10
    assert separator_row["n_tokens"] == make_token_counter(SENTENCEPIECE_TOKENIZER)(
        texts[1]
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    token_counter = make_token_counter(SENTENCEPIECE_TOKENIZER)
    tokenizer_path = get_tokenizer_path(SENTENCEPIECE_TOKENIZER)
    counts_df = count_tokens(
        edge_case_documents(spark), tokenizer_path, chunk_chars=300
    ).select("doc_id", "n_bytes", "n_tokens")
    expected = [
        (doc_id, len((text or "").encode()), token_counter(text or ""))
        for doc_id, text in edge_case_rows()
    ]
    assert Counter(collect_sorted(counts_df)) == Counter(expected)
    assert collect_dicts(count_tokens(documents(spark, []), tokenizer_path)) == []


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken"))
