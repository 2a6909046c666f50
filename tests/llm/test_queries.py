"""Tests for the predefined queries on the sample tables, against SQL, pure Python or held-out labels."""

import re
import zlib
from collections import Counter
from hashlib import sha256
from itertools import batched, compress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logloom.llm import queries
from tests.builders import collect_sorted
from tests.comparison import assert_matches_sql
from tests.llm.brute_force import (
    reference_quality_metrics,
    brute_force_substring_dedup,
    brute_force_top_k,
    recall,
    encode_text,
    make_token_counter,
)
from tests.llm.corpora import collect_dicts


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").sort_by("doc_id")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column_by_id(sample_dir, "documents", "text")


def test_toxicity_recall_and_precision_on_held_out_documents(spark, large_dir):
    labels = column_by_id(large_dir, "labels", "toxic")
    rows = collect_dicts(queries.toxicity_scores(spark, large_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_toxicity_model_is_robust_to_inserted_letters_doubled_letters_and_spaces(
    spark, large_dir
):
    model = queries.toxicity_model(spark, large_dir)
    labels = column_by_id(large_dir, "labels", "toxic")
    texts = column_by_id(large_dir, "documents", "text")
    word_scores = Counter()
    for doc_id, is_toxic in labels.items():
        word_scores.update(
            dict.fromkeys(
                re.findall(r"\w+", texts[doc_id].lower()), 1 if is_toxic else -2
            )
        )
    top_toxic_words = [word for word, _ in word_scores.most_common(40)]
    detected_words = list(
        compress(top_toxic_words, model.scores(pa.array(top_toxic_words)) >= 0.5)
    )
    assert len(detected_words) >= 26
    for insertion in ("x", "{}", " "):
        perturbed_words = [
            word[:pos] + insertion.format(word[pos]) + word[pos:]
            for word in detected_words
            for pos in range(1, len(word))
        ]
        assert np.mean(model.scores(pa.array(perturbed_words)) >= 0.5) >= 0.9


def test_near_copy_classes_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copy_classes(spark, sample_dir),
        queries.NEAR_COPY_CLASSES_SQL,
        sample_dir,
    )


def test_nearest_embeddings_match_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_dir),
        queries.NEAREST_EMBEDDINGS_SQL,
        sample_dir,
    )


def test_detects_all_licenses_without_false_positives(spark, sample_dir, texts):
    license_markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0-only": "General Public License",
        "MIT": "MIT License",
        "all-rights-reserved": "All rights reserved",
    }
    expected = [
        (doc_id, [name for name in license_markers if license_markers[name] in text])
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted(
            queries.document_licenses(spark, sample_dir).select("doc_id", "licenses")
        )
        == expected
    )


def test_shard_metadata_matches_documents_and_rows_move_only_to_new_shard(
    spark, sample_dir, texts
):
    rows = collect_dicts(queries.document_shards(spark, sample_dir))
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows} == expected
    assert {row["shard"] for row in rows} == set(range(16))
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {16}


def test_token_counts_match_tokenizer_library(spark, sample_dir, texts):
    counts = map(make_token_counter(queries.COUNTING_TOKENIZER), texts.values())
    expected = [
        (doc_id, count, count > 4096)
        for doc_id, count in zip(texts, counts, strict=True)
    ]
    assert (
        collect_sorted(
            queries.document_tokens(spark, sample_dir).select(
                "doc_id", "n_tokens", "over_limit"
            )
        )
        == expected
    )


def test_quality_verdicts_match_labels(spark, sample_dir, texts):
    labels = column_by_id(sample_dir, "labels", "quality")
    rows = collect_sorted(queries.quality_verdicts(spark, sample_dir))
    assert [row[:7] for row in rows] == [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts.items()
    ]
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in rows
                if row[0] in labels and not row[6]
            ]
        )
        > 0.99
    )


def test_repeated_passages_match_brute_force(spark, small_dir):
    texts = column_by_id(small_dir, "documents", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            texts.items(), brute_force_substring_dedup(list(texts.values()), 400)
        )
    ]
    rows = collect_sorted(queries.repeated_passages(spark, small_dir))
    assert [row[:5] for row in rows] == expected
    expected_strict = brute_force_substring_dedup(
        list(texts.values()), queries.PASSAGE_BYTES
    )
    for row, text, (spans, kept_bytes) in zip(
        rows, texts.values(), expected_strict, strict=True
    ):
        boundaries = [0, *(offset for span in spans for offset in span), None]
        parts = (
            text.encode()[start:stop].decode(errors="ignore")
            for start, stop in batched(boundaries, 2)
        )
        assert row[5:] == (len(text.encode()) - len(kept_bytes), "".join(parts))


def test_source_mixture_samples_about_one_epoch_and_preserves_text(
    spark, sample_dir, texts
):
    rows = collect_dicts(queries.source_mixture(spark, sample_dir))
    assert all(row["text"] == texts[row["doc_id"]] for row in rows)
    assert (
        len({(row["doc_id"], row["copy"]) for row in rows})
        == len(rows)
        == pytest.approx(len(texts), rel=0.1)
    )


def test_packed_pieces_contain_every_token_once_with_minimal_padding(
    spark, sample_dir, texts
):
    expected = []
    for doc_id, text in texts.items():
        token_ids = np.array([*encode_text(text), 1], "<u4")
        for start in range(0, len(token_ids), 2048):
            chunk = token_ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    rows = collect_sorted(queries.packed_pieces(spark, sample_dir))
    assert [row[:5] for row in rows] == expected
    assert sum(row[2] for row in rows) > 0.995 * 2048 * len({row[5] for row in rows})


@pytest.mark.parametrize("tables", ["sample_dir", "large_dir"])
def test_similar_embeddings_reach_90_percent_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    columns = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"], strict=True))
    expected = brute_force_top_k(
        vectors, sorted(vec_id for vec_id in vectors if vec_id % 20 == 0), 20
    )
    actual = collect_sorted(queries.similar_embeddings(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
