"""Toxicity scoring with a string-kernel support vector machine (SVM).

The SVM is trained on labelled sentences (see ``toxicity_model``). It compares texts by their subsequences,
including spaces (see ``string_kernel``), so it detects toxic words that are split or have inserted or doubled
characters. The score sums toxic matches over all sentences, so clean text cannot dilute them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.llm.batches import slice_bounds, spread
from logloom.llm.columns import restored, with_working_columns
from logloom.llm.toxicity_model import ToxicityModel, fit_model
from logloom.tasks import ship_package

# A sentence ends at a newline or at . ! ? followed by whitespace. Overlong sentences are split across rows.
_SENTENCE_PATTERN = (
    r"\S(?:[^\n]{0,400}?(?:[.!?](?=\s)|(?=\n)|\z)|[^\n]{0,400}(?=\s)|\S{0,400})"
)


def sample_training_sentences(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int = 2500
) -> DataFrame:
    """Return ``(doc_id, toxic, sentence)`` for up to ``max_documents`` documents per label, sampled by ID hash.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either column are skipped, and
    a document with both labels is treated as toxic.
    """
    doc_labels = labels_df.filter(
        "doc_id IS NOT NULL AND int(toxic) IN (0, 1)"
    ).groupBy("doc_id")
    doc_labels = doc_labels.agg(*named_columns(toxic="max(int(toxic))"))
    clean_df, toxic_df = (
        doc_labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for label in (0, 1)
    )
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    sentence_col = F.explode(F.regexp_extract_all("text", F.lit(_SENTENCE_PATTERN), 0))
    return sample_df.select("doc_id", "toxic", sentence_col.alias("sentence"))


def train_toxicity_model(
    sentences_df: DataFrame, landmarks: int = 800, max_sentences: int = 250_000
) -> ToxicityModel:
    """Train a model on at most ``max_sentences`` distinct ``(doc_id, toxic, sentence)`` rows.

    A label can apply to a whole document or to a single sentence with its own ID. All sentences in a
    clean document are clean. The toxic sentences in a toxic document are inferred and re-estimated as the
    model improves. Unless both classes have text containing letters, the model predicts everything as clean.
    """
    sample = (
        sentences_df.select("doc_id", "toxic", "sentence")
        .dropna()
        .distinct()
        .orderBy(F.hash("doc_id"), "doc_id", "toxic", "sentence")
        .limit(max_sentences)
        .toArrow()
    )
    doc_ids, labels, texts = (column.combine_chunks() for column in sample.columns)
    del sample
    pa.default_memory_pool().release_unused()
    return fit_model(
        texts, doc_ids.to_numpy(), labels.to_numpy(zero_copy_only=False) == 1, landmarks
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) without a shuffle.

    Only ``text`` is scored, and it is not truncated. Null or empty text gets the model's lowest score.
    """
    ship_package(docs_df.sparkSession)
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batch_scores = [
            broadcast_model.value.scores(texts[row_slice])
            for row_slice in slice_bounds(texts)
        ]
        return pa.array(np.concatenate([np.empty(0), *batch_scores]))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    scored_df = spread(docs_df).withColumn("score", score.asNondeterministic()("text"))
    return extend(scored_df, predicted="int(score >= 0.5)")


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that :func:`score_toxicity` predicts to be clean, with their columns unchanged."""
    return restored(
        score_toxicity(
            with_working_columns(docs_df, doc_id="doc_id", text="text"), model
        ).filter("predicted = 0")
    )
