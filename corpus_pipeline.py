"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, deduplicate near-duplicates, remove repeated passages, resample sources
to their target weights, and pack the result. Each stage is written as Parquet to the shared checkpoint
directory before the next reads it, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns no rows for empty input. All but
the last pass extra columns through unchanged, regardless of their names, and accept nulls in every column.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import queries
from logloom.llm.columns import restored, with_working_columns
from logloom.llm.jaccard_join import drop_near_duplicates
from logloom.llm.mixing import mix_sources
from logloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from logloom.llm.suffix_dedup import deduplicate_passages
from logloom.llm.toxicity import drop_toxic
from logloom.llm.vocabulary import get_tokenizer_path
from logloom.sources.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Classification uses only the text, so duplicate rows get the same result.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group (Jaccard similarity 0.8 on five-word shingles).

    Null, empty and blank texts never match and are kept, but rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage, drop documents left empty and recompute ``n_chars``.

    Null, empty and short texts are unchanged; a null text gets a null count. Duplicate rows that are long
    enough match each other, so all of them are dropped.
    """
    deduplicated_df = deduplicate_passages(docs, queries.PASSAGE_BYTES)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents to give small sources more weight; copies keep their ``doc_id``.

    A null source is treated like any other source. Null and empty texts have zero weight but are upsampled
    with their source, and duplicate rows get the same number of copies.
    """
    return restored(
        mix_sources(
            with_working_columns(docs, doc_id="doc_id", source="source", text="text")
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row of token ids per sequence.

    A null or empty text yields only the end-of-document id. Duplicate rows are each packed, long texts are
    split across sequences, and other columns are dropped.
    """
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, queries.END_OF_DOCUMENT_ID, queries.SEQUENCE_TOKENS
    )
    return assemble_sequences(pack_chunks(chunks, queries.SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        docs = queries.read_table(spark, sf_dir)
        for _, stage in upstream_stages:
            docs = workspace.table(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
