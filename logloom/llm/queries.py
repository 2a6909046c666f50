"""Queries that run each operator with its production settings on a directory of Parquet tables.

The directory contains ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, toxic)`` and
``embeddings (vec_id, embedding)``. Queries that can be expressed in plain SQL are followed by reference SQL.
"""

from os import fspath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.llm.hamming_search import find_nearest_codes, binarize_vectors
from logloom.llm.jaccard_join import find_jaccard_components
from logloom.llm.licenses import scan_licenses
from logloom.llm.mixing import mix_sources
from logloom.llm.packing import tokenize_and_chunk, pack_chunks
from logloom.llm.permutation_index import build_index, search
from logloom.llm.quality import (
    METRIC_COLUMNS,
    apply_quality_rules,
    build_language_profiles,
    compute_text_metrics,
)
from logloom.llm.sharding import with_shard, with_slots
from logloom.llm.suffix_dedup import with_duplicate_spans, strip_spans
from logloom.llm.token_counts import count_tokens
from logloom.llm.toxicity import (
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
    sample_training_sentences,
)
from logloom.llm.vocabulary import get_tokenizer_path
from logloom.sources.filesystem import Location
from logloom.sources.scratch import materialize

# Hold out 20% of the documents from training for model evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
NUM_SHARDS = 16
# A 50-word passage exceeds this many bytes, even with short words.
PASSAGE_BYTES = 200
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1


def read_table(
    spark: SparkSession, data_dir: Location, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{fspath(data_dir)}/{name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: Location) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}")
    return train_toxicity_model(
        sample_training_sentences(read_table(spark, data_dir), labels)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_table(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", *named_columns(held_out=HOLDOUT_CONDITION), "score", "predicted"
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    components = find_jaccard_components(
        read_table(spark, data_dir), words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id")


NEAR_COPY_CLASSES_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 2) OVER text IS NOT NULL),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS one
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS other USING (shingle)
    GROUP BY src, dst, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON reached = src)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive license family and matching sentence ids."""
    return scan_licenses(read_table(spark, data_dir)).select(
        "doc_id", "licenses", "license_family", "sentence_ids"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard assignment if one more shard were added."""
    digests = read_table(spark, data_dir).select(
        "doc_id",
        *named_columns(
            size="bigint(coalesce(octet_length(text), 0)) + 1",
            text_crc32="crc32(coalesce(text, ''))",
            law="'key'",
        ),
    )
    sharded = materialize(
        with_shard(with_shard(digests, NUM_SHARDS), NUM_SHARDS + 1, name="grown_shard")
    )
    return with_slots(sharded).select(*digests.columns, "shard", "slot", "grown_shard")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by sign-bit Hamming distance for each vector whose id is divisible by 20."""
    codes = binarize_vectors(read_table(spark, data_dir, "embeddings"))
    nearest = find_nearest_codes(
        codes, codes.filter("id % 20 = 0"), k=10, exclude_self=True
    )
    return nearest.withColumnRenamed("id", "vec_id")


NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([IF(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE len(embedding) > 0),
distances AS (
    SELECT query.vec_id AS query_id, other.vec_id, bit_count(xor(query.code, other.code))::INT AS distance
    FROM codes AS query JOIN codes AS other ON query.vec_id != other.vec_id
    WHERE query.vec_id % 20 = 0)
SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank
FROM distances QUALIFY rank <= 10
"""


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        *named_columns(over_limit=f"n_tokens > {CONTEXT_TOKENS}"),
        "n_chunks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using language profiles built from the corpus."""
    metrics_df = materialize(
        compute_text_metrics(read_table(spark, data_dir)).drop("text")
    )
    evaluated_df = apply_quality_rules(metrics_df, build_language_profiles(metrics_df))
    return evaluated_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes and summarize the removed and retained text per document.

    That threshold misses many passages of 50 to 70 words, so ``n_removed_strict`` and ``text`` report the
    bytes removed and the remaining text at the stricter :data:`PASSAGE_BYTES` threshold.
    """

    def span_bytes_expr(spans_col: str) -> str:
        return (
            f"aggregate({spans_col}, 0L, (sum, span) -> sum + span.stop - span.start)"
        )

    spans_df = with_duplicate_spans(
        read_table(spark, data_dir), {"spans": 400, "strict_spans": PASSAGE_BYTES}
    )
    return spans_df.select(
        "doc_id",
        *named_columns(
            n_bytes="bigint(coalesce(octet_length(text), 0))",
            n_removed=span_bytes_expr("spans"),
        ),
        *named_columns(n_spans="bigint(size(spans))"),
        F.sha2(strip_spans("spans", whole_characters=False), 256).alias("kept_sha256"),
        *named_columns(n_removed_strict=span_bytes_expr("strict_spans")),
        strip_spans("strict_spans", whole_characters=True).cast("string").alias("text"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch in which each source's byte share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir), tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    digests = extend(chunks, ids_crc32="crc32(ids)").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    )
    return pack_chunks(digests, SEQUENCE_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        *named_columns(id="vec_id", vector="embedding")
    )
    nearest = search(
        build_index(vectors), vectors.filter("id % 20 = 0"), k=20, exclude_self=True
    )
    return nearest.withColumnRenamed("id", "vec_id")
