"""An inverted index over raw log lines, so that a search reads a few pages instead of scanning every log.

A *word* is a maximal run of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
A *phrase* matches where its words appear consecutively, regardless of separators: ``10.1.2.3`` also matches
``10/1/2/3``. A *search* is a list of phrases that must all match the same line.

The store holds the lines sorted by id and, for each word, a bitmap of line ids and a line count. A search
intersects the bitmaps of its rarest words and verifies the phrases only on those candidate lines. Words are
keyed by hash; a collision can only add candidates to verify.

Logs compress so well that the size of a file split or shuffle partition is a poor estimate of the memory its
lines and words need. Their size is measured instead, so a larger load gets more tasks rather than larger ones.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from logloom.functions.sql import extend, literal, named_columns
from logloom.functions.text import ascii_lower
from logloom.operators.ranges import compute_sample_fraction, shuffle_position_expr
from logloom.operators.ranking import top_per_group
from logloom.operators.sizing import (
    ROW_BYTES,
    estimated_bytes_expr,
    compute_task_count,
    estimate_task_count,
)
from logloom.operators.upserts import KeyedTable, lookup_by_keys, upsert
from logloom.sources.key_ranges import (
    compute_hash_histogram,
    key_sample_expr,
    key_stats_expr,
)
from logloom.sources.scratch import Workspace, materialize, materialize_and_measure
from logloom.sources.table_store import Layer, Snapshot, Table, TableStore

INDEXED_LINES = Table(
    name="lines",
    schema="line_id BIGINT, host_id BIGINT, raw_line STRING",
    sort_key="line_id",
)

_POSTINGS = KeyedTable(
    name="postings",
    schema="word_hash BIGINT, id_block BIGINT, id_bits BIGINT",
    sort_key="word_hash",
    measures={"id_bits": "bit_or"},
)
_WORD_COUNTS = KeyedTable(
    name="word_counts",
    schema="word_hash BIGINT, lines BIGINT",
    sort_key="word_hash",
    measures={"lines": "sum"},
)
_SEPARATORS = r"[\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"
# Skip terms over this many times as frequent as a search's rarest term: their postings cost more to read than they save.
_MAX_TERM_FREQUENCY_RATIO = 100
_MAX_TERMS = 4
_MAX_BROADCAST_CANDIDATES = 1_000_000
# Approximate memory needed to build bitmaps, as a multiple of the size of the input lines.
_BITMAP_RATIO = 2
# Sample one in this many id blocks (at least one) to decide how to partition a load's bitmaps across files.
_SAMPLE_STRIDE = 64
_RANGES_PER_TASK = 32


def index_lines(lines: DataFrame, store: TableStore) -> int:
    """Index the ``(line_id, host_id, raw_line)`` rows whose id is new, and return the number added.

    Rows with the same id are assumed to be duplicates. Already indexed lines are not tokenized again, and
    each load is a single commit, so it is safe to rerun or restart.
    """
    incoming = lines.select("line_id", "host_id", "raw_line")
    with Workspace() as workspace, store.transaction() as txn:
        observation = Observation()
        num_tasks = estimate_task_count(
            incoming.observe(
                observation,
                *named_columns(lines="count(*)", span=key_stats_expr("line_id")),
            )
        )
        new_lines, stats = workspace.measured_table(
            _find_unindexed_lines(txn, incoming, num_tasks, observation.get["span"]),
            lines="count(*)",
            held=estimated_bytes_expr(incoming),
            previewed=f"count_if(block_place <= 1 / {_SAMPLE_STRIDE})",
            preview_end=f"greatest(min(block_place), 1 / {_SAMPLE_STRIDE})",
            ids=key_sample_expr(
                incoming,
                "line_id",
                compute_sample_fraction(observation.get["lines"], num_tasks),
            ),
        )
        if stats["lines"] or not txn.has(INDEXED_LINES):
            num_files = compute_task_count(store.spark, stats["held"])
            txn.append(
                INDEXED_LINES,
                new_lines.select(*incoming.columns),
                num_files,
                sample=stats["ids"],
            )
            postings = _append_postings(txn, new_lines, stats).rows
            upsert(
                txn, _WORD_COUNTS, extend(postings, lines="bigint(bit_count(id_bits))")
            )
    return stats["lines"]


def search_lines(store: TableStore, searches: Sequence[Sequence[str]]) -> DataFrame:
    """Return one ``(search_no, line_id, host_id, raw_line)`` row per search and matching line.

    ``search_no`` is 1-based. Raises ``ValueError`` for an empty search or a phrase with no words.
    """
    parsed_searches = [_parse_search_phrases(search) for search in searches]
    snapshot = store.latest()
    if not snapshot.has(INDEXED_LINES):
        raise FileNotFoundError(f"there is no index at {store.root}")
    search_numbers = pa.array(range(1, len(parsed_searches) + 1), pa.int32())
    phrases = pa.array(parsed_searches, pa.list_(pa.string()))
    searches_df = store.spark.createDataFrame(
        pa.table({"search_no": search_numbers, "phrases": phrases})
    )

    words = searches_df.selectExpr(
        "search_no",
        "explode(array_distinct(split(array_join(phrases, ' '), ' '))) AS word",
    )
    words = words.selectExpr("search_no", "xxhash64(word) AS word_hash")
    word_counts = words.join(
        lookup_by_keys(snapshot, _WORD_COUNTS, words.select("word_hash")),
        "word_hash",
        "left",
    ).fillna(0)
    rarest_words = top_per_group(word_counts, _MAX_TERMS, ["search_no"], ["lines"])
    selective_words = extend(
        rarest_words, least="min(lines) OVER (PARTITION BY search_no)"
    ).filter(f"lines <= {_MAX_TERM_FREQUENCY_RATIO} * least")
    terms = materialize(
        selective_words.selectExpr(
            "search_no", "word_hash", "count(*) OVER (PARTITION BY search_no) AS terms"
        )
    )

    intersection = (
        lookup_by_keys(snapshot, _POSTINGS, terms.select("word_hash"))
        .join(F.broadcast(terms), "word_hash")
        .groupBy("search_no", "id_block")
        .agg(*named_columns(id_bits="IF(count(*) = max(terms), bit_and(id_bits), 0)"))
        .filter("id_bits != 0")
    )
    set_bits = intersection.selectExpr("*", "explode(sequence(0, 63)) AS place").filter(
        "bit_get(id_bits, place) = 1"
    )
    candidate_lines = _join_indexed_lines(
        snapshot,
        set_bits.selectExpr("search_no", "shiftleft(id_block, 6) | place AS line_id"),
    )
    normalized_line_expr = f"regexp_replace(concat(' ', {ascii_lower('raw_line')}, ' '), {literal(_SEPARATORS)}, ' ')"
    matches = candidate_lines.join(F.broadcast(searches_df), "search_no").filter(
        f"forall(phrases, phrase -> contains({normalized_line_expr}, concat(' ', phrase, ' ')))"
    )
    return matches.select("search_no", "line_id", "host_id", "raw_line")


def _find_unindexed_lines(
    snapshot: Snapshot, incoming: DataFrame, num_tasks: int, key_stats: Sequence[int]
) -> DataFrame:
    """Return the distinct incoming rows whose id is not yet indexed, with ``block_place`` for sampling whole blocks."""
    indexed_ids = snapshot.read_near(INDEXED_LINES, incoming, span=key_stats).select(
        "line_id"
    )
    # Deduplicate within each input split first, so that a heavily duplicated line cannot skew one task.
    by_split = extend(incoming, split="spark_partition_id()").repartition(
        num_tasks, "line_id", "split"
    )
    unindexed = (
        by_split.distinct()
        .drop("split")
        .join(indexed_ids.repartition(num_tasks, "line_id"), "line_id", "left_anti")
    )
    # Partition blocks by last id here but by block number for the bitmaps, so one file's blocks are redistributed.
    by_block = (
        extend(unindexed, block_end="line_id | 63")
        .repartition(num_tasks, "block_end")
        .distinct()
    )
    return extend(
        by_block, block_place=shuffle_position_expr(num_tasks, "block_end")
    ).drop("block_end")


def _append_postings(txn: Snapshot, lines: DataFrame, stats: dict) -> Layer:
    """Append the bitmaps of all lines. Word hash ranges come from a sample, so rows go directly to their files."""
    spark = lines.sparkSession
    line_bytes = stats["held"]
    sampled_lines = lines.filter(F.col("block_place") <= stats["preview_end"])
    # If no block fell within the sampling fraction, the sample is a single block of up to 64 lines.
    scale_factor = stats["lines"] / (stats["previewed"] or 64)
    sample_bitmaps = _build_word_bitmaps(sampled_lines, line_bytes // _SAMPLE_STRIDE)
    histogram = compute_hash_histogram(
        sample_bitmaps,
        "word_hash",
        _RANGES_PER_TASK * compute_task_count(spark, line_bytes),
    )
    # The sample may miss a few very long lines, so use the total line size as a lower bound.
    num_tasks = compute_task_count(
        spark,
        max(
            ROW_BYTES * round(scale_factor * sum(histogram)), _BITMAP_RATIO * line_bytes
        ),
    )
    return txn.append(
        _POSTINGS, _build_word_bitmaps(lines, line_bytes), num_tasks, histogram
    )


def _build_word_bitmaps(lines: DataFrame, line_bytes: int) -> DataFrame:
    """Build one bitmap per word and block of 64 ids. Partitioning by block avoids shuffling the exploded words."""
    num_tasks = compute_task_count(lines.sparkSession, _BITMAP_RATIO * line_bytes)
    by_block = extend(lines, id_block="shiftright(line_id, 6)").repartition(
        num_tasks, "id_block"
    )
    words_expr = (
        f"array_remove(split({ascii_lower('raw_line')}, {literal(_SEPARATORS)}), '')"
    )
    occurrences = by_block.selectExpr(
        "id_block",
        "shiftleft(1L, int(line_id & 63)) AS id_bits",
        f"explode({words_expr}) AS word",
    )
    return _POSTINGS.merged(extend(occurrences, word_hash="xxhash64(word)"))


def _join_indexed_lines(snapshot: Snapshot, candidates: DataFrame) -> DataFrame:
    """Hash join candidates to stored lines on ``line_id``. Candidates are the build side; lines stream unsorted."""
    candidates, stats = materialize_and_measure(
        candidates, count="count(*)", span=key_stats_expr("line_id")
    )
    lines = snapshot.read_near(INDEXED_LINES, candidates, span=stats["span"])
    if stats["count"] <= _MAX_BROADCAST_CANDIDATES:
        return lines.join(F.broadcast(candidates), "line_id")
    num_tasks = compute_task_count(candidates.sparkSession, ROW_BYTES * stats["count"])
    return lines.join(
        candidates.repartition(num_tasks, "line_id").hint("shuffle_hash"), "line_id"
    )


def _parse_search_phrases(search: Sequence[str]) -> list[str]:
    """Validate a search and normalize each phrase to ASCII-lowercased words separated by single spaces."""
    if isinstance(search, str) or not search:
        raise ValueError(f"a search is a list of one or more phrases, not {search!r}")
    phrases = [
        re.sub(_SEPARATORS, " ", phrase).strip(" ").encode().lower().decode()
        for phrase in search
    ]
    if "" in phrases:
        raise ValueError(f"the phrase {search[phrases.index('')]!r} has no words")
    return phrases
