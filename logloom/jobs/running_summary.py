"""Incrementally maintain an all-time summary, merging each new log file exactly once.

The summary and the list of merged files are committed atomically. A failed run therefore leaves the previous
summary intact, and resubmitting a file is idempotent as long as the file is always submitted in full.
"""

from pyspark.sql import DataFrame

from logloom.functions.sql import named_columns
from logloom.operators.reports import build_report
from logloom.operators.summaries import (
    MEASURE_AGGREGATES,
    SUMMARY_SCHEMA,
    merge_stored_summaries,
    summarize_lines,
)
from logloom.operators.upserts import KeyedTable, upsert
from logloom.sources.table_store import TableStore

SUMMARY = KeyedTable(
    name="summary",
    schema=SUMMARY_SCHEMA,
    measures=MEASURE_AGGREGATES,
    sort_key="xxhash64(dimension, hit_key)",
)
MERGED_FILES = KeyedTable(
    name="folded_files",
    schema="file_id BIGINT, line_count BIGINT",
    measures={"line_count": "sum"},
)


def initialize_summary(
    summary_totals: DataFrame, summary_hits: DataFrame, store: TableStore
) -> None:
    """Seed the summary by merging historical log summaries. Does nothing if the summary already exists."""
    with store.transaction() as txn:
        if not txn.has(SUMMARY):
            txn.replace(SUMMARY, merge_stored_summaries(summary_totals, summary_hits))


def merge_new_files(lines: DataFrame, store: TableStore) -> None:
    """Merge the lines of each new ``file_id`` into the summary. Already merged files are skipped without parsing."""
    incoming_files = lines.groupBy("file_id").agg(*named_columns(line_count="count(*)"))
    with store.transaction() as txn:
        unmerged_files = incoming_files.join(
            txn.read_layers(MERGED_FILES), "file_id", "left_anti"
        )
        new_files = txn.append(MERGED_FILES, unmerged_files).rows
        upsert(
            txn, SUMMARY, summarize_lines(lines.join(new_files, "file_id", "left_semi"))
        )


def build_current_report(
    store: TableStore, top: int = 10, descending: bool = True
) -> DataFrame:
    """Build the all-time report using only the stored summary."""
    return build_report(store.read(SUMMARY), top, descending)
