"""Store one summary per log file, so that reports stay exact after the raw lines are deleted."""

from pyspark.sql import DataFrame

from logloom.functions import times
from logloom.functions.sql import named_columns
from logloom.operators.joins import union_all
from logloom.operators.summaries import IS_TOTALS, summarize_lines, to_totals_rows
from logloom.sources.table_store import Table, TableStore, staged
from logloom.sources.tables import SCHEMAS

# Partition by id range, so that a run over new files does not rewrite older partitions.
_ID_RANGE_PARTITION = "shiftright(summary_id, 8)"
TOTALS = Table(
    name="summary_totals",
    schema=SCHEMAS["summary_totals"],
    partition=_ID_RANGE_PARTITION,
)
HITS = Table(
    name="summary_hits", schema=SCHEMAS["summary_hits"], partition=_ID_RANGE_PARTITION
)


def summarize_files(lines: DataFrame, log_files: DataFrame, store: TableStore) -> None:
    """Upsert a summary, keyed by file id, for every file in ``lines`` or in the ``log_files`` catalog.

    A file in ``lines`` has its existing summary replaced. A file that is only in the catalog keeps its
    summary, since its lines may have been deleted, or gets an empty one if it has none. Both tables are
    committed atomically, so a summary is never partially written.
    """
    lines, log_files = (
        df.withColumnRenamed("file_id", "summary_id") for df in (lines, log_files)
    )
    group_cols = ["summary_id", "host_id"]
    with store.transaction() as txn:
        unsummarized_files = log_files.join(txn.read(TOTALS), "summary_id", "left_anti")
        new_summaries = union_all(
            [
                summarize_lines(lines, "hour", group_cols),
                to_totals_rows(unsummarized_files, group_cols),
            ]
        )
        with staged(new_summaries, _ID_RANGE_PARTITION) as (summaries, [partitions]):
            updated_ids = summaries.filter(IS_TOTALS).select("summary_id")
            for table, updates_df in (
                (TOTALS, _totals(summaries)),
                (HITS, _hits(summaries)),
            ):
                unchanged_df = txn.read(table, partitions).join(
                    updated_ids, "summary_id", "left_anti"
                )
                txn.replace(table, unchanged_df.unionByName(updates_df), partitions)


def list_summaries(store: TableStore) -> DataFrame:
    """Return the stored summaries in long format: ``(file_id, dimension, hit_key, hits)``.

    Besides its hit counts, each file has three ``totals`` rows, plus ``start`` and ``end`` rows if it has requests.
    """
    unpivoted_totals = store.read(TOTALS).selectExpr(
        "summary_id",
        f"""stack(5, 'totals', 'total_requests', total_requests,
                     'totals', 'parse_errors', parse_errors,
                     'totals', 'file_size', file_size,
                     'start', {times.rfc3339_time("first_ts", "first_offset_min")}, NULL,
                     'end', {times.rfc3339_time("last_ts", "last_offset_min")}, NULL)
            AS (dimension, hit_key, hits)""",
    )
    summaries = store.read(HITS).unionByName(
        unpivoted_totals.filter("hit_key IS NOT NULL")
    )
    return summaries.withColumnRenamed("summary_id", "file_id")


def _totals(summaries: DataFrame) -> DataFrame:
    """Aggregate summaries into :data:`TOTALS` rows. A file with several hosts is assigned the lowest ``host_id``."""
    first_ts, first_offset = times.unpack_time("min(first_time)")
    last_ts, last_offset = times.unpack_time("max(last_time)")
    aggregates = named_columns(
        host_id="min(host_id)",
        total_requests="sum(hits)",
        parse_errors="sum(parse_errors)",
        first_ts=first_ts,
        first_offset_min=first_offset,
        last_ts=last_ts,
        last_offset_min=last_offset,
        file_size="sum(file_size)",
    )
    return summaries.filter(IS_TOTALS).groupBy("summary_id").agg(*aggregates)


def _hits(summaries: DataFrame) -> DataFrame:
    counts = summaries.filter(f"NOT {IS_TOTALS}")
    return counts.groupBy("summary_id", "dimension", "hit_key").agg(
        *named_columns(hits="sum(hits)")
    )
