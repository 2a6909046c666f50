"""Streaming queries over ``access_lines``: request ingestion, the report and hourly traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions import times
from logloom.functions.numbers import SERVER_ERROR
from logloom.functions.sql import named_columns
from logloom.jobs.ingest import ingest_lines
from logloom.jobs.running_summary import SUMMARY
from logloom.operators.parsing import valid_requests
from logloom.operators.ranking import validate_limit
from logloom.operators.reports import REPORT_SCHEMA, build_report
from logloom.operators.summaries import summarize_lines
from logloom.operators.upserts import KeyedTable, lookup_by_keys, upsert_idempotent
from logloom.sources.filesystem import Location
from logloom.sources.scratch import temporary_table
from logloom.sources.table_store import Snapshot, Table, TableStore
from logloom.streaming.deliveries import (
    BatchUpdater,
    start_foreach_batch,
    start_transactional_sink,
)

REPORT = Table(name="report", schema=REPORT_SCHEMA)
HOURLY_TRAFFIC = KeyedTable(
    name="hourly_traffic",
    schema="""host_id BIGINT, bucket TIMESTAMP_NTZ, utc_offset_min INT, hits BIGINT,
        total_bytes BIGINT, server_errors BIGINT""",
    partition="unix_date(date(bucket)) div 8",
    measures={"hits": "sum", "total_bytes": "sum", "server_errors": "sum"},
)


def stream_ingest(
    lines_df: DataFrame, warehouse: Location, interval: str | None = None
) -> StreamingQuery:
    """Append each line exactly once to the request table or the quarantine table of ``jobs.ingest``."""
    return start_foreach_batch(
        lines_df,
        warehouse,
        lambda batch_df, _: ingest_lines(batch_df, warehouse),
        interval,
    )


def stream_report(
    lines_df: DataFrame,
    store: TableStore,
    top: int = 10,
    descending: bool = True,
    dates_by: str = "hour",
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite :data:`REPORT` after each micro-batch. Duplicate lines are counted, as they are in a log file."""
    return start_transactional_sink(
        lines_df.select("raw_line"),
        store,
        make_report_updater(top, descending, dates_by),
        interval,
    )


def make_report_updater(
    top: int = 10, descending: bool = True, dates_by: str = "hour"
) -> BatchUpdater:
    """Return an updater that aggregates a batch of ``raw_line`` rows from any source into :data:`REPORT`.

    The report is built from a running summary of untruncated counts, so it is exact even for a key that
    is never in the top N of a single batch. Only ascending reports re-rank the full summary on every batch.
    """
    validate_limit(top)
    times.bucket_width(dates_by)

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        delta_df = snapshot.append(SUMMARY, summarize_lines(batch_df, dates_by)).rows
        if descending and snapshot.notes.get("leaders", 0) >= top:
            _update_report(snapshot, delta_df, top)
        else:
            snapshot.replace(
                REPORT, build_report(snapshot.read(SUMMARY), top, descending)
            )
        snapshot.notes["leaders"] = top if descending else 0

    return process_batch


def stream_hourly_traffic(
    lines_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain :data:`HOURLY_TRAFFIC` for dashboards. Late-arriving lines update their event-time buckets."""
    events_df = valid_requests(lines_df).select(
        "host_id",
        "utc_offset_min",
        *named_columns(
            event_id="line_id",
            sent_at="shipped_at",
            bucket=times.local_timestamp("ts", "utc_offset_min", times.HOUR),
            hits="1L",
            total_bytes="resp_bytes",
            server_errors=f"bigint({SERVER_ERROR})",
        ),
    )
    return start_transactional_sink(
        events_df,
        store,
        lambda snapshot, batch_df: upsert_idempotent(
            snapshot, HOURLY_TRAFFIC, batch_df
        ),
        interval,
    )


def _update_report(snapshot: Snapshot, delta_df: DataFrame, top: int) -> None:
    """Re-rank only the previous top N and the keys in ``delta_df``, which suffices because counts never decrease."""
    previous_report_df = snapshot.read(REPORT)
    key_cols = ["dimension", "hit_key"]
    keys_by_dimension = "map('ips', ips.key, 'dates', dates.key, 'codes', statusCodes.key::ARRAY<STRING>, 'totals', array(''))"
    previous_keys_df = previous_report_df.selectExpr(
        f"explode({keys_by_dimension})"
    ).selectExpr("key", "explode(value)")
    candidates_df = lookup_by_keys(
        snapshot, SUMMARY, delta_df.select(*key_cols).union(previous_keys_df)
    )
    joined_df = candidates_df.join(
        delta_df.selectExpr(*key_cols, "hits AS added_hits"), key_cols, "left"
    )
    new_key_aggs = {
        "uniqueIps": "count_if(dimension = 'ips' AND hits = added_hits)",
        "uniqueUserAgents": "count_if(dimension = 'agents' AND hits = added_hits)",
    }
    previous_counts = previous_report_df.select(*new_key_aggs).first()
    with temporary_table(joined_df, **new_key_aggs) as (summary_df, new_key_counts):
        distinct_counts = {
            name: F.lit(previous_counts[name] + new_key_counts[name]).cast("long")
            for name in new_key_aggs
        }
        snapshot.replace(
            REPORT, build_report(summary_df, top).withColumns(distinct_counts)
        )
