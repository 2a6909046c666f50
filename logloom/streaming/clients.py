"""Streaming client aggregations: exact daily counts and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import DAY, period, utc_date
from logloom.operators.parsing import valid_requests
from logloom.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_session_spans,
    build_session_spans,
)
from logloom.operators.upserts import KeyedTable, lookup_by_keys, upsert
from logloom.sources.table_store import Snapshot, TableStore, staged
from logloom.streaming.deliveries import start_transactional_sink

DAILY_CLIENTS = KeyedTable(
    name="daily_clients",
    schema="utc_day DATE, unique_ips BIGINT, new_ips BIGINT",
    measures={"unique_ips": "sum", "new_ips": "sum"},
)
_CLIENT_DAYS = KeyedTable(
    name="client_days",
    schema="utc_day DATE, ip STRING",
    partition="unix_date(utc_day)",
    sort_key="xxhash64(ip)",
    measures={},
)
_CLIENT_FIRST_SEEN = KeyedTable(
    name="first_days",
    schema="ip STRING, utc_day DATE",
    sort_key="xxhash64(ip)",
    measures={"utc_day": "min"},
)

# Sessions are partitioned by start day. The few that last a day or more share a dedicated partition,
# so a request can only affect that partition and those of its own and adjacent days.
_LONG_SESSION_PARTITION = "-1"
SESSIONS = KeyedTable(
    name="sessions",
    schema="ip STRING, start_ts TIMESTAMP, end_ts TIMESTAMP, hits BIGINT, total_bytes BIGINT",
    partition=f"""IF(unix_seconds(end_ts) - unix_seconds(start_ts) >= {DAY},
                     {_LONG_SESSION_PARTITION}, {period("start_ts", DAY)})""",
    measures={"hits": "sum", "total_bytes": "sum"},
    is_live="hits != 0",
)


def stream_daily_clients(
    lines_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact daily counts of distinct and first-time clients in :data:`DAILY_CLIENTS`.

    A late-arriving line can move a client's first-seen date earlier, which lowers a later day's ``new_ips``.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        with staged(batch_df.distinct(), _CLIENT_DAYS.partition) as (
            distinct_df,
            [days],
        ):
            unseen_df = distinct_df.join(
                snapshot.read_near(_CLIENT_DAYS, distinct_df, days),
                ["utc_day", "ip"],
                "left_anti",
            )
            inserted_df = snapshot.append(_CLIENT_DAYS, unseen_df).rows
        first_seen_df = lookup_by_keys(
            snapshot, _CLIENT_FIRST_SEEN, inserted_df.select("ip")
        ).toDF("ip", "known_day")
        updates_df = (
            _CLIENT_FIRST_SEEN.merged(inserted_df)
            .join(first_seen_df, "ip", "left")
            .filter("(known_day < utc_day) IS NOT TRUE")
        )
        snapshot.append(_CLIENT_FIRST_SEEN, updates_df.drop("known_day"))
        new_ip_deltas_df = updates_df.selectExpr(
            "stack(2, utc_day, 0L, 1L, known_day, 0L, -1L)"
        )
        deltas_df = inserted_df.selectExpr(
            "utc_day", "1L AS unique_ips", "0L AS new_ips"
        ).union(new_ip_deltas_df)
        upsert(snapshot, DAILY_CLIENTS, deltas_df.filter("utc_day IS NOT NULL"))

    client_days_df = extend(valid_requests(lines_df), utc_day=utc_date("ts")).select(
        "utc_day", "ip"
    )
    return start_transactional_sink(client_days_df, store, process_batch, interval)


def stream_sessions(
    requests_df: DataFrame, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update :data:`SESSIONS`. A late-arriving request may extend a session or merge two.

    Only sessions close in time to the micro-batch's requests are considered. Those that change are
    retracted and rewritten.
    """
    gap = SESSION_GAP_SECONDS
    earliest_day = f"floor((unix_seconds(start_ts) - {gap + DAY}) / {DAY})"
    latest_day = f"floor((unix_seconds(end_ts) + {gap}) / {DAY})"
    partition_exprs = [
        earliest_day,
        f"{earliest_day} + 1",
        latest_day,
        _LONG_SESSION_PARTITION,
    ]

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        with staged(build_session_spans(batch_df, gap), *partition_exprs) as (
            spans_df,
            partition_values,
        ):
            bounds_df = spans_df.groupBy(*named_columns(client="ip")).agg(
                *named_columns(
                    since=f"min(unix_seconds(start_ts)) - {gap}",
                    until=f"max(unix_seconds(end_ts)) + {gap}",
                )
            )
            overlaps_bounds = F.expr(
                "ip = client AND unix_seconds(end_ts) >= since AND unix_seconds(start_ts) <= until"
            )
            stored_df = snapshot.read_layers(SESSIONS, set().union(*partition_values))
            candidates_df = SESSIONS.merged(
                stored_df.join(bounds_df, overlaps_bounds, "left_semi")
            )
            sessions_df = merge_session_spans(
                candidates_df.unionByName(spans_df), gap
            ).drop("session_no")
            retractions_df = candidates_df.selectExpr(
                "ip", "start_ts", "end_ts", "-hits", "-total_bytes"
            )
            upsert(snapshot, SESSIONS, sessions_df.union(retractions_df))

    return start_transactional_sink(
        requests_df.select("ip", "ts", "resp_bytes"), store, process_batch, interval
    )
