"""Streaming alerts on ``access_lines``: per-client request bursts and per-site server errors."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logloom.analytics.traffic import ERROR_WINDOW, IS_BAD_WINDOW
from logloom.functions.numbers import CLIENT_ERROR, SERVER_ERROR
from logloom.functions.sql import extend, named_columns
from logloom.functions.times import DAY, HOUR, period, period_start
from logloom.operators.joins import with_site
from logloom.operators.parsing import valid_requests
from logloom.operators.upserts import (
    KeyedTable,
    lookup_by_keys,
    upsert,
    upsert_idempotent,
)
from logloom.sources.table_store import (
    MAX_PARTITIONS,
    Layer,
    Snapshot,
    Table,
    TableStore,
)
from logloom.streaming.deliveries import start_transactional_sink

# Bursts are detected over a sliding window of three 20-second panes that advances one pane at a time.
_PANE_SECONDS = 20
_PANES_PER_WINDOW = 3
_PANES_PER_HOUR = HOUR // _PANE_SECONDS
_PANES_PER_DAY = DAY // _PANE_SECONDS

_WEEKLY_PARTITION = period("window_start", 7 * DAY)

RATE_ALERTS = KeyedTable(
    name="rate_alerts",
    schema="ip STRING, window_start TIMESTAMP, hits BIGINT, client_errors BIGINT",
    partition=_WEEKLY_PARTITION,
    # Counts only increase, so the maximum is the most complete count for a window.
    measures={"hits": "max", "client_errors": "max"},
)
_CLIENT_PANES = KeyedTable(
    name="client_panes",
    schema="ip STRING, pane BIGINT, hits BIGINT, client_errors BIGINT",
    partition=f"floor(pane / {_PANES_PER_DAY})",
    measures={"hits": "sum", "client_errors": "sum"},
)

_SITE_WINDOWS = KeyedTable(
    name="site_windows",
    schema="site STRING, window_start TIMESTAMP, hits BIGINT, server_errors BIGINT",
    partition=_WEEKLY_PARTITION,
    measures={"hits": "sum", "server_errors": "sum"},
)
ERROR_ALERTS = Table(
    name="error_alerts",
    schema=f"{_SITE_WINDOWS.schema}, error_rate DOUBLE",
    partition=_WEEKLY_PARTITION,
)


def stream_rate_alerts(
    lines_df: DataFrame,
    store: TableStore,
    max_requests: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`RATE_ALERTS`: every one-minute window in which a client exceeded ``max_requests``.

    Windows overlap, so counts are stored per pane, and only windows with a changed pane are re-aggregated.
    """
    events_df = valid_requests(lines_df).select(
        "ip",
        *named_columns(
            event_id="line_id",
            sent_at="shipped_at",
            pane=period("ts", _PANE_SECONDS),
            hits="1L",
            client_errors=f"bigint({CLIENT_ERROR})",
        ),
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        previous_snapshot = store.latest()
        upsert(
            snapshot,
            RATE_ALERTS,
            _find_burst_windows(
                previous_snapshot,
                upsert_idempotent(snapshot, _CLIENT_PANES, batch_df),
                max_requests,
            ),
        )

    return start_transactional_sink(events_df, store, process_batch, interval)


def stream_error_alerts(
    lines_df: DataFrame,
    hosts_df: DataFrame,
    store: TableStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain :data:`ERROR_ALERTS`: each site's ten-minute windows with a high server error rate.

    An alert is retracted if late-arriving lines bring the window's error rate back down.
    """
    events_df = with_site(valid_requests(lines_df), hosts_df).select(
        "site",
        *named_columns(
            event_id="line_id",
            sent_at="shipped_at",
            window_start=period_start(period("ts", ERROR_WINDOW), ERROR_WINDOW),
            hits="1L",
            server_errors=f"bigint({SERVER_ERROR})",
        ),
    )

    def process_batch(snapshot: Snapshot, batch_df: DataFrame) -> None:
        changed_partitions = upsert_idempotent(
            snapshot, _SITE_WINDOWS, batch_df
        ).partitions
        alerts_df = snapshot.read(_SITE_WINDOWS, changed_partitions).filter(
            IS_BAD_WINDOW
        )
        snapshot.replace(
            ERROR_ALERTS,
            alerts_df.selectExpr("*", "server_errors / hits AS error_rate"),
            changed_partitions,
        )

    return start_transactional_sink(events_df, store, process_batch, interval)


def _find_burst_windows(
    previous_snapshot: Snapshot, changes: Layer, max_requests: int
) -> DataFrame:
    """Return the windows that contain a changed pane and exceed ``max_requests``. Windows may span midnight.

    ``previous_snapshot`` does not include ``changes``, so the lookup returns only counts from earlier batches.
    """
    max_pane_offset = _PANES_PER_WINDOW - 1
    panes_df = extend(changes.rows, is_changed="true")
    if previous_snapshot.has(_CLIENT_PANES):
        neighbor_keys_df = changes.rows.selectExpr(
            "ip",
            f"explode(sequence(pane - {max_pane_offset}, pane + {max_pane_offset})) AS pane",
        )
        day_partitions = {
            (day + offset) % MAX_PARTITIONS
            for day in changes.partitions
            for offset in (-1, 0, 1)
        }
        panes_df = panes_df.unionByName(
            extend(
                lookup_by_keys(
                    previous_snapshot, _CLIENT_PANES, neighbor_keys_df, day_partitions
                ),
                is_changed="false",
            )
        )
    return (
        _filter_candidate_panes(panes_df, max_requests)
        .selectExpr(
            "*", f"explode(sequence(pane - {max_pane_offset}, pane)) AS first_pane"
        )
        .groupBy(
            "ip", *named_columns(window_start=period_start("first_pane", _PANE_SECONDS))
        )
        .agg(
            *named_columns(
                hits="sum(hits)",
                client_errors="sum(client_errors)",
                is_changed="any(is_changed)",
            )
        )
        .filter(f"is_changed AND hits > {max_requests}")
        .drop("is_changed")
    )


def _filter_candidate_panes(panes_df: DataFrame, max_requests: int) -> DataFrame:
    """Drop panes that cannot be in a burst because all panes sharing a window with them total at most ``max_requests``.

    Partitioning by client and hour limits skew from busy clients, so panes near an hour boundary are always kept.
    """
    max_pane_offset = _PANES_PER_WINDOW - 1
    window_spec = f"PARTITION BY ip, floor(pane / {_PANES_PER_HOUR}) ORDER BY pane"
    nearby_hits = f"sum(hits) OVER ({window_spec} RANGE BETWEEN {max_pane_offset} PRECEDING AND {max_pane_offset} FOLLOWING)"
    near_hour_boundary = f"pmod(pane, {_PANES_PER_HOUR}) NOT BETWEEN {max_pane_offset} AND {_PANES_PER_HOUR - 1 - max_pane_offset}"
    return (
        extend(
            panes_df, is_busy=f"{nearby_hits} > {max_requests} OR {near_hour_boundary}"
        )
        .filter("is_busy")
        .drop("is_busy")
    )
