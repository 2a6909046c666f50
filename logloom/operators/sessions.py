"""Sessionization: split each visitor's requests into sessions wherever inactivity exceeds a gap.

Requests are pre-aggregated into time slots as wide as the gap, since a slot cannot contain a session
break. Only the slots are sorted, so even a gateway with a third of all traffic has just 48 per day
at the default gap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns, quote_identifiers
from logloom.functions.times import period
from logloom.functions.urls import request_path

SESSION_GAP_SECONDS = 1_800

_REQUEST_AGGREGATES = {
    "start_ts": "min(ts)",
    "end_ts": "max(ts)",
    "hits": "count(*)",
    "total_bytes": "coalesce(sum(resp_bytes), 0)",
}
_SPAN_AGGREGATES = {
    "start_ts": "min(start_ts)",
    "end_ts": "max(end_ts)",
    "hits": "sum(hits)",
    "total_bytes": "sum(total_bytes)",
}


def sessionize_requests(
    requests: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    visitor_cols: Sequence[str] = ("ip",),
) -> DataFrame:
    """Return one row per session, numbered per visitor, with its totals and its entry and exit paths.

    The timestamp and request ID are packed into one number, so requests can be aggregated per path
    without a sort.
    """
    order_key = (
        "CAST(unix_seconds(ts) AS DECIMAL(13)) * 100000000000000000000BD + request_id"
    )
    per_path = requests.groupBy(
        *visitor_cols,
        *named_columns(slot=period("ts", gap_seconds), path=request_path("uri")),
    ).agg(
        *named_columns(
            **_REQUEST_AGGREGATES, first=f"min({order_key})", last=f"max({order_key})"
        )
    )
    spans = per_path.groupBy(*visitor_cols, "slot").agg(
        *named_columns(
            **_SPAN_AGGREGATES,
            entry="min(struct(first, path))",
            exit="max(struct(last, path))",
        )
    )
    return merge_session_spans(
        spans,
        gap_seconds,
        visitor_cols,
        entry_path="min(entry).path",
        exit_path="max(exit).path",
    )


def build_session_spans(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate requests into partial sessions ``(ip, start_ts, end_ts, hits, total_bytes)``."""
    return (
        requests.groupBy("ip", *named_columns(slot=period("ts", gap_seconds)))
        .agg(*named_columns(**_REQUEST_AGGREGATES))
        .drop("slot")
    )


def merge_session_spans(
    spans: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    visitor_cols: Sequence[str] = ("ip",),
    **extra_aggs: str,
) -> DataFrame:
    """Merge each visitor's spans that overlap or are at most ``gap_seconds`` apart."""
    window = f"PARTITION BY {quote_identifiers(*visitor_cols)} ORDER BY start_ts"
    max_previous_end = (
        f"max(end_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    idle_seconds = f"unix_seconds(start_ts) - unix_seconds({max_previous_end})"
    flagged = extend(spans, opens=f"IF({idle_seconds} <= {gap_seconds}, 0, 1)")
    numbered = extend(flagged, session_no=f"sum(opens) OVER ({window})")
    return numbered.groupBy(*visitor_cols, "session_no").agg(
        *named_columns(**_SPAN_AGGREGATES, **extra_aggs)
    )
