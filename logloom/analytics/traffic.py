"""Traffic over time: time series, rollups, error incidents and traffic gaps."""

from pyspark.sql import DataFrame

from logloom.functions.numbers import SERVER_ERROR
from logloom.functions.sql import extend, literal, named_columns
from logloom.functions.times import DAY, HOUR, MINUTE, period, period_start, utc_date
from logloom.operators.frequencies import count_hits_by
from logloom.operators.joins import null_safe_join, union_all
from logloom.operators.periods import fill_gaps_between
from logloom.operators.ranking import validate_limit, top_per_group
from logloom.sources.scratch import materialize, materialize_and_measure

ERROR_WINDOW = 10 * MINUTE
# A window is bad if it has at least three server errors and a server error rate of at least 20%.
IS_BAD_WINDOW = "server_errors >= 3 AND 5 * server_errors >= hits"


def status_time_series(requests: DataFrame) -> DataFrame:
    """Return each server's gap-filled hourly counts by status class and its rolling 24-hour error rate."""
    status_class_aggs = {
        f"hits_{digit}xx": f"count_if(status div 100 = {digit})"
        for digit in range(2, 6)
    }
    hourly = requests.groupBy("host_id", *named_columns(hour=period("ts", HOUR))).agg(
        *named_columns(hits="count(*)", **status_class_aggs)
    )
    hourly, hour_range = materialize_and_measure(
        hourly, first="min(hour)", last="max(hour)"
    )
    # Explode each hour into the 24 hours it contributes to, avoiding a window over a server's whole series.
    trailing = hourly.selectExpr(
        "host_id",
        "hits AS day_hits",
        "hits_5xx AS day_errors",
        f"explode(sequence(hour, least(hour + 23, {literal(hour_range['last'])}))) AS hour",
    )
    return fill_gaps_between(
        union_all([hourly, trailing]), ["host_id"], "hour", **hour_range
    ).selectExpr(
        "host_id",
        f"{period_start('hour', HOUR)} AS hour_start",
        "hits",
        *status_class_aggs,
        "try_divide(day_errors, day_hits) AS error_rate_24h",
    )


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate requests, bytes and exact distinct clients by server, day and status, with all subtotals.

    A null dimension means all values. Requests are pre-aggregated per client to reduce the number of
    rows that the cube expands into its eight grouping sets.
    """
    per_client = requests.groupBy(
        "host_id", *named_columns(utc_day=utc_date("ts")), "status", "ip"
    ).agg(*named_columns(hits="count(*)", total_bytes="coalesce(sum(resp_bytes), 0)"))
    return per_client.cube("host_id", "utc_day", "status").agg(
        *named_columns(
            hits="sum(hits)",
            total_bytes="sum(total_bytes)",
            unique_ips="count(DISTINCT ip)",
        )
    )


def error_incidents(requests: DataFrame) -> DataFrame:
    """Group each site's consecutive bad ten-minute windows into incidents and count the affected clients."""
    # Requests without a server error are grouped under a null client.
    keyed = extend(
        requests,
        slot=period("ts", ERROR_WINDOW),
        affected=f"IF({SERVER_ERROR}, ip, NULL)",
    )
    counts = materialize(count_hits_by(keyed, "site", "slot", "affected"))
    bad_windows = (
        counts.groupBy("site", "slot")
        .agg(
            *named_columns(
                hits="sum(hits)", server_errors="sum(IF(affected IS NULL, 0, hits))"
            )
        )
        .filter(IS_BAD_WINDOW)
    )
    runs = extend(
        bad_windows, run="slot - row_number() OVER (PARTITION BY site ORDER BY slot)"
    )
    run_window = "OVER (PARTITION BY site, run)"
    incident_columns = {
        "start_ts": period_start(f"min(slot) {run_window}", ERROR_WINDOW),
        "end_ts": period_start(f"max(slot) {run_window} + 1", ERROR_WINDOW),
        "hits": f"sum(hits) {run_window}",
        "server_errors": f"sum(server_errors) {run_window}",
    }
    affected_clients = counts.filter("affected IS NOT NULL").drop("hits")
    return (
        null_safe_join(
            affected_clients,
            runs.select("site", "slot", *named_columns(**incident_columns)),
            ["site", "slot"],
        )
        .groupBy("site", *incident_columns)
        .agg(*named_columns(affected_ips="count(DISTINCT affected)"))
    )


def host_traffic_gaps(requests: DataFrame, top: int = 10) -> DataFrame:
    """Return each server's longest gaps between requests, which can indicate outages or lost logs.

    Intraday gaps come from each day's distinct timestamps, and cross-day gaps from each day's first
    and last timestamp, so no single task sorts a busy server's whole history.
    """
    validate_limit(top)
    timestamps = extend(
        requests.select("host_id", "ts").distinct(), day=period("ts", DAY)
    )
    with_previous_ts = extend(
        timestamps, before="lag(ts) OVER (PARTITION BY host_id, day ORDER BY ts)"
    )
    intraday_gaps = "collect_list(struct(unix_seconds(before) - unix_seconds(ts), before, ts)) FILTER (WHERE before < ts)"
    daily = with_previous_ts.groupBy("host_id", "day").agg(
        *named_columns(
            first_ts="min(ts)",
            last_ts="max(ts)",
            longest=f"slice(sort_array({intraday_gaps}), 1, {top})",
        )
    )
    with_previous_day = extend(
        daily, night_start="lag(last_ts) OVER (PARTITION BY host_id ORDER BY day)"
    )
    gap_bounds = "arrays_zip(array_append(longest.before, night_start), array_append(longest.ts, first_ts))"
    gaps = extend(
        with_previous_day.selectExpr(
            "host_id", f"inline({gap_bounds}) AS (start_ts, end_ts)"
        ),
        gap_seconds="unix_seconds(end_ts) - unix_seconds(start_ts)",
    ).filter("start_ts IS NOT NULL")
    longest_gaps = top_per_group(gaps, top, ["host_id"], ["-gap_seconds", "start_ts"])
    return longest_gaps.select("host_id", "rank", "start_ts", "end_ts", "gap_seconds")
