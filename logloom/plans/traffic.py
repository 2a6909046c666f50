"""Query plans for traffic time series over the request archive."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import seasonality, traffic
from logloom.plans.inputs import (
    SITE_REQUESTS_SQL,
    read_archived_requests,
    read_site_requests,
)

FORECAST_CUTOFF = datetime(2024, 2, 26, tzinfo=UTC)

_HOURS_SQL = (
    "unnest((SELECT generate_series(min(sec) // 3600, max(sec) // 3600) FROM archive))"
)


def status_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly series of requests per host and status class, with a rolling error rate."""
    return traffic.status_time_series(read_archived_requests(spark, data_dir))


STATUS_TIME_SERIES_SQL = f"""{SITE_REQUESTS_SQL},
hourly AS (
    SELECT host_id, to_timestamp(slot * 3600) AS hour_start, count(status) AS hits,
        count(*) FILTER (status // 100 = 2) AS hits_2xx,
        count(*) FILTER (status // 100 = 3) AS hits_3xx,
        count(*) FILTER (status // 100 = 4) AS hits_4xx,
        count(*) FILTER (status // 100 = 5) AS hits_5xx
    FROM (SELECT host_id, {_HOURS_SQL} AS slot FROM (SELECT DISTINCT host_id FROM archive))
    LEFT JOIN (SELECT *, sec // 3600 AS slot FROM archive) USING (host_id, slot) GROUP BY ALL)
SELECT *, sum(hits_5xx) OVER recent / nullif(sum(hits) OVER recent, 0) AS error_rate_24h
FROM hourly WINDOW recent AS (PARTITION BY host_id ORDER BY hour_start ROWS 23 PRECEDING)"""


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, bytes and distinct clients over a cube of host, day and status."""
    return traffic.traffic_rollup(read_archived_requests(spark, data_dir))


TRAFFIC_ROLLUP_SQL = f"""{SITE_REQUESTS_SQL}
SELECT host_id, utc_day, status, count(*) AS hits, coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    count(DISTINCT ip) AS unique_ips
FROM archive GROUP BY CUBE (host_id, utc_day, status) HAVING hits > 0"""


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's contiguous periods of server errors and count the affected clients."""
    return traffic.error_incidents(read_site_requests(spark, data_dir))


ERROR_INCIDENTS_SQL = f"""{SITE_REQUESTS_SQL},
in_bad_windows AS (
    SELECT site, ip, sec // 600 AS slot, status // 100 = 5 AS failed FROM archive
    WINDOW w AS (PARTITION BY site, slot)
    QUALIFY count_if(failed) OVER w >= 3 AND 5 * count_if(failed) OVER w >= count(*) OVER w)
SELECT site, to_timestamp(min(slot) * 600) AS start_ts, to_timestamp(max(slot) * 600 + 600) AS end_ts,
    count(*) AS hits, count(*) FILTER (failed) AS server_errors,
    count(DISTINCT ip) FILTER (failed) AS affected_ips
FROM (SELECT *, slot - dense_rank() OVER (PARTITION BY site ORDER BY slot) AS run FROM in_bad_windows)
GROUP BY site, run"""


def host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's ten longest gaps between requests."""
    return traffic.host_traffic_gaps(read_archived_requests(spark, data_dir))


HOST_SILENCES_SQL = """
WITH gaps AS (
    SELECT host_id, lag(ts) OVER (PARTITION BY host_id ORDER BY ts) AS start_ts, ts AS end_ts,
        (epoch(end_ts) - epoch(start_ts))::BIGINT AS gap_seconds
    FROM request_archive)
SELECT host_id,
    (row_number() OVER (PARTITION BY host_id ORDER BY gap_seconds DESC, start_ts))::INT AS rank,
    start_ts, end_ts, gap_seconds
FROM gaps WHERE gap_seconds > 0 QUALIFY rank <= 10"""


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes and drops relative to each site's time-of-day baseline."""
    return seasonality.traffic_anomalies(read_site_requests(spark, data_dir))


TRAFFIC_ANOMALIES_SQL = f"""{SITE_REQUESTS_SQL},
hourly AS (
    SELECT site, to_timestamp(slot * 3600) AS hour_start,
        (slot % 24, isodow(timezone('UTC', to_timestamp(slot * 3600))) > 5) AS kind, count(ts) AS hits
    FROM (SELECT site, {_HOURS_SQL} AS slot FROM (SELECT DISTINCT site FROM archive))
    LEFT JOIN (SELECT *, sec // 3600 AS slot FROM archive) USING (site, slot)
    WHERE site IS NOT NULL GROUP BY ALL),
usual AS (SELECT *, median(hits) OVER (PARTITION BY site, kind) AS usual_hits FROM hourly)
SELECT site, hour_start, hits, usual_hits,
    greatest(median(abs(hits - usual_hits)) OVER (PARTITION BY site, kind), 1) AS spread,
    (hits - usual_hits) / spread AS score
FROM usual QUALIFY abs(score) >= 6"""


def traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each site's hourly requests one week ahead for capacity planning, alongside the actuals."""
    return seasonality.traffic_forecast(read_site_requests(spark, data_dir), cutoff)
