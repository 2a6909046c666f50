"""Queries for individual report metrics and usage counter totals.

Only valid lines count as requests. Lines are not deduplicated: one shipped twice counts twice, as in a file.
"""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import frequencies, ranking
from logloom.operators.parsing import rejected_lines
from logloom.plans.inputs import LOGGED_REQUESTS_SQL, read_logged_requests, rfc3339_sql
from logloom.sources.tables import load_table


def _top_ten_sql(subquery: str, order_by: str) -> str:
    ranked_sql = f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank, * FROM ({subquery})"
    return f"{ranked_sql} QUALIFY rank <= 10"


def total_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines."""
    return read_logged_requests(spark, data_dir).selectExpr(
        "count(*) AS total_requests"
    )


TOTAL_REQUESTS_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT count(*) AS total_requests FROM requests"
)


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, including blank and null ones."""
    rejected = rejected_lines(load_table(spark, data_dir, "access_lines"))
    return rejected.selectExpr("count(*) AS parse_errors")


PARSE_ERRORS_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT count(reject_reason) AS parse_errors FROM judged"
)


def unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct client IPs."""
    return read_logged_requests(spark, data_dir).selectExpr(
        "count(DISTINCT ip) AS unique_ips"
    )


UNIQUE_IPS_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT count(DISTINCT ip) AS unique_ips FROM requests"
)


def user_agent_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user agents as the report counts them: first token only, without normalization."""
    return read_logged_requests(spark, data_dir).select("user_agent").distinct()


USER_AGENT_SET_SQL = f"{LOGGED_REQUESTS_SQL} SELECT DISTINCT user_agent FROM requests"


def unique_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct user agents."""
    return user_agent_set(spark, data_dir).selectExpr("count(*) AS unique_user_agents")


UNIQUE_USER_AGENTS_SQL = (
    f"SELECT count(*) AS unique_user_agents FROM ({USER_AGENT_SET_SQL})"
)


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest request timestamps, each in its original UTC offset."""
    return frequencies.get_time_range(read_logged_requests(spark, data_dir))


TIME_RANGE_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT first(shown ORDER BY ts, utc_offset_min) AS start_time,
    last(shown ORDER BY ts, utc_offset_min) AS end_time
FROM (SELECT *, {rfc3339_sql("ts_local")} AS shown FROM requests)"""


def hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per normalized client IP."""
    return frequencies.count_hits_by(read_logged_requests(spark, data_dir), "ip")


HITS_BY_IP_SQL = (
    f"{LOGGED_REQUESTS_SQL} SELECT ip, count(*) AS hits FROM requests GROUP BY ALL"
)


def hits_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per status code."""
    return frequencies.count_hits_by(read_logged_requests(spark, data_dir), "status")


HITS_BY_STATUS_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT status, count(*) AS hits FROM requests GROUP BY ALL"""


def hits_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per exact log timestamp and UTC offset."""
    return frequencies.count_hits_by_time(read_logged_requests(spark, data_dir), "none")


HITS_BY_SECOND_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT ts_local AS bucket, utc_offset_min, count(*) AS hits FROM requests GROUP BY ALL"""


def hits_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per hour and UTC offset, in the logging server's local time."""
    return frequencies.count_hits_by_time(read_logged_requests(spark, data_dir), "hour")


HITS_BY_HOUR_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT date_trunc('hour', ts_local) AS bucket, utc_offset_min, count(*) AS hits
FROM requests GROUP BY ALL"""


def hits_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day and UTC offset, in the logging server's local time."""
    return frequencies.count_hits_by_time(read_logged_requests(spark, data_dir), "day")


HITS_BY_DAY_SQL = f"""{LOGGED_REQUESTS_SQL}
SELECT ts_local::DATE AS bucket, utc_offset_min, count(*) AS hits FROM requests GROUP BY ALL"""


def top_ips(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the client IPs with the most requests."""
    return ranking.top_n(hits_by_ip(spark, data_dir), limit)


TOP_IPS_SQL = _top_ten_sql(HITS_BY_IP_SQL, "hits DESC, ip")


def top_status_codes(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the most frequent status codes."""
    return ranking.top_n(hits_by_status(spark, data_dir), limit)


TOP_STATUS_CODES_SQL = _top_ten_sql(HITS_BY_STATUS_SQL, "hits DESC, status")


def top_dates(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the hours with the most requests, in local time."""
    return ranking.top_n(hits_by_hour(spark, data_dir), limit)


TOP_DATES_SQL = _top_ten_sql(HITS_BY_HOUR_SQL, "hits DESC, bucket, utc_offset_min")


def weighted_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the deltas in the change feed for each usage counter."""
    return frequencies.aggregate_counters(
        load_table(spark, data_dir, "counter_changes")
    )


WEIGHTED_TALLY_SQL = """
SELECT counter_key, sum(coalesce(delta, 1))::BIGINT AS total, count(*) AS changes
FROM (SELECT DISTINCT * FROM counter_changes) WHERE counter_key IS NOT NULL GROUP BY ALL"""
_COUNTER_TOTALS_SQL = f"SELECT counter_key, total FROM ({WEIGHTED_TALLY_SQL})"


def largest_counters(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the usage counters with the highest totals."""
    return ranking.top_n(
        weighted_tally(spark, data_dir).drop("changes"), limit, "total"
    )


LARGEST_COUNTERS_SQL = _top_ten_sql(_COUNTER_TOTALS_SQL, "total DESC, counter_key")


def smallest_counters(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the usage counters with the lowest totals."""
    return ranking.bottom_n(
        weighted_tally(spark, data_dir).drop("changes"), limit, "total"
    )


SMALLEST_COUNTERS_SQL = _top_ten_sql(_COUNTER_TOTALS_SQL, "total, counter_key")
