"""Per-client activity metrics and changes in the client population over time.

A single gateway IP can account for a large share of all traffic. To limit skew, requests are always
pre-aggregated per second, day or path before any per-client computation.
"""

from pyspark.sql import DataFrame

from logloom.functions.numbers import ANY_ERROR, CLIENT_ERROR
from logloom.functions.sql import extend, literal, literals, named_columns
from logloom.functions.text import ascii_lower, first_token, tokens
from logloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    day_number_to_date,
    period,
    utc_date,
)
from logloom.functions.urls import request_path
from logloom.operators.ordered import with_running_total
from logloom.operators.periods import fill_gaps_between
from logloom.sources.scratch import materialize_and_measure

# Product tokens that many user agents include alongside their own, from most to least specific.
GENERIC_PRODUCT_TOKENS = (
    "chrome",
    "safari",
    "okhttp",
    "cfnetwork",
    "libcurl",
    "openssl",
    "zlib",
    "darwin",
    "applewebkit",
    "gecko",
    "mozilla",
    "mobile",
    "version",
)


def client_profiles(requests: DataFrame) -> DataFrame:
    """Return one summary row per IP address, for abuse handling and support. All counts are exact."""
    dimensions = ["path", "day", "user_agent", "remote_user"]
    per_dimension = (
        extend(requests, path=request_path("uri"), day=period("ts", DAY))
        .groupingSets(
            [["ip", dimension] for dimension in dimensions], "ip", *dimensions
        )
        .agg(
            *named_columns(
                requests="count(*)",
                first_ts="min(ts)",
                last_ts="max(ts)",
                bytes="sum(resp_bytes)",
                errors=f"count_if({ANY_ERROR})",
            )
        )
    )
    day_filter = "FILTER (WHERE day IS NOT NULL)"
    return per_dimension.groupBy("ip").agg(
        *named_columns(
            hits=f"sum(requests) {day_filter}",
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            active_days="count(day)",
            unique_paths="count(path)",
            unique_agents="count(user_agent)",
            unique_users="count(remote_user)",
            total_bytes=f"coalesce(sum(bytes) {day_filter}, 0)",
            error_share=f"sum(errors) {day_filter} / sum(requests) {day_filter}",
            top_path="(min(struct(-requests, path)) FILTER (WHERE path IS NOT NULL)).path",
        )
    )


def agent_families(requests: DataFrame) -> DataFrame:
    """Aggregate traffic by user agent family (browser, app or crawler), using its most specific product token.

    That is the token after ``compatible;`` in a comment, as crawlers send it, or else the last product
    outside the comments that is not in :data:`GENERIC_PRODUCT_TOKENS`. ``versions`` counts the family's
    distinct tokens. Requests without a user agent have a null family.
    """
    per_client = requests.groupBy("user_agent", "ip").agg(
        *named_columns(
            requests="count(*)",
            bytes="sum(resp_bytes)",
            errors=f"count_if({ANY_ERROR})",
        )
    )

    def extract_name(product: str) -> str:
        return ascii_lower(f"substring_index({product}, '/', 1)")

    agent_tokens = tokens(r"regexp_replace(user_agent, r'\([^()]*\)', ' ')")
    generic_rank = f"array_position(array({literals(GENERIC_PRODUCT_TOKENS)}), {extract_name('word')})"
    products = f"transform(filter({agent_tokens}, word -> contains(word, '/')), (word, at) -> struct(-{generic_rank}, at, word))"
    crawler_token = (
        "nullif(regexp_extract(user_agent, '[(;] *compatible; *([^ ;()]+)', 1), '')"
    )
    per_client = extend(
        per_client,
        product=f"coalesce({crawler_token}, array_max({products}).word, {first_token('user_agent')})",
        family=extract_name("product"),
    )
    return per_client.groupBy("family").agg(
        *named_columns(
            hits="sum(requests)",
            unique_ips="count(DISTINCT ip)",
            versions="count(DISTINCT product)",
            total_bytes="coalesce(sum(bytes), 0)",
            error_share="sum(errors) / sum(requests)",
        )
    )


def bandwidth_by_client(requests: DataFrame) -> DataFrame:
    """Rank all clients by bytes served, with a cumulative share that shows how concentrated usage is."""
    totals = requests.groupBy("ip").agg(
        *named_columns(total_bytes="coalesce(sum(resp_bytes), 0)")
    )
    return with_running_total(totals, ["-total_bytes", "ip"], "total_bytes").selectExpr(
        "ip",
        "total_bytes",
        "rank",
        "running_total AS running_bytes",
        "try_divide(running_total, grand_total) AS running_share",
    )


def client_peak_rates(requests: DataFrame, limit: int = 30) -> DataFrame:
    """Return each client's peak requests in any 60 seconds, and how many a rate ``limit`` would reject.

    The sliding window runs over per-second counts, partitioned by IP and hour. The last minute of each
    hour is replicated into the next partition so that windows can cross the boundary.
    """
    per_second = requests.groupBy("ip", *named_columns(second="unix_seconds(ts)")).agg(
        *named_columns(n="count(*)")
    )
    event_hour = f"floor(second / {HOUR})"
    hour_buckets = f"explode(sequence({event_hour}, floor((second + {MINUTE - 1}) / {HOUR}))) AS hour"
    minute_window = (
        f"PARTITION BY ip, hour ORDER BY second RANGE {MINUTE - 1} PRECEDING"
    )
    rolling_counts = extend(
        per_second.selectExpr("*", hour_buckets), load=f"sum(n) OVER ({minute_window})"
    )
    return (
        rolling_counts.filter(f"hour = {event_hour}")
        .groupBy("ip")
        .agg(
            *named_columns(
                hits="sum(n)",
                peak_hits="max(load)",
                peak_ts="timestamp_seconds(min(struct(-load, second)).second)",
                over_limit=f"sum(IF(load > {limit}, n, 0))",
            )
        )
    )


def daily_active_clients(requests: DataFrame) -> DataFrame:
    """Count active, new and returning clients per day, plus distinct clients over the trailing 7 days.

    A client enters the trailing window on each active day and exits seven days later or on its next
    active day, whichever is first, so the 7-day count is a running sum instead of seven distinct counts.
    """
    client_window = "OVER (PARTITION BY ip ORDER BY day)"
    client_days = extend(
        _distinct_client_days(requests),
        is_new=f"int(lag(day) {client_window} IS NULL)",
        leaves=f"least(lead(day) {client_window}, day + 7)",
    )
    deltas = client_days.selectExpr(
        "stack(2, day, 1, is_new, 0, leaves, 0, 0, 1) AS (day, came, new, gone)"
    )
    daily_deltas, day_range = materialize_and_measure(
        deltas.groupBy("day").agg(
            *named_columns(came="sum(came)", new="sum(new)", gone="sum(gone)")
        ),
        first="min(day)",
        last="max(IF(came > 0, day, NULL))",
    )
    filled_df = fill_gaps_between(
        daily_deltas.filter(f"day <= {literal(day_range['last'])}"),
        [],
        "day",
        **day_range,
    )
    return filled_df.select(
        *named_columns(
            utc_day=day_number_to_date("day"),
            active_ips="came",
            new_ips="new",
            returning_ips="came - new",
            active_7d="sum(came - gone) OVER (ORDER BY day)",
            total_ips="sum(new) OVER (ORDER BY day)",
        )
    )


def client_retention(requests: DataFrame) -> DataFrame:
    """Compute daily cohort retention: the share of clients first seen on a day that return on each later day."""
    client_days = extend(
        _distinct_client_days(requests), cohort="min(day) OVER (PARTITION BY ip)"
    )
    active_counts = client_days.groupBy("cohort", "day").agg(
        *named_columns(active_ips="count(*)")
    )
    cohort_size = "max(active_ips) OVER (PARTITION BY cohort)"
    return active_counts.select(
        *named_columns(
            cohort_day=day_number_to_date("cohort"),
            days_later="int(day - cohort)",
            cohort_size=cohort_size,
            active_ips="active_ips",
            retention=f"active_ips / {cohort_size}",
        )
    )


def client_traffic_changes(baseline_hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return clients that are new, gone, up or down relative to the baseline counts ``(hit_key, hits)``."""
    combined_df = baseline_hits.selectExpr(
        "hit_key AS ip", "hits AS earlier", "0L AS later"
    ).union(requests.selectExpr("ip", "0L", "1L"))
    totals = combined_df.groupBy("ip").agg(
        *named_columns(hits_before="sum(earlier)", hits_after="sum(later)")
    )
    return extend(
        totals.filter("hits_before != hits_after"),
        hits_change="hits_after - hits_before",
        movement="""CASE WHEN hits_before = 0 THEN 'new' WHEN hits_after = 0 THEN 'gone'
                         WHEN hits_change > 0 THEN 'up' ELSE 'down' END""",
    )


def detect_scanners(requests: DataFrame, min_missing_paths: int = 10) -> DataFrame:
    """Find clients that hit many distinct 404 paths in a day and got client errors on at least half their requests.

    The error rate condition avoids false positives from busy gateways.
    """
    annotated_df = extend(
        requests,
        utc_day=utc_date("ts"),
        missing_path=f"IF(status = 404, {request_path('uri')}, NULL)",
        probed_host="IF(status = 404, host_id, NULL)",
        missed_at="IF(status = 404, ts, NULL)",
    )
    return (
        annotated_df.groupBy("ip", "utc_day")
        .agg(
            *named_columns(
                hits="count(*)",
                client_errors=f"count_if({CLIENT_ERROR})",
                missing_paths="count(DISTINCT missing_path)",
                hosts_probed="count(DISTINCT probed_host)",
                first_ts="min(missed_at)",
                last_ts="max(missed_at)",
            )
        )
        .filter(f"missing_paths >= {min_missing_paths} AND 2 * client_errors >= hits")
    )


def _distinct_client_days(requests: DataFrame) -> DataFrame:
    return requests.select("ip", *named_columns(day=period("ts", DAY))).distinct()
