"""Client, session and behaviour queries over the request archive."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import behaviour, clients
from logloom.jobs.bot_scores import classify_clients
from logloom.operators import sessions
from logloom.operators.summaries import deduplicate_stored_hits
from logloom.plans.inputs import SITE_REQUESTS_SQL, read_archived_requests
from logloom.sources.scratch import create_scratch_dir
from logloom.sources.tables import load_table


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of activity metrics per client IP."""
    return clients.client_profiles(read_archived_requests(spark, data_dir))


CLIENT_PROFILES_SQL = f"""{SITE_REQUESTS_SQL}
SELECT ip, count(*) AS hits, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT utc_day) AS active_days, count(DISTINCT path) AS unique_paths,
    count(DISTINCT user_agent) AS unique_agents, count(DISTINCT remote_user) AS unique_users,
    coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    avg((status BETWEEN 400 AND 599)::INT) AS error_share,
    first(path ORDER BY path_hits DESC, path) AS top_path
FROM (SELECT *, count(*) OVER (PARTITION BY ip, path) AS path_hits FROM archive) GROUP BY ip"""


def agent_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, clients, bytes and errors per user agent family (browser, app or crawler, any version)."""
    return clients.agent_families(read_archived_requests(spark, data_dir))


AGENT_FAMILIES_SQL = rf"""
WITH labelled AS (
    SELECT *, regexp_extract_all(regexp_replace(user_agent, '\([^()]*\)', ' ', 'g'), '[^ ]*/[^ ]*') AS products,
        [coalesce(list_position({list(clients.GENERIC_PRODUCT_TOKENS)}, lower(split_part(x, '/', 1))), 0)
         FOR x IN products] AS shared,
        coalesce(nullif(regexp_extract(user_agent, '[(;] *compatible; *([^ ;()]+)', 1), ''),
            [x FOR x, i IN products IF shared[i] = list_min(shared)][-1],
            regexp_extract(user_agent, '^ *([^ ]*)', 1)) AS product
    FROM request_archive)
SELECT translate(regexp_extract(product, '^[^/]*'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS family,
    count(*) AS hits, count(DISTINCT ip) AS unique_ips, count(DISTINCT product) AS versions,
    coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    avg((status BETWEEN 400 AND 599)::INT) AS error_share
FROM labelled GROUP BY ALL"""


def bandwidth_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by bytes served, with the cumulative share of the total."""
    return clients.bandwidth_by_client(read_archived_requests(spark, data_dir))


BANDWIDTH_BY_CLIENT_SQL = """
SELECT *, row_number() OVER w AS rank, (sum(total_bytes) OVER w)::BIGINT AS running_bytes,
    running_bytes / nullif(sum(total_bytes) OVER (), 0) AS running_share
FROM (SELECT ip, coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes FROM request_archive GROUP BY ip)
WINDOW w AS (ORDER BY total_bytes DESC, ip)"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions, with start and end times, hits, bytes, and entry and exit paths."""
    return sessions.sessionize_requests(read_archived_requests(spark, data_dir))


CLIENT_SESSIONS_SQL = f"""{SITE_REQUESTS_SQL},
marked AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY ip ORDER BY ts, request_id) > 1800, true)
        AS opens
    FROM archive),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY ts, request_id) AS session_no
    FROM marked)
SELECT ip, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS hits,
    coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    first(path ORDER BY ts, request_id) AS entry_path, last(path ORDER BY ts, request_id) AS exit_path
FROM numbered GROUP BY ALL"""


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak request rate over a one-minute sliding window, for choosing rate limits."""
    return clients.client_peak_rates(read_archived_requests(spark, data_dir))


CLIENT_PEAK_RATES_SQL = f"""{SITE_REQUESTS_SQL}
SELECT ip, count(*) AS hits, max(rate) AS peak_hits, first(ts ORDER BY rate DESC, ts) AS peak_ts,
    count(*) FILTER (rate > 30) AS over_limit
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY sec RANGE 59 PRECEDING) AS rate FROM archive)
GROUP BY ip"""


def daily_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and returning clients per day, and distinct clients over a rolling 7-day window."""
    return clients.daily_active_clients(read_archived_requests(spark, data_dir))


_CLIENT_DAYS_SQL = f"""{SITE_REQUESTS_SQL},
visits AS (
    SELECT DISTINCT ip, utc_day AS seen, min(utc_day) OVER (PARTITION BY ip) AS cohort_day FROM archive)"""

DAILY_ACTIVE_CLIENTS_SQL = f"""{_CLIENT_DAYS_SQL}
SELECT utc_day, (SELECT count(*) FROM visits WHERE seen = utc_day) AS active_ips,
    (SELECT count(DISTINCT ip) FROM visits WHERE cohort_day = utc_day) AS new_ips,
    (SELECT count(*) FROM visits WHERE seen = utc_day AND cohort_day < seen) AS returning_ips,
    (SELECT count(DISTINCT ip) FROM visits WHERE seen BETWEEN utc_day - 6 AND utc_day) AS active_7d,
    (SELECT count(DISTINCT ip) FROM visits WHERE seen <= utc_day) AS total_ips
FROM (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS utc_day FROM visits)"""


def client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of clients grouped by the day they were first seen."""
    return clients.client_retention(read_archived_requests(spark, data_dir))


CLIENT_RETENTION_SQL = f"""{_CLIENT_DAYS_SQL}
SELECT cohort_day, (seen - cohort_day)::INT AS days_later, cohort_size, count(*) AS active_ips,
    count(*) / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_day, count(DISTINCT ip) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_day)
GROUP BY cohort_day, seen, cohort_size"""


def client_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's request count between the summarized period and the archived period."""
    baseline_hits = deduplicate_stored_hits(
        load_table(spark, data_dir, "summary_hits"), "ips"
    )
    return clients.client_traffic_changes(
        baseline_hits, read_archived_requests(spark, data_dir)
    )


CLIENT_MOVERS_SQL = """
SELECT ip, coalesce(earlier, 0)::BIGINT AS hits_before, coalesce(later, 0) AS hits_after,
    hits_after - hits_before AS hits_change,
    CASE WHEN hits_before = 0 THEN 'new' WHEN hits_after = 0 THEN 'gone'
         WHEN hits_change > 0 THEN 'up' ELSE 'down' END AS movement
FROM (SELECT hit_key AS ip, sum(hits) AS earlier FROM (SELECT DISTINCT * FROM summary_hits)
      WHERE dimension = 'ips' GROUP BY ALL)
FULL JOIN (SELECT ip, count(*) AS later FROM request_archive GROUP BY ALL) USING (ip)
WHERE hits_change != 0"""


def scanner_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients that request many nonexistent paths in a day, as candidates for blocking."""
    return clients.detect_scanners(read_archived_requests(spark, data_dir))


SCANNER_SUSPECTS_SQL = f"""{SITE_REQUESTS_SQL}
SELECT ip, utc_day, count(*) AS hits, count(*) FILTER (status // 100 = 4) AS client_errors,
    count(DISTINCT path) FILTER (status = 404) AS missing_paths,
    count(DISTINCT host_id) FILTER (status = 404) AS hosts_probed,
    min(ts) FILTER (status = 404) AS first_ts, max(ts) FILTER (status = 404) AS last_ts
FROM archive GROUP BY ALL HAVING missing_paths >= 10 AND client_errors >= hits / 2"""


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bot score for every client, and save the scores with the model and its holdout metrics."""
    labels = load_table(spark, data_dir, "client_labels")
    return classify_clients(
        read_archived_requests(spark, data_dir), labels, create_scratch_dir(spark)
    )


def bot_classifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot classifier's ROC AUC, precision and recall on the holdout set."""
    labels = load_table(spark, data_dir, "client_labels")
    return behaviour.held_out_quality(bot_classifier(spark, data_dir), labels)


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's five behavioural features and its assignment to one of five clusters."""
    return behaviour.cluster_clients(read_archived_requests(spark, data_dir))


CLIENT_MEASURES_SQL = f"""{SITE_REQUESTS_SQL}
SELECT ip, count(*) AS hits, count(DISTINCT path) AS unique_paths,
    count(DISTINCT date_trunc('hour', timezone('UTC', ts))) AS active_hours,
    avg((status // 100 = 4)::INT) AS error_share, avg((referrer IS NULL)::INT) AS direct_share
FROM archive GROUP BY ip"""
