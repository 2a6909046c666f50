"""Path, referrer and route queries over the request archive."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import caching, content, templates
from logloom.plans.inputs import (
    SITE_REQUESTS_SQL,
    read_archived_requests,
    read_site_requests,
)
from logloom.sources.tables import load_table


def top_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each request field not covered by the report."""
    return content.top_request_fields(read_archived_requests(spark, data_dir))


TOP_REQUEST_FIELDS_SQL = """
SELECT dimension,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, hit_key))::INT AS rank,
    hit_key, count(*) AS hits, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM request_archive
UNPIVOT (hit_key FOR dimension IN (method, uri, protocol, remote_user, referrer, user_agent))
GROUP BY dimension, hit_key QUALIFY rank <= 10"""


def top_paths_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per site and day, with the previous day's rank."""
    return content.top_paths_by_day(read_site_requests(spark, data_dir))


TOP_PATHS_BY_DAY_SQL = f"""{SITE_REQUESTS_SQL},
ranked AS (
    SELECT site, utc_day,
        (row_number() OVER (PARTITION BY site, utc_day ORDER BY count(*) DESC, path))::INT AS rank,
        path, count(*) AS hits, count(DISTINCT ip) AS unique_ips
    FROM archive GROUP BY site, utc_day, path)
SELECT *, IF(lag(utc_day) OVER w = utc_day - 1, lag(rank) OVER w, NULL) AS previous_rank
FROM ranked WINDOW w AS (PARTITION BY site, path ORDER BY utc_day) QUALIFY rank <= 10"""


def path_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, errors, cache hits and exact response size percentiles per path."""
    return content.path_statistics(read_site_requests(spark, data_dir))


PATH_STATISTICS_SQL = f"""{SITE_REQUESTS_SQL}
SELECT site, path, count(*) AS hits, count(DISTINCT ip) AS unique_ips,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
    count(*) FILTER (status = 304) AS not_modified, coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    list_sort(list(resp_bytes))[ceil(50 * count(resp_bytes) / 100)::BIGINT] AS median_bytes,
    list_sort(list(resp_bytes))[ceil(95 * count(resp_bytes) / 100)::BIGINT] AS p95_bytes
FROM archive GROUP BY site, path"""


def referrer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's requests by traffic source: direct, internal or external host."""
    return content.referrer_sources(read_site_requests(spark, data_dir))


REFERRER_SOURCES_SQL = f"""{SITE_REQUESTS_SQL}
SELECT site, CASE WHEN referrer IS NULL OR referrer IN ('', '-') THEN '(direct)'
                  WHEN referrer_host IS NULL THEN '(other)'
                  WHEN referrer_host = site THEN '(internal)' ELSE referrer_host END AS source,
    count(*) AS hits, count(DISTINCT ip) AS unique_ips,
    count(*) / sum(count(*)) OVER (PARTITION BY site) AS share
FROM archive GROUP BY site, source"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that return 404 or 410, with the referring page of each."""
    return content.broken_links(read_site_requests(spark, data_dir))


BROKEN_LINKS_SQL = f"""{SITE_REQUESTS_SQL}
SELECT site, path, referrer_page, coalesce(referrer_host = site, false) AS is_internal,
    count(*) AS hits, count(DISTINCT ip) AS unique_ips, min(ts) AS first_ts, max(ts) AS last_ts
FROM archive WHERE status IN (404, 410) AND referrer_page IS NOT NULL GROUP BY ALL"""


def hotlinking_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external hosts that hotlink each site's assets and downloads, with the bandwidth they use."""
    hosts = load_table(spark, data_dir, "web_hosts")
    return content.hotlinking_hosts(read_site_requests(spark, data_dir), hosts)


HOTLINKING_HOSTS_SQL = f"""{SITE_REQUESTS_SQL},
embedded AS (
    SELECT *, sum(coalesce(resp_bytes, 0)) OVER (PARTITION BY site, referrer_host, path) AS path_bytes
    FROM archive
    WHERE regexp_matches(path, '^/(static|files)/') AND referrer_host IS NOT NULL
        AND referrer_host NOT IN (SELECT site FROM web_hosts WHERE site IS NOT NULL))
SELECT site, referrer_host, count(*) AS hits, coalesce(sum(resp_bytes), 0)::BIGINT AS total_bytes,
    count(DISTINCT path) AS unique_paths, first(path ORDER BY path_bytes DESC, path) AS costliest_path
FROM embedded GROUP BY site, referrer_host"""


def route_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each site's route templates from its paths, with traffic and an example path for each."""
    return templates.infer_route_templates(read_site_requests(spark, data_dir))


def cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the requests and bytes a cache would save per site, for TTLs from one minute to one day."""
    return caching.cache_savings(read_site_requests(spark, data_dir))


CACHE_SAVINGS_SQL = f"""{SITE_REQUESTS_SQL},
judged AS (
    SELECT *, unnest([60, 600, 3600, 86400]) AS ttl_seconds,
        method = 'GET' AND status = 200 AND remote_user IS NULL AS is_cacheable,
        dense_rank() OVER (ORDER BY site, uri) AS entry
    FROM archive),
misses(entry, ttl_seconds, missed) AS (
    SELECT entry, ttl_seconds, min([sec, request_id]) FROM judged WHERE is_cacheable GROUP BY ALL
    UNION ALL
    SELECT entry, ttl_seconds, min([sec, request_id]) FROM misses JOIN judged USING (entry, ttl_seconds)
    WHERE is_cacheable AND sec >= missed[1] + ttl_seconds GROUP BY ALL)
SELECT site, ttl_seconds, count(*) AS requests, count(*) FILTER (is_cacheable) AS cacheable,
    count(*) FILTER (is_cacheable AND missed IS NULL) AS cache_hits,
    coalesce(sum(resp_bytes) FILTER (is_cacheable AND missed IS NULL), 0)::BIGINT AS saved_bytes,
    cache_hits / requests AS hit_rate
FROM judged LEFT JOIN (SELECT *, missed[2] AS request_id FROM misses) USING (request_id, ttl_seconds)
GROUP BY site, ttl_seconds"""
