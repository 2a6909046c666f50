"""Query plans for page navigation analytics over the request archive."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import funnels, navigation
from logloom.plans.inputs import SITE_REQUESTS_SQL, read_site_requests


def entry_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session entry pages with their bounce rate and average session length."""
    return navigation.entry_pages(read_site_requests(spark, data_dir))


ENTRY_PAGES_SQL = f"""{SITE_REQUESTS_SQL},
paused AS (
    SELECT *, (site, ip, user_agent) AS visitor, sec - lag(sec) OVER (PARTITION BY visitor ORDER BY sec) AS pause
    FROM page_views),
stays AS (
    SELECT first(page ORDER BY ts, request_id) AS page, count(*) AS views, max(sec) - min(sec) AS length
    FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY visitor ORDER BY sec) AS visit
          FROM paused)
    GROUP BY visitor, visit)
SELECT page, count(*) AS visits, avg((views = 1)::INT) AS bounce_rate, avg(views) AS mean_views,
    avg(length) AS mean_seconds
FROM stays GROUP BY page"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions, including exits."""
    return navigation.page_transitions(read_site_requests(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""{SITE_REQUESTS_SQL},
steps AS (
    SELECT site, path AS from_path,
        IF(lead(sec) OVER w - sec <= 1800, lead(path) OVER w, '(exit)') AS to_path
    FROM page_views WINDOW w AS (PARTITION BY site, ip, user_agent ORDER BY ts, request_id))
SELECT *, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY site, from_path) AS share
FROM steps GROUP BY site, from_path, to_path"""


def landing_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each page view to its landing request and external referrer."""
    return navigation.landing_attribution(read_site_requests(spark, data_dir))


LANDING_ATTRIBUTION_SQL = f"""{SITE_REQUESTS_SQL},
linked AS (
    SELECT v.request_id, v.page, v.referrer_host,
        last(p.request_id ORDER BY p.ts, p.request_id) AS parent
    FROM page_views AS v LEFT JOIN page_views AS p
        ON p.ip = v.ip AND p.user_agent IS NOT DISTINCT FROM v.user_agent AND p.page = v.referrer_page
        AND (p.sec, p.request_id) < (v.sec, v.request_id) AND p.sec >= v.sec - 1800
    GROUP BY ALL),
traced AS (
    SELECT request_id, request_id AS landing_id, page AS landing_page, referrer_host AS source_host,
        0 AS hops
    FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT linked.request_id, landing_id, landing_page, source_host, hops + 1
    FROM linked JOIN traced ON parent = traced.request_id)
SELECT * FROM traced"""


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page with 20 iterations of PageRank over the click graph."""
    return navigation.page_rank(read_site_requests(spark, data_dir))


_CLICKS_SQL = f"""{SITE_REQUESTS_SQL},
clicks AS (
    SELECT referrer_page AS source, page AS target, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM page_views WHERE referrer_host = site AND referrer_page != page GROUP BY source, target)"""

PAGE_RANK_SQL = f"""{_CLICKS_SQL},
nodes AS (
    SELECT page, count(*) OVER () AS total
    FROM (SELECT page FROM page_views UNION SELECT source FROM clicks)),
scores AS (
    SELECT 0 AS step, page, 1 / total AS score FROM nodes
    UNION ALL
    SELECT (SELECT max(step) FROM scores) + 1 AS next_step, page,
        0.15 / total + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN clicks ON scores.page = source) / total)
    FROM nodes LEFT JOIN (
        SELECT target, sum(score * share) AS received FROM scores JOIN clicks ON page = source
        GROUP BY target) ON page = target
    WHERE (SELECT max(step) FROM scores) < 20)
SELECT page, (SELECT coalesce(sum(n), 0)::BIGINT FROM clicks WHERE target = page) AS clicks_in, score
FROM scores WHERE step = 20"""


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from its site's home page; null if unreachable in the click graph."""
    return navigation.click_depth(read_site_requests(spark, data_dir))


CLICK_DEPTH_SQL = f"""{_CLICKS_SQL},
reached(page, depth) USING KEY (page) AS (
    SELECT DISTINCT site || '/', 0 FROM page_views
    UNION ALL
    SELECT DISTINCT target, depth + 1 FROM reached JOIN clicks ON page = source
    WHERE target NOT IN (SELECT page FROM recurring.reached))
SELECT site, path, count(*) AS hits, depth FROM page_views LEFT JOIN reached USING (page) GROUP BY ALL"""


def visit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's conversion funnel from home page to product page within a 30-minute window."""
    exact_steps = [funnels.FunnelStep(path) for path in ("/", "/range")]
    prefix_steps = [
        funnels.FunnelStep(path, is_prefix=True)
        for path in ("/range/", "/range/piece/")
    ]
    return funnels.visit_funnel(
        read_site_requests(spark, data_dir), exact_steps + prefix_steps, within=1800
    )


VISIT_FUNNEL_SQL = f"""{SITE_REQUESTS_SQL},
attempts AS (
    SELECT site, ip, user_agent, 1 AS step_no, sec AS begun, sec, request_id FROM page_views WHERE path = '/'
    UNION
    SELECT v.site, v.ip, v.user_agent, step_no + 1, begun, v.sec, v.request_id
    FROM attempts AS a JOIN page_views AS v
        ON v.site = a.site AND v.ip = a.ip AND v.user_agent IS NOT DISTINCT FROM a.user_agent
    WHERE (v.sec, v.request_id) > (a.sec, a.request_id) AND v.sec <= begun + 1800
        AND [path = '/range', starts_with(path, '/range/'), starts_with(path, '/range/piece/')][step_no])
SELECT site, step_no, count(ip) AS visitors,
    count(ip) / nullif(lag(count(ip)) OVER (PARTITION BY site ORDER BY step_no), 0) AS conversion
FROM (SELECT DISTINCT site, unnest([1, 2, 3, 4]) AS step_no FROM page_views)
LEFT JOIN (SELECT DISTINCT site, ip, user_agent, step_no FROM attempts) USING (site, step_no)
GROUP BY site, step_no"""
