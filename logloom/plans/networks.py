"""Query plans for client subnets and IP addresses linked by shared logins."""

from pyspark.sql import DataFrame, SparkSession

from logloom.analytics import networks
from logloom.jobs import blocklist
from logloom.plans.inputs import (
    LOGGED_REQUESTS_SQL,
    read_archived_requests,
    read_logged_requests,
)
from logloom.sources.scratch import create_scratch_dir
from logloom.sources.tables import load_table


def hits_by_subnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid requests by /24 (IPv4) and /48 (IPv6) subnet."""
    return networks.hits_by_subnet(read_logged_requests(spark, data_dir))


HITS_BY_SUBNET_SQL = rf"""{LOGGED_REQUESTS_SQL}
SELECT IF(is_v6, regexp_replace(printf('%x:%x:%x', g[1], g[2], g[3]), '(^0)?(:0)*$', '') || '::/48',
          regexp_replace(ip, '\d+$', '0/24')) AS subnet,
    count(*) AS hits, count(DISTINCT ip) AS unique_ips, sum(resp_bytes)::BIGINT AS total_bytes
FROM requests JOIN address_texts USING (ip_text) GROUP BY ALL"""


def heavy_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific subnets with at least 1% of valid IPv4 requests."""
    return networks.heavy_hitter_subnets(read_logged_requests(spark, data_dir))


HEAVY_SUBNETS_SQL = f"""
WITH RECURSIVE levels AS (
    SELECT 36 AS bits, list_reduce(string_split(ip, '.')::BIGINT[], lambda a, b: a * 256 + b) AS prefix,
        count(*) AS total, count(*) AS own, (sum(count(*)) OVER ())::BIGINT AS n, false AS heavy
    FROM ({LOGGED_REQUESTS_SQL} SELECT ip FROM requests WHERE ip NOT LIKE '%:%') GROUP BY ip
    UNION ALL
    SELECT bits - 4, IF(bits = 36, prefix, prefix // 16) AS parent, sum(total)::BIGINT,
        sum(IF(heavy, 0, own))::BIGINT AS rest, n, 100 * rest >= n
    FROM levels WHERE bits > 8 GROUP BY bits, parent, n)
SELECT printf('%d.%d.%d.%d/%d', a >> 24, a >> 16 & 255, a >> 8 & 255, a & 255, bits) AS subnet,
    own AS own_hits, total AS total_hits
FROM (SELECT *, prefix << (32 - bits) AS a FROM levels WHERE heavy)"""


def visitor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each archived IP address to a connected component, linking addresses by shared logins."""
    return networks.visitor_components(read_archived_requests(spark, data_dir))


VISITOR_COMPONENTS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT ip, remote_user FROM request_archive WHERE remote_user NOT IN ('', '-')),
reached(ip, origin) AS (
    SELECT DISTINCT ip, ip FROM request_archive
    UNION
    SELECT other.ip, origin FROM reached JOIN uses USING (ip) JOIN uses AS other USING (remote_user)
    WHERE origin < other.ip),
members AS (SELECT ip, min(origin) AS group_ip FROM reached GROUP BY ip)
SELECT * FROM members JOIN (
    SELECT group_ip, count(DISTINCT ip) AS group_ips, count(DISTINCT remote_user) AS group_users
    FROM members LEFT JOIN uses USING (ip) GROUP BY ALL) USING (group_ip)"""


def blocklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build allow and deny rules from client labels and measure the new traffic each rule would apply to."""
    output_dir = create_scratch_dir(spark)
    blocklist.save_rules(
        blocklist.build_rules_from_labels(load_table(spark, data_dir, "client_labels")),
        output_dir,
    )
    return blocklist.evaluate_rule_impact(
        blocklist.read_rules(spark, output_dir),
        load_table(spark, data_dir, "access_lines"),
    )
