"""Shared query inputs, as DataFrames and as DuckDB CTEs."""

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.joins import with_site
from logloom.operators.parsing import valid_requests
from logloom.sources.tables import load_table


def read_logged_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of ``access_lines`` as typed requests, including duplicates."""
    return valid_requests(load_table(spark, data_dir, "access_lines"))


def read_archived_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed requests from ``request_archive``."""
    return load_table(spark, data_dir, "request_archive")


def read_site_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived requests, enriched with each server's ``site``."""
    return with_site(
        read_archived_requests(spark, data_dir),
        load_table(spark, data_dir, "web_hosts"),
    )


def offset_sql(offset: str, separator: str) -> str:
    """Build a DuckDB expression that formats a UTC offset given in minutes, e.g. as ``-03:30``."""
    sign = f"IF({offset} < 0, '-', '+')"
    return f"printf('%s%02d{separator}%02d', {sign}, abs({offset}) // 60, abs({offset}) % 60)"


def rfc3339_sql(local_ts: str, offset: str = "utc_offset_min") -> str:
    """Build a DuckDB expression that formats a local timestamp and its UTC offset as RFC 3339."""
    suffix = f"IF({offset} = 0, 'Z', {offset_sql(offset, ':')})"
    return f"(strftime({local_ts}, '%Y-%m-%dT%H:%M:%S') || {suffix})"


_IPV4_PATTERN = (
    r"((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
)


def parse_lines_sql(table_name: str) -> str:
    """Build DuckDB CTEs that tokenize and validate a table of log lines.

    The output CTEs are ``addresses`` (one row per raw IP string), ``fields`` (each field parsed
    independently), ``judged`` (with the reject reason), ``requests`` (the valid lines) and ``clean_requests``.
    """
    return rf"""
tokenized AS (
    SELECT *, list_filter(string_split(coalesce(raw_line, ''), ' '), lambda x: x != '') AS t,
        coalesce(t[1], '') AS ip_text
    FROM {table_name}),
address_groups AS (
    SELECT ip_text, split_part(ip_text, '%', 1) AS bare, ip_text[length(bare) + 1:] AS zone_id,
        string_split(bare, ':')[-1] AS tail, try_cast(string_split(tail, '.') AS INT[]) AS o,
        IF(regexp_full_match(tail, '{_IPV4_PATTERN}'),
           left(bare, length(bare) - length(tail)) || printf('%x%02x:%x%02x', o[1], o[2], o[3], o[4]),
           bare) AS in_hex,
        string_split(in_hex, '::') AS halves,
        coalesce(string_split(nullif(halves[1], ''), ':'), []) AS front,
        coalesce(string_split(nullif(halves[2], ''), ':'), []) AS back,
        8 - len(front) - len(back) AS omitted,
        front || repeat(['0'], greatest(omitted, 0)) || back AS written,
        zone_id != '%' AND (len(halves) = 1 AND omitted = 0 OR len(halves) = 2 AND omitted > 0)
            AND list_bool_and([regexp_full_match(x, '[0-9a-fA-F]{{1,4}}') FOR x IN written]) AS is_v6
    FROM (SELECT DISTINCT ip_text FROM tokenized)),
address_texts AS (
    SELECT ip_text, zone_id, is_v6, [try_cast('0x' || x AS INT) FOR x IN written] AS g,
        ':' || array_to_string([printf('%x', x) FOR x IN g], ':') || ':' AS spelled
    FROM address_groups),
addresses AS (
    SELECT ip_text,
        list_max([':' || repeat('0:', n) FOR n IN range(2, 9)
                  IF contains(spelled, ':' || repeat('0:', n))]) AS zeros,
        CASE WHEN regexp_full_match(ip_text, '{_IPV4_PATTERN}') THEN 4 WHEN is_v6 THEN 6 END AS family,
        CASE WHEN family = 4 THEN ip_text WHEN family = 6 THEN CASE
            WHEN g[:6] = [0, 0, 0, 0, 0, 65535]
                THEN printf('::ffff:%d.%d.%d.%d', g[7] // 256, g[7] % 256, g[8] // 256, g[8] % 256)
            WHEN zeros IS NULL THEN trim(spelled, ':')
            ELSE trim(spelled[:instr(spelled, zeros)], ':') || '::'
                || trim(spelled[instr(spelled, zeros) + length(zeros):], ':') END || zone_id END AS ip
    FROM address_texts),
fields AS (
    SELECT tokenized.*, ip, trim(concat(t[4], ' ', t[5]), '[]') AS stamp,
        IF(regexp_full_match(stamp, '\d\d/[A-Za-z]{{3}}/\d{{4}}:([01]?\d|2[0-3])(:[0-5]\d){{2}}'
                || ' [+-]\d\d[0-5]\d') AND stamp[-4:] <= '1800',
           try_strptime(stamp[:-7], '%d/%b/%Y:%H:%M:%S'), NULL) AS ts_local,
        IF(ts_local IS NULL, NULL, IF(stamp[-5] = '-', -1, 1)
            * (try_cast(stamp[-4:-3] AS INT) * 60 + try_cast(stamp[-2:] AS INT))) AS utc_offset_min,
        timezone('UTC', ts_local - to_minutes(utc_offset_min)) AS ts,
        IF(regexp_full_match(t[9], '\d+'), try_cast(t[9] AS USMALLINT)::INT, NULL) AS status,
        IF(regexp_full_match(t[10], '\d+'), try_cast(t[10] AS UINTEGER)::BIGINT, NULL) AS resp_bytes
    FROM tokenized JOIN addresses USING (ip_text)),
judged AS (
    SELECT *, CASE
        WHEN len(t) = 0 THEN 'empty_line' WHEN ip IS NULL THEN 'bad_ip'
        WHEN len(t) < 3 THEN 'missing_user' WHEN ts IS NULL THEN 'bad_date'
        WHEN len(t) < 6 THEN 'missing_method' WHEN len(t) < 7 THEN 'missing_uri'
        WHEN len(t) < 8 THEN 'missing_protocol' WHEN status IS NULL THEN 'bad_status'
        WHEN resp_bytes IS NULL THEN 'bad_bytes' WHEN len(t) < 11 THEN 'missing_referrer'
        WHEN len(t) < 12 THEN 'missing_user_agent' END AS reject_reason
    FROM fields),
requests AS (
    SELECT *, t[3] AS remote_user, t[6] AS method, t[7] AS uri, t[8] AS protocol,
        t[11] AS referrer, t[12] AS user_agent
    FROM judged WHERE reject_reason IS NULL),
clean_requests AS (
    SELECT * REPLACE (
        regexp_replace(method, '^"', '') AS method,
        regexp_replace(protocol, '"$', '') AS protocol,
        regexp_replace(regexp_replace(referrer, '^"', ''), '"$', '') AS referrer,
        IF(user_agent[1] = '"',
           regexp_extract(raw_line, '^ *(?:[^ ]+ +){{11}}"([^"]*?)(?:"|\r?$)', 1),
           regexp_replace(user_agent, '\r$', '')) AS user_agent)
    FROM requests)"""


LOGGED_REQUESTS_SQL = "WITH" + parse_lines_sql("access_lines")

SITE_REQUESTS_SQL = """
WITH RECURSIVE archive AS (
    SELECT request_archive.*, site, timezone('UTC', ts)::DATE AS utc_day,
        timezone('UTC', ts) + to_minutes(utc_offset_min) AS ts_local, epoch(ts)::BIGINT AS sec,
        regexp_extract(uri, '^[^?#]*') AS path, site || path AS page,
        regexp_extract(referrer, '^[hH][tT][tT][pP][sS]?://([^/?#]+)([^?#]*)', ['host', 'rest']) AS url,
        translate(nullif(url['host'], ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS referrer_host,
        referrer_host || IF(url['rest'] = '', '/', url['rest']) AS referrer_page
    FROM request_archive LEFT JOIN web_hosts USING (host_id)),
page_views AS (
    SELECT * FROM archive
    WHERE site IS NOT NULL AND path[1] = '/' AND NOT regexp_matches(path, '^/(static|files|svc)/'))"""
