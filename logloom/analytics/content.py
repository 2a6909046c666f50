"""Content analyses: top field values, path statistics, referrers and broken links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.numbers import ANY_ERROR
from logloom.functions.sql import extend, named_columns
from logloom.functions.times import utc_date
from logloom.functions.urls import (
    ASSET_PREFIX,
    DOWNLOAD_PREFIX,
    has_path_prefix,
    referrer_host,
    referrer_path,
    request_path,
)
from logloom.operators.frequencies import count_hits_by
from logloom.operators.joins import null_safe_join, with_share
from logloom.operators.percentiles import percentiles_from_counts
from logloom.operators.ranking import validate_limit, top_per_group
from logloom.sources.scratch import materialize

REQUEST_FIELDS = ("method", "uri", "protocol", "remote_user", "referrer", "user_agent")

_TRAFFIC_AGGREGATES = {"hits": "count(*)", "unique_ips": "count(DISTINCT ip)"}


def top_request_fields(
    requests: DataFrame, top_n: int = 10, fields: Sequence[str] = REQUEST_FIELDS
) -> DataFrame:
    """Return the most frequent values of each column in ``fields``, with their share of its non-null values."""
    values = requests.unpivot([], list(fields), "dimension", "hit_key").filter(
        "hit_key IS NOT NULL"
    )
    counts = count_hits_by(values, "dimension", "hit_key")
    top_values = top_per_group(counts, top_n, ["dimension"], ["-hits", "hit_key"])
    shares = with_share(top_values, "hits", ["dimension"], whole=counts)
    return shares.select("dimension", "rank", "hit_key", "hits", "share")


def top_paths_by_day(requests: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top paths per site and day, with their previous day's rank even if it was outside the top N.

    The previous rank is the number of paths that ranked at least as high on that day. Counting these for
    only the top paths avoids sorting all paths of a site and day in a single task.
    """
    validate_limit(top_n)
    day_keys = ["site", "utc_day"]
    keyed_df = extend(requests, utc_day=utc_date("ts"), path=request_path("uri"))
    counts = materialize(
        keyed_df.groupBy(*day_keys, "path").agg(*named_columns(**_TRAFFIC_AGGREGATES))
    )
    top_paths = materialize(top_per_group(counts, top_n, day_keys, ["-hits", "path"]))

    previous_counts = counts.selectExpr(
        "site", "date_add(utc_day, 1) AS utc_day", "path", "hits"
    )
    top_path_previous_counts = null_safe_join(
        previous_counts, top_paths.select(*day_keys, "path"), [*day_keys, "path"]
    )
    previous_ranks = (
        null_safe_join(
            previous_counts.toDF(*day_keys, "rival", "rival_hits"),
            top_path_previous_counts,
            day_keys,
        )
        .filter("rival_hits > hits OR rival_hits = hits AND rival <= path")
        .groupBy(*day_keys, "path")
        .agg(*named_columns(previous_rank="int(count(*))"))
    )
    ranked_df = null_safe_join(top_paths, previous_ranks, [*day_keys, "path"], "left")
    return ranked_df.select(
        *day_keys, "rank", "path", "hits", "unique_ips", "previous_rank"
    )


def path_statistics(requests: DataFrame) -> DataFrame:
    """Return traffic, errors, cache hits (304s) and the exact median and p95 response size per site and path."""
    page_keys = ["site", "path"]
    keyed_df = extend(requests, path=request_path("uri"))
    # Grouping sets compute the per-client and per-size counts in a single scan.
    counts = materialize(
        keyed_df.groupingSets(
            [[*page_keys, "ip"], [*page_keys, "resp_bytes"]],
            *page_keys,
            "ip",
            "resp_bytes",
        ).agg(
            *named_columns(
                by_size="grouping(ip) = 1",
                copies="count(*)",
                errors=f"count_if({ANY_ERROR})",
                not_modified="count_if(status = 304)",
            )
        )
    )
    totals = counts.groupBy(*page_keys).agg(
        *named_columns(
            hits="sum(IF(by_size, copies, 0))",
            unique_ips="count(ip)",
            errors="sum(IF(by_size, errors, 0))",
            not_modified="sum(IF(by_size, not_modified, 0))",
            total_bytes="coalesce(sum(resp_bytes * copies), 0)",
        )
    )
    size_counts = counts.filter("resp_bytes IS NOT NULL").selectExpr(
        *page_keys, "resp_bytes AS amount", "copies"
    )
    return null_safe_join(
        totals,
        percentiles_from_counts(size_counts, page_keys, median_bytes=50, p95_bytes=95),
        page_keys,
        "left",
    )


def referrer_sources(requests: DataFrame) -> DataFrame:
    """Aggregate each site's traffic by source: ``(direct)``, ``(internal)``, a referrer host or ``(other)``."""
    classified_df = extend(
        requests,
        _host=referrer_host("referrer"),
        source="""CASE WHEN coalesce(referrer, '') IN ('', '-') THEN '(direct)'
                       WHEN _host = site THEN '(internal)' ELSE coalesce(_host, '(other)') END""",
    )
    # The per-source counts and the per-site totals both reuse this shuffle.
    per_client = count_hits_by(classified_df, "site", "source", "ip")
    per_source = per_client.groupBy("site", "source").agg(
        *named_columns(hits="sum(hits)", unique_ips="count(*)")
    )
    return with_share(per_source, "hits", ["site"], whole=per_client)


def broken_links(requests: DataFrame) -> DataFrame:
    """Return links to missing pages (404 or 410), each with its referring page."""
    not_found_df = extend(
        requests.filter("status IN (404, 410)"), host=referrer_host("referrer")
    )
    link_columns = named_columns(
        path=request_path("uri"),
        referrer_page=f"concat(host, {referrer_path('referrer')})",
        is_internal="host <=> site",
    )
    return (
        not_found_df.filter("host IS NOT NULL")
        .groupBy("site", *link_columns)
        .agg(
            *named_columns(**_TRAFFIC_AGGREGATES, first_ts="min(ts)", last_ts="max(ts)")
        )
    )


def hotlinking_hosts(requests: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return external hosts (not in ``hosts``) that hotlink a site's assets or downloads, with the bandwidth used."""
    file_requests = extend(
        requests.filter(has_path_prefix("uri", ASSET_PREFIX, DOWNLOAD_PREFIX)),
        referrer_host=referrer_host("referrer"),
        path=request_path("uri"),
    )
    per_path = (
        file_requests.filter("referrer_host IS NOT NULL")
        .groupBy("site", "referrer_host", "path")
        .agg(*named_columns(hits="count(*)", bytes="coalesce(sum(resp_bytes), 0)"))
    )
    return (
        per_path.join(
            hosts.selectExpr("site AS referrer_host"), "referrer_host", "left_anti"
        )
        .groupBy("site", "referrer_host")
        .agg(
            *named_columns(
                hits="sum(hits)",
                total_bytes="sum(bytes)",
                unique_paths="count(*)",
                costliest_path="min(struct(-bytes, path)).path",
            )
        )
    )
