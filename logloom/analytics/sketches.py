"""Approximate aggregations using sketches whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import utc_date
from logloom.sources.scratch import materialize

# 2**15 registers or entries give distinct counts with a standard error of about 0.6%.
_LOG_SKETCH_SIZE = 15
# Partial sketches are first merged into this many salt buckets, so no single task merges them all.
_MERGE_SALT_BUCKETS = 64

# The probability of overestimating by more than N / 10,000 is below (10,000 / width) ** depth.
_COUNT_MIN_WIDTH = 2**15
_COUNT_MIN_DEPTH = 5


def approx_distinct_counts(requests: DataFrame) -> DataFrame:
    """Estimate distinct clients, user agents and URIs per server (``host``) and overall (``all``)."""
    columns = {"unique_ips": "ip", "unique_agents": "user_agent", "unique_uris": "uri"}
    hashed = requests.select(
        "host_id", *named_columns(**{n: f"xxhash64({c})" for n, c in columns.items()})
    )
    sketches = _group_by_salted_keys(hashed, ["host_id"]).agg(
        *named_columns(
            hits="count(*)",
            **{n: f"hll_sketch_agg({n}, {_LOG_SKETCH_SIZE})" for n in columns},
        )
    )
    estimates = named_columns(
        hits="coalesce(sum(hits), 0)",
        **{
            name: f"hll_sketch_estimate(hll_union_agg({name}, true))"
            for name in columns
        },
    )
    per_host = (
        sketches.groupBy("host_id").agg(*estimates).selectExpr("'host' AS scope", "*")
    )
    return per_host.union(sketches.agg(*estimates).selectExpr("'all'", "NULL", "*"))


def daily_client_sketches(requests: DataFrame) -> DataFrame:
    """Compute ``hits`` and a mergeable HyperLogLog sketch of ``clients`` per site and day."""
    hashed = requests.select(
        "site", *named_columns(utc_day=utc_date("ts"), client="xxhash64(ip)")
    )
    return (
        _group_by_salted_keys(hashed, ["site", "utc_day"])
        .agg(
            *named_columns(
                hits="count(*)", clients=f"hll_sketch_agg(client, {_LOG_SKETCH_SIZE})"
            )
        )
        .groupBy("site", "utc_day")
        .agg(*named_columns(hits="sum(hits)", clients="hll_union_agg(clients)"))
    )


def merge_client_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct clients from :func:`daily_client_sketches`."""

    def estimate_over_window(preceding_days: str) -> str:
        window_spec = f"PARTITION BY site ORDER BY unix_date(utc_day) RANGE {preceding_days} PRECEDING"
        return f"hll_sketch_estimate(hll_union_agg(clients) OVER ({window_spec}))"

    return extend(
        daily_sketches,
        unique_day="hll_sketch_estimate(clients)",
        unique_7d=estimate_over_window("6"),
        unique_to_date=estimate_over_window("UNBOUNDED"),
    ).drop("clients")


def heavy_hitter_clients(
    requests: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find clients with at least ``1 / share_denominator`` of the N requests, using a frequent-items sketch.

    Counts are never underestimated, and are overestimated by less than ``N / (2 * share_denominator)``.
    The result therefore includes every heavy hitter and no client with under half the required share.
    """
    max_items_tracked = 20 * share_denominator
    merged_sketch = f"approx_top_k_combine(sketch, {max_items_tracked})"
    # Grouping by a constant returns no rows for empty input, where a global combine would fail.
    return (
        _group_by_salted_keys(requests.select("ip"), [])
        .agg(
            *named_columns(
                hits="count(*)",
                sketch=f"approx_top_k_accumulate(ip, {max_items_tracked})",
            )
        )
        .groupBy(F.lit(True))
        .agg(
            *named_columns(
                total="sum(hits)",
                leaders=f"approx_top_k_estimate({merged_sketch}, {2 * share_denominator})",
            )
        )
        .selectExpr(
            "inline(leaders) AS (ip, estimated_hits)", "total AS total_requests"
        )
        .filter(f"estimated_hits * {share_denominator} >= total_requests")
    )


def size_quantiles(requests: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 of non-null response sizes per site and day, within ``1 / accuracy`` in rank."""
    return (
        requests.filter("resp_bytes IS NOT NULL")
        .groupBy("site", *named_columns(utc_day=utc_date("ts")))
        .agg(
            *named_columns(
                sized_hits="count(*)",
                quantiles=f"percentile_approx(resp_bytes, array(0.5D, 0.95D, 0.99D), {accuracy})",
                max_bytes="max(resp_bytes)",
            )
        )
        .select(
            "site",
            "utc_day",
            "sized_hits",
            *named_columns(
                p50_bytes="quantiles[0]",
                p95_bytes="quantiles[1]",
                p99_bytes="quantiles[2]",
            ),
            "max_bytes",
        )
    )


def site_overlap(requests: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of clients for each pair of sites.

    Avoids a client-level self-join: each site is aggregated to one theta sketch, and only those are joined.
    """
    hashed = requests.filter("site IS NOT NULL").selectExpr(
        "site", "xxhash64(ip) AS client"
    )
    sketches = (
        _group_by_salted_keys(hashed, ["site"])
        .agg(*named_columns(clients=f"theta_sketch_agg(client, {_LOG_SKETCH_SIZE})"))
        .groupBy("site")
        .agg(*named_columns(clients=f"theta_union_agg(clients, {_LOG_SKETCH_SIZE})"))
    )
    sites = materialize(extend(sketches, number="row_number() OVER (ORDER BY site)"))
    sites_b = sites.filter("number > 1").selectExpr(
        "site AS site_b",
        "clients AS clients_b",
        "explode(sequence(1, number - 1)) AS number",
    )
    union_size = (
        f"theta_sketch_estimate(theta_union(clients, clients_b, {_LOG_SKETCH_SIZE}))"
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(clients, clients_b))"
    return sites_b.join(sites, "number").selectExpr(
        "site AS site_a",
        "site_b",
        f"{union_size} AS either_ips",
        f"least({intersection_size}, either_ips) AS shared_ips",
    )


def build_count_min_sketch(df: DataFrame, key: str) -> DataFrame:
    """Build a count-min sketch of a column as a ``(cell, hits)`` table of at most 163,840 rows.

    Sketches of several tables can be merged by summing ``hits`` per ``cell``.
    """
    cells = ", ".join(
        _count_min_cell(key, hash_index) for hash_index in range(_COUNT_MIN_DEPTH)
    )
    return (
        df.selectExpr(f"explode(array({cells})) AS cell")
        .groupBy("cell")
        .agg(*named_columns(hits="count(*)"))
    )


def query_count_min_sketch(
    sketch: DataFrame, keys_df: DataFrame, key: str
) -> DataFrame:
    """Add ``estimated_hits`` (never an underestimate) and the exact ``total_requests`` to ``keys_df``."""
    # The sketch has at most width * depth rows, so it is always safe to broadcast.
    cells = F.broadcast(sketch.toDF("_cell", "_hits"))
    estimates = extend(keys_df, estimated_hits="bigint(NULL)")
    for hash_index in range(_COUNT_MIN_DEPTH):
        estimates = (
            estimates.join(
                cells, F.expr(f"_cell = {_count_min_cell(key, hash_index)}"), "left"
            )
            .withColumn(
                "estimated_hits", F.expr("least(estimated_hits, coalesce(_hits, 0))")
            )
            .drop("_cell", "_hits")
        )
    total = (
        sketch.filter(f"cell < {_COUNT_MIN_WIDTH}")
        .selectExpr("coalesce(sum(hits), 0)")
        .scalar()
    )
    return estimates.withColumn("total_requests", total)


def _count_min_cell(key: str, hash_index: int) -> str:
    return f"({hash_index * _COUNT_MIN_WIDTH} + pmod(xxhash64({hash_index}, {key}), {_COUNT_MIN_WIDTH}))"


def _group_by_salted_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return extend(
        df, lane=f"pmod(spark_partition_id(), {_MERGE_SALT_BUCKETS})"
    ).groupBy(*keys, "lane")
