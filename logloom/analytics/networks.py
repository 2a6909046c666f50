"""Traffic aggregation by subnet and grouping of related IP addresses."""

from pyspark.sql import DataFrame

from logloom.functions import addresses
from logloom.functions.sql import extend, literals, named_columns
from logloom.operators.frequencies import count_hits_by
from logloom.operators.graphs import connected_components
from logloom.operators.joins import null_safe_join
from logloom.sources.scratch import materialize

_PREFIX_LENGTHS = range(32, 7, -4)


def hits_by_subnet(requests: DataFrame) -> DataFrame:
    """Aggregate requests, clients and bytes per /24 or /48 subnet, to reveal traffic spread across nearby IPs."""
    clients = requests.groupBy("ip").agg(
        *named_columns(hits="count(*)", bytes="sum(resp_bytes)")
    )
    return (
        extend(clients, **addresses.address_parts("ip"), subnet=addresses.subnet("ip"))
        .groupBy("subnet")
        .agg(
            *named_columns(
                hits="sum(hits)",
                unique_ips="count(*)",
                total_bytes="coalesce(sum(bytes), 0)",
            )
        )
    )


def heavy_hitter_subnets(requests: DataFrame, one_in: int = 100) -> DataFrame:
    """Find hierarchical heavy hitters: the most specific subnets with at least ``1 / one_in`` of IPv4 requests.

    A subnet's ``own_hits`` exclude the heavy hitters nested inside it, so their traffic is not counted twice.
    Only subnets whose total meets the threshold are candidates, and there are at most ``one_in`` per prefix
    length. This small list is collected into a single row and evaluated longest prefix first.
    """
    ip_counts = extend(
        count_hits_by(requests, "ip"),
        number=f"IF({addresses.is_ipv6('ip')}, NULL, {addresses.ipv4_to_int('ip')})",
    )
    subnet_counts = (
        ip_counts.selectExpr(
            "number", "hits", f"explode(array({literals(_PREFIX_LENGTHS)})) AS bits"
        )
        .groupBy("bits", *named_columns(prefix="shiftright(number, 32 - bits)"))
        .agg(*named_columns(total="sum(IF(number IS NULL, 0, hits))"))
    )
    total_ipv4_hits = subnet_counts.selectExpr("sum(IF(bits = 32, total, 0))").scalar()
    candidates = (
        subnet_counts.withColumn("everything", total_ipv4_hits)
        .filter(f"total > 0 AND {one_in} * total >= everything")
        .selectExpr(
            "sort_array(collect_list(struct(bits, prefix, total, everything)), false) AS nets"
        )
    )
    is_descendant = "shiftright(listed.prefix, listed.bits - net.bits) = net.prefix"
    residual_hits = f"aggregate(heavy, net.total, (rest, listed) -> rest - IF({is_descendant}, listed.own, 0))"
    heavy_hitters_expr = f"""aggregate(
        nets,
        CAST(array() AS ARRAY<STRUCT<bits INT, prefix BIGINT, total BIGINT, own BIGINT>>),
        (heavy, net) -> IF({one_in} * {residual_hits} >= net.everything,
                           array_append(heavy, struct(net.bits, net.prefix, net.total, {residual_hits} AS own)),
                           heavy))"""
    network_address = addresses.int_to_ipv4("shiftleft(prefix, 32 - bits)")
    return candidates.selectExpr(f"inline({heavy_hitters_expr})").select(
        *named_columns(
            subnet=f"{network_address} || '/' || string(bits)",
            own_hits="own",
            total_hits="total",
        )
    )


def visitor_components(requests: DataFrame) -> DataFrame:
    """Group IP addresses into connected components, linked transitively by shared logins.

    Each component is identified by its smallest IP. A login's IPs are linked only to its smallest IP,
    so the number of edges per login is linear in its IPs rather than quadratic.
    """
    login_expr = "IF(remote_user IN ('', '-'), NULL, remote_user)"
    ip_logins = materialize(
        requests.select("ip", *named_columns(login=login_expr)).distinct()
    )
    authenticated_df = ip_logins.filter("login IS NOT NULL")
    min_ip_per_login = authenticated_df.groupBy("login").agg(
        *named_columns(anchor="min(ip)")
    )
    edges = null_safe_join(authenticated_df, min_ip_per_login, ["login"]).selectExpr(
        "ip AS src", "anchor AS dst"
    )
    components = connected_components(edges).withColumnRenamed("node", "ip")

    clients = (
        ip_logins.selectExpr("ip", "0 AS logins")
        .union(min_ip_per_login.selectExpr("anchor", "1"))
        .groupBy("ip")
        .agg(*named_columns(logins="sum(logins)"))
    )
    members = materialize(
        clients.join(components, "ip", "left").selectExpr(
            "ip", "logins", "coalesce(component, ip) AS component"
        )
    )
    component_stats = members.groupBy("component").agg(
        *named_columns(
            group_ip="min(ip)", group_ips="count(*)", group_users="sum(logins)"
        )
    )
    return null_safe_join(members, component_stats, ["component"]).drop(
        "logins", "component"
    )
