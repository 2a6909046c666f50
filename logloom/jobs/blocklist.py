"""Network allow/deny rules and a dry run of them against logged traffic.

Rules are stored as CSV with the header ``network,action``, so they can be edited before deployment.
"""

from os import fspath

from pyspark.sql import DataFrame, SparkSession

from logloom.functions import addresses
from logloom.functions.numbers import parse_unsigned
from logloom.functions.sql import extend, literals, named_columns
from logloom.operators.joins import null_safe_join
from logloom.operators.parsing import valid_requests, with_canonical_ip
from logloom.sources.filesystem import Location
from logloom.sources.outputs import overwrite_output
from logloom.sources.scratch import materialize_and_measure

_IPV4_MAPPED_PREFIX_BITS = "0" * 80 + "1" * 16
_IS_VALID_RULE = "prefix IS NOT NULL AND action IN ('allow', 'deny')"


def build_rules_from_labels(labels: DataFrame) -> DataFrame:
    """``(network, action)``: deny each bot's neighbourhood, allow each person, and allow everyone else.

    A neighbourhood is a /24, the /120 of an IPv4-mapped address, or else a /64. Undecided verdicts and
    text that is no address give no rule.
    """
    labeled_df = with_canonical_ip(labels.filter("is_bot IS NOT NULL"), "ip").filter(
        "ip IS NOT NULL"
    )
    bot_prefix_length = f"CASE WHEN family = 4 THEN 24 WHEN startswith(_bits, '{_IPV4_MAPPED_PREFIX_BITS}') THEN 120 ELSE 64 END"
    networks_df = extend(
        labeled_df,
        **addresses.address_parts("ip"),
        _bits=addresses.address_bits("ip"),
        length=f"IF(is_bot, {bot_prefix_length}, length(_bits))",
        first_bits="rpad(left(_bits, length), length(_bits), '0')",
    )
    distinct_df = networks_df.select("first_bits", "length", "is_bot").distinct()
    rules = with_canonical_ip(
        extend(distinct_df, first=addresses.from_bits("first_bits")), "first"
    ).selectExpr(
        "concat(ip, '/', string(length)) AS network",
        "IF(is_bot, 'deny', 'allow') AS action",
    )
    return rules.union(
        labels.sparkSession.sql("VALUES ('0.0.0.0/0', 'allow'), ('::/0', 'allow')")
    )


def save_rules(rules: DataFrame, output: Location) -> None:
    """Write rules as CSV, overwriting any existing output."""
    overwrite_output(
        rules.select("network", "action").hint("rebalance"),
        output,
        "csv",
        header="true",
    )


def read_rules(spark: SparkSession, path: Location) -> DataFrame:
    """Read saved or hand-edited rules from a CSV file or directory."""
    return spark.read.csv(
        fspath(path), "network STRING, action STRING", header=True, comment="#"
    )


def evaluate_rule_impact(rules: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate the requests, clients, signed-in requests and bytes per rule, with zeros for unused rules.

    Each valid line is counted once, using longest-prefix matching on its address; networks may be nested
    to any depth. IPv4-mapped addresses match only IPv6 networks. If two rules have the same network,
    ``deny`` takes precedence. Unmatched lines are ignored, and a malformed rule raises ``ValueError``.
    """
    rules, rule_stats = materialize_and_measure(
        _with_network_prefix(rules.select("network", "action").distinct()),
        lengths="collect_set(length(prefix))",
        malformed=f"max(IF({_IS_VALID_RULE}, NULL, concat_ws(',', network, action)))",
    )
    if rule_stats["malformed"] is not None:
        raise ValueError(f"not a rule: {rule_stats['malformed']}")

    requests_df = valid_requests(lines).selectExpr(
        "line_id", "ip", "remote_user != '-' AS signed_in", "resp_bytes"
    )
    clients_df = extend(
        requests_df.distinct()
        .groupBy("ip")
        .agg(
            *named_columns(
                hits="count(*)",
                signed_in="count_if(signed_in)",
                bytes="sum(resp_bytes)",
            )
        ),
        **addresses.address_parts("ip"),
        bits=_address_match_key("ip"),
    )
    # Explode each client into one join key per distinct rule prefix length, of which there are at most 129.
    prefixes = f"transform(array({literals([0, *rule_stats['lengths']])}), length -> left(bits, length))"
    candidates_df = clients_df.selectExpr(
        "ip",
        "hits",
        "signed_in",
        "bytes",
        f"explode(array_distinct({prefixes})) AS prefix",
    )
    matched_df = (
        null_safe_join(candidates_df, rules, ["prefix"])
        .groupBy("ip", "hits", "signed_in", "bytes")
        .agg(*named_columns(rule="max(struct(length(prefix), action, network))"))
        .selectExpr(
            "rule.network", "rule.action", "hits", "1L AS clients", "signed_in", "bytes"
        )
    )
    return (
        matched_df.union(rules.selectExpr("network", "action", "0", "0", "0", "0"))
        .groupBy("network", "action")
        .agg(
            *named_columns(
                hits="sum(hits)",
                unique_ips="sum(clients)",
                signed_in_hits="sum(signed_in)",
                total_bytes="sum(bytes)",
            )
        )
    )


def _with_network_prefix(rules: DataFrame) -> DataFrame:
    """Add the :func:`_address_match_key` ``prefix`` shared by all addresses in ``network``, or null if invalid."""
    parsed_df = extend(
        rules,
        first="regexp_extract(network, '^(.*)/', 1)",
        length=parse_unsigned("substring_index(network, '/', -1)", 8),
    )
    return extend(
        with_canonical_ip(parsed_df, "first"),
        **addresses.address_parts("ip"),
        _bits=_address_match_key("ip"),
        prefix="IF(length < length(_bits), left(_bits, int(length) + 1), NULL)",
    ).select("network", "action", "prefix")


def _address_match_key(address: str) -> str:
    return f"concat(IF({addresses.is_ipv6(address)}, '6', '4'), {addresses.address_bits(address)})"
