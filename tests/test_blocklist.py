"""Tests for blocklist rules and their dry-run evaluation, checked against Python's ``ipaddress``."""

from ipaddress import ip_address, ip_network

import pytest

from logloom.jobs.blocklist import (
    read_rules,
    evaluate_rule_impact,
    build_rules_from_labels,
    save_rules,
)
from logloom.plans.inputs import read_logged_requests
from logloom.plans.networks import blocklist_impact
from logloom.sources.tables import load_table
from tests.builders import make_df, make_lines_df, log_line, collect_sorted


def to_cidr(ip: str, prefix_length: int) -> str:
    return str(
        ip_network((ip_address(ip.partition("%")[0]), prefix_length), strict=False)
    )


def test_each_line_matches_longest_prefix_rule(spark, any_dir):
    rules = {"0.0.0.0/0": "allow", "::/0": "allow"}
    for ip, is_bot, _ in collect_sorted(
        load_table(spark, any_dir, "client_labels").dropna()
    ):
        address = ip_address(ip)
        subnet_prefix = (
            24 if address.version == 4 else 120 if address.ipv4_mapped else 64
        )
        rules[to_cidr(ip, subnet_prefix if is_bot else address.max_prefixlen)] = (
            "deny" if is_bot else "allow"
        )
    matches_by_network = {network: [] for network in rules}
    lines_df = read_logged_requests(spark, any_dir).select(
        "line_id", "ip", "remote_user", "resp_bytes"
    )
    for _, ip, user, size in set(collect_sorted(lines_df)):
        networks = (
            to_cidr(ip, length)
            for length in ((128, 120, 64, 0) if ":" in ip else (32, 24, 0))
        )
        matches_by_network[next(filter(rules.get, networks))].append(
            (ip, user != "-", size)
        )
    assert collect_sorted(blocklist_impact(spark, any_dir)) == [
        (
            network,
            rules[network],
            len(rows),
            len({row[0] for row in rows}),
            *(sum(row[n] for row in rows) for n in (1, 2)),
        )
        for network, rows in sorted(matches_by_network.items())
    ]


def test_labels_produce_canonical_networks_and_save_overwrites_rules(spark, tmp_path):
    bot_ips = [
        "10.0.0.1",
        "10.0.0.2",
        "::FFFF:a00:105",
        "FE80:0:0:0:0:0:0:1%eth0",
        "no address",
    ]
    labels = [
        *((ip, True, False) for ip in bot_ips),
        ("::1%lo", False, True),
        ("10.9.9.9", None, False),
    ]
    for batch in ([("10.7.7.7", True, False)], labels):
        save_rules(
            build_rules_from_labels(make_df(spark, "client_labels", batch)),
            tmp_path / "rules",
        )
    assert dict(collect_sorted(read_rules(spark, tmp_path / "rules"))) == {
        **dict.fromkeys(["10.0.0.0/24", "::ffff:10.0.1.0/120", "fe80::/64"], "deny"),
        **dict.fromkeys(["::1/128", "0.0.0.0/0", "::/0"], "allow"),
    }


def test_edited_rules_support_nested_networks_of_any_prefix_length(spark, tmp_path):
    rule_lines = [
        "10.0.0.0/7,deny",
        "10.0.0.0/13,allow",
        "10.0.0.9/31,deny",
        "10.0.0.8/31,allow",
        "::/1,deny",
    ]
    (tmp_path / "rules.csv").write_text(
        "\n".join(["network,action", "# a comment", *rule_lines])
    )
    client_ips = [
        "11.255.0.1",
        "10.7.255.255",
        "10.8.0.0",
        "10.0.0.8",
        "::ffff:10.0.0.8",
        "12.0.0.0",
    ]
    impact_df = evaluate_rule_impact(
        read_rules(spark, tmp_path / "rules.csv"),
        make_lines_df(spark, map(log_line, client_ips)),
    )
    assert {
        f"{network},{action}": hits
        for network, action, hits, *_ in collect_sorted(impact_df)
    } == dict(zip(rule_lines, (2, 1, 1, 0, 1), strict=True))


@pytest.mark.parametrize(
    "rule",
    [("10.0.0.0/33", "deny"), ("10.0.0.0", "deny"), ("::/0", "block"), ("::/0", None)],
)
def test_malformed_rule_raises(spark, rule):
    with pytest.raises(ValueError, match=rule[0]):
        evaluate_rule_impact(
            make_df(spark, "network STRING, action STRING", [rule]),
            make_lines_df(spark, []),
        )
