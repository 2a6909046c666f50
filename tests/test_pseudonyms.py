"""Tests for pseudonymization against a plain Python reference. Secrets, logins and addresses are synthetic."""

import hmac
from collections import Counter
from ipaddress import ip_address
from itertools import combinations
from random import Random

import pytest

from logloom.jobs.pseudonymize import pseudonymize, write_pseudonymized
from tests.builders import make_df, make_request_row, collect_sorted


def reference_pseudonym(ip: str, secret: str) -> str:
    base_ip, separator, zone = ip.partition("%")
    address = ip_address(base_ip)
    bits = f"{address:b}"
    output_bits = []
    for i, bit in enumerate(bits):
        digest = hmac.digest(
            secret.encode(),
            f"address {len(bits)} {bits[: i - i % 8]}".encode(),
            "sha256",
        ).hex()
        node = int("1" + bits[i - i % 8 : i], 2)
        in_mapped_prefix = i < 96 and getattr(address, "ipv4_mapped", None) is not None
        output_bits.append(
            bit
            if in_mapped_prefix
            else str(int(bit) ^ int(digest[node // 4], 16) >> node % 4 & 1)
        )
    result = type(address)(int("".join(output_bits), 2))
    mapped = getattr(result, "ipv4_mapped", None)
    return (str(result) if mapped is None else f"::ffff:{mapped}") + separator + zone


def pseudonymize_addresses(spark, addresses: list[str], secret: str) -> list[str]:
    requests = make_df(
        spark,
        "request_archive",
        [make_request_row(n, ip=ip) for n, ip in enumerate(addresses)],
    )
    return [
        ip
        for _, ip in collect_sorted(
            pseudonymize(requests, secret).select("request_id", "ip")
        )
    ]


@pytest.mark.parametrize("secret", ["it's ${secret}", "é" * 40])
def test_ip_pseudonyms_preserve_family_and_zone_and_match_reference(spark, secret):
    addresses = [
        "0.0.0.0",
        "255.255.255.255",
        "10.1.2.3",
        "::ffff:10.1.2.3",
        "::",
        "2001:DB8::1",
        "fe80::1%Eth:0.1",
    ]
    assert pseudonymize_addresses(spark, [*addresses, "10.1.2", ""], secret) == [
        *(reference_pseudonym(address, secret) for address in addresses),
        None,
        None,
    ]


def test_ip_pseudonyms_are_prefix_preserving_and_not_a_fixed_xor_mask(spark):
    rng = Random(0)
    host_bits_by_network = {"10.0.0.0": 24, "::ffff:10.0.0.0": 24, "2001:db8::": 96}
    families = [
        [
            ip_address(network) + rng.getrandbits(rng.randint(6, host_bits))
            for _ in range(100)
        ]
        for network, host_bits in host_bits_by_network.items()
    ]
    pseudonyms = iter(
        pseudonymize_addresses(
            spark,
            [str(address) for family in families for address in family],
            "made-up",
        )
    )
    for family in families:
        pairs = [
            (int(address), int(ip_address(next(pseudonyms)))) for address in family
        ]
        assert all(
            (a ^ b).bit_length() == (x ^ y).bit_length()
            for (a, x), (b, y) in combinations(pairs, 2)
        )
        assert (
            max(
                Counter(
                    original ^ pseudonym for original, pseudonym in set(pairs)
                ).values()
            )
            < 10
        )


def test_write_pseudonymized_hashes_logins_strips_query_strings_and_keeps_other_columns(
    spark, tmp_path
):
    logins = [None, "", "-", "annelise", "Annelise", " annelise"]
    rows = [
        make_request_row(
            request_id, remote_user=login, uri="/a#b?token=1", referrer=login and "x?y"
        )
        for request_id, login in enumerate(logins)
    ]
    requests = make_df(spark, "request_archive", rows)
    result = write_pseudonymized(requests, "made-up", tmp_path)
    digests = [
        hmac.digest(b"made-up", f"login {name}".encode(), "sha256").hex()[:32]
        for name in logins[3:]
    ]
    pii_columns = ("ip", "remote_user", "uri", "referrer")
    assert result.columns == requests.columns and collect_sorted(
        result.drop(*pii_columns)
    ) == collect_sorted(requests.drop(*pii_columns))
    assert [
        row[2:] for row in collect_sorted(result.select("request_id", *pii_columns))
    ] == [(login, "/a", login and "x") for login in [*logins[:3], *digests]]
    stored_bytes = b"".join(path.read_bytes() for path in tmp_path.iterdir())
    assert not any(
        secret in stored_bytes
        for secret in (b"made-up", b"annelise", b"10.0.0.1", b"token")
    )
    with pytest.raises(ValueError, match="secret"):
        pseudonymize(requests, "")
