"""Pseudonymize requests for external sharing while preserving per-client and per-network counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions import addresses
from logloom.functions.pseudonyms import pseudonymize_login, pseudonymize_address_bits
from logloom.functions.sql import extend
from logloom.functions.urls import request_path
from logloom.operators.joins import null_safe_join
from logloom.operators.parsing import with_canonical_ip
from logloom.sources.filesystem import Location
from logloom.sources.outputs import overwrite_table


def pseudonymize(requests: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize ``ip`` and ``remote_user``, and strip query strings and fragments from ``uri`` and ``referrer``.

    The IP mapping preserves address type, zone ID and the common prefix length of any two addresses.
    Invalid addresses become null. The pseudonym is computed once per distinct address. Datasets
    pseudonymized with the same secret can be joined. Keys derived from the secret appear in the query
    plan, so treat Spark's event logs as being as sensitive as the secret.
    """
    sanitized_df = requests.withColumns(
        {
            "remote_user": F.expr(pseudonymize_login(secret, "remote_user")),
            "uri": F.expr(request_path("uri")),
            "referrer": F.expr(request_path("referrer")),
        }
    )
    joined_df = null_safe_join(
        sanitized_df, _build_pseudonym_mapping(requests, secret), ["ip"], "left"
    )
    return joined_df.withColumn("ip", F.col("_pseudonym")).drop("_pseudonym")


def write_pseudonymized(
    requests: DataFrame, secret: str, output: Location
) -> DataFrame:
    """Overwrite ``output`` with the result of :func:`pseudonymize` as Parquet, and return the written table.

    Only the pseudonymized rows are stored; the secret and the pseudonym mapping are not.
    """
    return overwrite_table(pseudonymize(requests, secret), output)


def _build_pseudonym_mapping(requests: DataFrame, secret: str) -> DataFrame:
    distinct_ips_df = (
        requests.selectExpr("ip AS original")
        .distinct()
        .filter(addresses.is_address("original"))
    )
    pseudonyms_df = extend(
        distinct_ips_df,
        **addresses.address_parts("original"),
        _bits=addresses.address_bits("original"),
        _scrambled=pseudonymize_address_bits(secret, "_bits"),
        spelled=f"{addresses.from_bits('_scrambled')} || coalesce(substr(original, length(_ipv6) + 1), '')",
    )
    return with_canonical_ip(pseudonyms_df, "spelled").selectExpr(
        "original AS ip", "ip AS _pseudonym"
    )
