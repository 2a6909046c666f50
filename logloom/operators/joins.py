"""Join and union helpers shared by the analyses.

None of these joins use a broadcast hint. Spark broadcasts a side whose measured size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides and splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, named_columns, quote_identifiers


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the columns named in ``keys``, treating null keys as equal.

    A null-safe join adds a separate shuffle for a side that was just aggregated by the join keys.
    Spark needs that shuffle in order to split a skewed key on the other side.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote_identifiers(key)} <=> {quote_identifiers(alias)}"
        for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def with_share(
    df: DataFrame, value: str, group_cols: Sequence[str], whole: DataFrame | None = None
) -> DataFrame:
    """Add ``share``: ``value`` divided by its group total in ``whole``, which defaults to ``df``.

    Uses an aggregation and a join because a window would move each group into a single task.
    """
    group_totals = (
        (df if whole is None else whole)
        .groupBy(*group_cols)
        .agg(*named_columns(_sum=f"sum({value})"))
    )
    return extend(
        null_safe_join(df, group_totals, group_cols), share=f"try_divide({value}, _sum)"
    ).drop("_sum")


def with_site(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add ``site`` by looking up ``host_id`` in ``hosts``. It is null for spare and unknown hosts."""
    return df.join(hosts.select("host_id", "site"), "host_id", "left")
