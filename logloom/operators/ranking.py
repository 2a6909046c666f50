"""Top-N rankings. Keys are counted over the whole table before the limit is applied, so results are exact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, quote_identifiers


def validate_limit(limit: int) -> None:
    """Raise ``ValueError`` if ``limit`` is less than 1."""
    if limit < 1:
        raise ValueError(f"the length of a top list must be at least 1, not {limit}")


def sort_key(value: str, descending: bool) -> str:
    """Return an ascending sort expression for a numeric column, negated if ``descending``."""
    return f"-{quote_identifiers(value)}" if descending else quote_identifiers(value)


def lane(rows: DataFrame, *columns: str) -> str:
    """Return a salt expression that hashes a group's rows into as many buckets as there are shuffle partitions."""
    num_buckets = rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return f"pmod(xxhash64({', '.join(columns)}), {num_buckets})"


def top_n(
    rows: DataFrame, limit: int, value: str = "hits", descending: bool = True
) -> DataFrame:
    """Return the ``limit`` rows with the highest ``value``, or the lowest if not ``descending``.

    ``rank`` is added as the first column. Ties, including those at the cutoff, are broken by the
    other columns in ascending order. Each task keeps ``limit`` rows, and only those are merged.
    """
    validate_limit(limit)
    order = [
        sort_key(value, descending),
        *(quote_identifiers(c) for c in rows.columns if c != value),
    ]
    top_rows = rows.orderBy(*map(F.expr, order)).limit(limit)
    return top_rows.selectExpr(
        f"row_number() OVER (ORDER BY {', '.join(order)}) AS rank", "*"
    )


def bottom_n(rows: DataFrame, limit: int, value: str = "hits") -> DataFrame:
    """Return the ``limit`` rows with the lowest ``value``: the rarest keys, not the top N reversed."""
    return top_n(rows, limit, value, descending=False)


def top_per_group(
    rows: DataFrame, limit: int, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first ``limit`` rows per group, sorted ascending by ``order``, with their ``rank``.

    Spark applies small limits within each task before the shuffle. Larger limits are first applied
    per salted bucket. Either way, no single task receives all of a large group.
    """
    validate_limit(limit)

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order)}"
        return extend(candidates, rank=f"row_number() OVER ({window})").filter(
            f"rank <= {limit}"
        )

    if limit > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(rows, [*by, lane(rows, *order)]).drop("rank")
    return rank_and_limit(rows, by)
