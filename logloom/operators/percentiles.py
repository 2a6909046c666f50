"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.operators.joins import null_safe_join

_BAND_BITS = 16


def exact_percentiles(
    rows: DataFrame, by: Sequence[str], value: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per group.

    Each ``name=p`` yields the value at position ``ceil(p * n / 100)`` of the group's ``n`` sorted
    values. Nulls are ignored, and groups with only nulls are omitted.
    """
    non_null_rows = rows.filter(f"{value} IS NOT NULL")
    counts = non_null_rows.groupBy(*by, *named_columns(amount=value)).agg(
        *named_columns(copies="count(*)")
    )
    return percentiles_from_counts(counts, by, **percentiles)


def percentiles_from_counts(
    counts: DataFrame, by: Sequence[str], **percentiles: int
) -> DataFrame:
    """Like :func:`exact_percentiles`, but from a frequency table.

    ``counts`` holds each group's distinct integer values in ``amount`` and their frequencies in ``copies``.

    Spark's built-in ``percentile`` holds all distinct values of a group in one task. This instead
    buckets the values by their high bits (``band``), finds the bucket containing each target rank,
    and searches only that bucket. For 32-bit values, no window partition exceeds 65,536 rows.
    """
    partition_cols = ", ".join(by)
    counts = extend(counts, band=f"shiftright(amount, {_BAND_BITS})")
    buckets = extend(
        counts.groupBy(*by, "band").agg(*named_columns(size="sum(copies)")),
        below=f"sum(size) OVER (PARTITION BY {partition_cols} ORDER BY band) - size",
        total=f"sum(size) OVER (PARTITION BY {partition_cols})",
    )
    target_ranks = {
        name: f"greatest(({p} * total + 99) div 100, 1)"
        for name, p in percentiles.items()
    }
    contains_target = " OR ".join(
        f"{rank} BETWEEN below + 1 AND below + size" for rank in target_ranks.values()
    )
    cumulative_counts = extend(
        null_safe_join(counts, buckets.filter(contains_target), [*by, "band"]),
        reached=f"below + sum(copies) OVER (PARTITION BY {partition_cols}, band ORDER BY amount)",
    )
    percentile_exprs = {
        name: f"min(amount) FILTER (WHERE reached >= {rank})"
        for name, rank in target_ranks.items()
    }
    return cumulative_counts.groupBy(*by).agg(*named_columns(**percentile_exprs))
