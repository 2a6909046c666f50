"""Order-dependent operations on groups that are too large for a single task.

A window moves each group into a single task. These operators instead range-partition the rows into
slices of roughly equal size, regardless of group boundaries. Each slice is processed independently,
and a small per-slice table carries state over to later slices. ``order`` is a list of ascending
sort expressions that together must uniquely identify a row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.sql import extend, literals, named_columns
from logloom.operators.joins import null_safe_join
from logloom.sources.scratch import materialize

# Groups with at most this many rows are never worth slicing.
HOT_GROUP_ROWS = 100_000

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_running_total(df: DataFrame, order: Sequence[str], value: str) -> DataFrame:
    """Add a global ``rank``, plus the ``running_total`` and ``grand_total`` of ``value``."""
    sliced = _with_range_slices(df, order)
    # One row per slice, so at most one per shuffle partition.
    offsets = (
        sliced.groupBy("_slice")
        .agg(*named_columns(size="count(*)", total=f"sum({value})"))
        .select(
            "_slice",
            *named_columns(
                _rows_before=f"coalesce(sum(size) OVER (ORDER BY _slice {_PRECEDING_ROWS_FRAME}), 0)",
                _total_before=f"coalesce(sum(total) OVER (ORDER BY _slice {_PRECEDING_ROWS_FRAME}), 0)",
                grand_total="sum(total) OVER ()",
            ),
        )
    )
    window = f"PARTITION BY _slice ORDER BY {', '.join(order)}"
    return extend(
        sliced.join(F.broadcast(offsets), "_slice"),
        rank=f"_rows_before + row_number() OVER ({window})",
        running_total=f"_total_before + sum({value}) OVER ({window} ROWS UNBOUNDED PRECEDING)",
    ).drop("_slice", "_rows_before", "_total_before")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    hot_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows with the same keys.

    Normal-sized groups use a single window. Hot (skewed) groups are range-partitioned into slices,
    which distributes them evenly even if all their rows share a timestamp.
    """
    hot_filter = hot_group_filter(df, keys, hot_threshold)
    if not hot_filter:
        return with_previous_unsliced(df, keys, order, value)

    sliced = _with_range_slices(df.filter(hot_filter), [*keys, *order])
    last_value_expr = f"max_by({value}, struct({', '.join(order)})) FILTER (WHERE {value} IS NOT NULL)"
    preceding_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _slice {_PRECEDING_ROWS_FRAME}"
    )
    # At most one row per slice plus one per hot group.
    carryover = (
        sliced.groupBy(*keys, "_slice")
        .agg(*named_columns(_last=last_value_expr))
        .select(
            *keys,
            "_slice",
            *named_columns(_carried=f"last(_last, true) OVER ({preceding_window})"),
        )
    )
    hot_df = (
        null_safe_join(
            with_previous_unsliced(sliced, [*keys, "_slice"], order, value),
            F.broadcast(carryover),
            [*keys, "_slice"],
        )
        .withColumn("previous", F.coalesce("previous", "_carried"))
        .drop("_slice", "_carried")
    )
    return with_previous_unsliced(
        df.filter(f"NOT {hot_filter}"), keys, order, value
    ).unionByName(hot_df)


def with_previous_unsliced(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str
) -> DataFrame:
    """Like :func:`with_previous`, but use a single window. Each group must fit in one task."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {_PRECEDING_ROWS_FRAME}"
    return extend(df, previous=f"last({value}, true) OVER ({window})")


def hot_group_filter(
    df: DataFrame, keys: Sequence[str], hot_threshold: int
) -> str | None:
    """Return a SQL predicate for the largest groups above ``hot_threshold`` rows, or None if there are none.

    At most two groups per shuffle partition are selected. Any group excluded by this cap holds less
    than half of the average number of rows per partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_hash = f"xxhash64({', '.join(keys)})"
    group_sizes = df.groupBy(*named_columns(hash=group_hash)).agg(
        *named_columns(size="count(*)")
    )
    hot_groups = (
        group_sizes.filter(f"size > {hot_threshold}")
        .orderBy(F.desc("size"))
        .limit(2 * num_partitions)
    )
    hot_hashes = [group["hash"] for group in hot_groups.collect()]
    return f"{group_hash} IN ({literals(hot_hashes)})" if hot_hashes else None


def _with_range_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``_slice`` and materialize, since Spark picks new boundaries on each run."""
    partitioned = df.repartitionByRange(*map(F.expr, order))
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
