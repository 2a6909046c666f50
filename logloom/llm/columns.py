"""Helpers for passing input columns through an operator and for numbering rows within large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns, quote_identifiers

# Composite key that identifies rows even when ids are null or duplicated. Identical rows share the same key.
IDENTITY_COLUMNS = ("doc_id", "text_hash")

_ORIGINAL_PREFIX = "original:"


def with_identity(docs: DataFrame) -> DataFrame:
    """Add ``(doc_id, text_hash, text)`` alongside the original columns, so results can be joined back to their rows."""
    return with_working_columns(
        docs, doc_id="bigint(doc_id)", text_hash="xxhash64(text)", text="text"
    )


def with_working_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add working columns, and prefix the original columns to avoid name collisions."""
    return rows.select("*", *named_columns(**expressions)).toDF(
        *(_ORIGINAL_PREFIX + name for name in rows.columns), *expressions
    )


def restored(rows: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the columns prefixed by :func:`with_working_columns`; ``added_cols`` replace them by name or are appended."""
    original_names = (
        name.removeprefix(_ORIGINAL_PREFIX)
        for name in rows.columns
        if name.startswith(_ORIGINAL_PREFIX)
    )
    select_exprs = {
        name.lower(): f"{quote_identifiers(_ORIGINAL_PREFIX + name)} AS {quote_identifiers(name)}"
        for name in original_names
    }
    return rows.selectExpr(
        *(select_exprs | {name: name for name in added_cols}).values()
    )


def with_materialized_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add columns whose expressions the optimizer cannot inline into downstream filters or lambda bodies."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def with_group_index(
    rows: DataFrame,
    output_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a contiguous 0-based index within each group of non-null keys. ``order_cols`` must start with a 64-bit hash.

    The hash's leading bits split each group into buckets (``lane``), which are numbered independently and
    offset by the total size of the preceding buckets. No task processes a whole group, and the index does
    not depend on the number of buckets. The input is scanned twice, the second time only for its keys.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = num_partitions.bit_length() + (0 if group_cols else 3)
    bucketed_df = extend(rows, lane=f"shiftright({order_cols[0]}, {64 - bucket_bits})")
    keys = [*group_cols, "lane"]
    partition_clause = (
        f"PARTITION BY {quote_identifiers(*group_cols)}" if group_cols else ""
    )
    bucket_offsets = (
        bucketed_df.groupBy(*keys)
        .count()
        .select(
            *keys,
            *named_columns(
                lane_start=f"sum(count) OVER ({partition_clause} ORDER BY lane) - count"
            ),
        )
    )
    # The window and the join use the same keys, so the rows are shuffled only once.
    numbered_df = extend(
        bucketed_df,
        in_lane=f"row_number() OVER (PARTITION BY {quote_identifiers(*keys)} ORDER BY {quote_identifiers(*order_cols)})",
    )
    indexed_df = extend(
        numbered_df.join(bucket_offsets, keys),
        **{output_col: "lane_start + in_lane - 1"},
    )
    return indexed_df.drop("lane", "lane_start", "in_lane")
