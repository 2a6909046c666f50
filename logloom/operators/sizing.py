"""Derive task counts from data size for sorts, aggregations and joins that hold their rows in memory."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.sql import quote_identifiers

TASK_BYTES = 64 << 20
# Approximate size of a row of a few numeric columns in a sort or hash table, excluding string data.
ROW_BYTES = 64

_MIN_TASK_BYTES = 1 << 20


def estimated_bytes_expr(df: DataFrame) -> str:
    """Return an aggregate expression that estimates the in-memory size of rows with the schema of ``df``."""
    string_size_exprs = [
        f"coalesce(sum(octet_length({quote_identifiers(name)})), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return " + ".join([f"{ROW_BYTES} * count(*)", *string_size_exprs])


def compute_task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return enough tasks to cap each at about ``TASK_BYTES``, and at least one per core unless the input is small."""
    usable_cores = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_TASK_BYTES
    )
    return max(1, usable_cores, ceil(total_bytes / TASK_BYTES))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the size of ``df`` and pass it to :func:`compute_task_count`. Triggers one full scan."""
    return compute_task_count(
        df.sparkSession, df.selectExpr(estimated_bytes_expr(df)).first()[0]
    )
