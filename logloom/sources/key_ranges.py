"""Write Parquet files sorted by an integer key, and build range filters for page-level data skipping."""

from collections.abc import Sequence
from itertools import accumulate, batched

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from logloom.functions.sql import extend, literals, named_columns, quote_identifiers
from logloom.operators.ranges import Keys, repartition_by_sample

SORT_KEY = "sort_key"
PAGE_ROWS = 1024

# Roughly two Parquet pages of a narrow table. Smaller ranges would not skip any more data.
_BYTES_PER_RANGE = 32 << 10
_MIN_RANGES = 16
_MAX_RANGES = 4096
# The generated code for a longer filter would be too large to compile.
_RANGES_PER_FILTER = 128


def range_partitioned_writer(
    df: DataFrame,
    partition_col: str,
    sort_key: str,
    num_partitions: int | None = None,
    histogram: Sequence[int] | None = None,
    sample: Keys | None = None,
) -> DataFrameWriter:
    """Return a writer whose files each hold one key range of one partition. A hot key spans several files.

    Spark evaluates ``df`` an extra time to choose the range boundaries. To avoid that, pass ``num_partitions`` with
    a :func:`compute_hash_histogram` of similarly distributed data, or a :func:`key_sample_expr` sample of ``df``.
    """
    keyed_df = extend(df, **{SORT_KEY: f"bigint({sort_key})"})
    row_hash = _row_hash_expr(df)
    if num_partitions and histogram:
        partitioned_df = keyed_df.repartitionById(
            num_partitions, F.expr(_range_id_expr(histogram, num_partitions, row_hash))
        )
    elif num_partitions and sample:
        partitioned_df = repartition_by_sample(
            keyed_df, num_partitions, f"array({SORT_KEY}, {row_hash})", sample
        )
    else:
        range_cols = partition_col, SORT_KEY, F.expr(row_hash)
        partitioned_df = (
            keyed_df.repartitionByRange(num_partitions, *range_cols)
            if num_partitions
            else keyed_df.repartitionByRange(*range_cols)
        )
    sorted_df = partitioned_df.sortWithinPartitions(partition_col, SORT_KEY)
    return sorted_df.write.partitionBy(partition_col).option(
        "parquet.page.row.count.limit", PAGE_ROWS
    )


def compute_hash_histogram(df: DataFrame, sort_key: str, num_buckets: int) -> list[int]:
    """Count the rows in each of ``num_buckets`` equal-width buckets. The sort key must be a 64-bit hash."""
    counts = dict(
        df.groupBy(F.expr(_hash_bucket_expr(sort_key, num_buckets))).count().collect()
    )
    return [counts.get(bucket, 0) for bucket in range(num_buckets)]


def key_sample_expr(df: DataFrame, sort_key: str, fraction: float) -> str:
    """Build an aggregate expression that samples sort keys, each with a hash of ``df``'s columns as a tiebreaker."""
    row_hash = _row_hash_expr(df)
    is_sampled = f"pmod({row_hash}, {2**40}) < {int(fraction * 2**40)}"
    return (
        f"collect_list(IF({is_sampled}, array(bigint({sort_key}), {row_hash}), NULL))"
    )


def key_stats_expr(sort_key: str) -> str:
    """Build an aggregate expression for the sort key's minimum, maximum and non-null count."""
    key = f"bigint({sort_key})"
    return f"array(coalesce(min({key}), 0), coalesce(max({key}), 0), count({key}))"


def build_range_filters(
    keys_df: DataFrame,
    sort_key: str,
    size_bytes: int,
    key_stats: Sequence[int] | None = None,
) -> list[str]:
    """Build disjoint filters that together cover every sort key in ``keys_df``. Return none for a small table.

    The key range is split into equal-width buckets, and each non-empty bucket contributes its min-max range.
    A few keys therefore become point lookups, while the filter size stays bounded for any number of keys.
    Pass ``key_stats`` precomputed with :func:`key_stats_expr` to save a pass over the keys.
    """
    num_buckets = min(size_bytes // _BYTES_PER_RANGE, _MAX_RANGES)
    if num_buckets < _MIN_RANGES:
        return []
    min_key, max_key, key_count = (
        key_stats or keys_df.selectExpr(key_stats_expr(sort_key)).first()[0]
    )
    ranges, half_span = [(min_key, max_key)], (max_key - min_key) // 2
    # Above this threshold, searching for gaps would scan more rows than the number of keys it could skip.
    if key_count <= half_span:
        values_df = keys_df.select(*named_columns(value=f"bigint({sort_key})")).filter(
            "value IS NOT NULL"
        )
        by_bucket = values_df.groupBy(
            F.expr(f"value div {(max_key - min_key) // num_buckets + 1}")
        )
        bucket_ranges = sorted(
            row[1:] for row in by_bucket.agg(F.min("value"), F.max("value")).collect()
        )
        if sum(high - low for low, high in bucket_ranges) <= half_span:
            ranges = bucket_ranges
    # Files written before the table had a sort key lack the column.
    predicates = [
        f"{SORT_KEY} IS NULL",
        *(_range_predicate(low, high) for low, high in ranges),
    ]
    return [" OR ".join(batch) for batch in batched(predicates, _RANGES_PER_FILTER)]


def _row_hash_expr(df: DataFrame) -> str:
    return f"xxhash64({quote_identifiers(*df.columns)})"


def _hash_bucket_expr(key: str, num_buckets: int) -> str:
    return f"int((shiftright({key}, 32) + {2**31}L) * {num_buckets} div {2**32}L)"


def _range_id_expr(histogram: Sequence[int], num_partitions: int, row_hash: str) -> str:
    """Map rows to equal-sized ranges of the cumulative histogram. The row hash sets the position within a bucket."""
    bucket_sizes = [count + 1 for count in histogram]
    offsets = accumulate(bucket_sizes, initial=0)
    bucket = _hash_bucket_expr(SORT_KEY, len(bucket_sizes))
    position = f"array({literals(offsets)})[{bucket}] + pmod({row_hash}, array({literals(bucket_sizes)})[{bucket}])"
    return f"int(({position}) * {num_partitions} div {sum(bucket_sizes)})"


def _range_predicate(low: int, high: int) -> str:
    return (
        f"{SORT_KEY} = {low}L"
        if low == high
        else f"{SORT_KEY} >= {low}L AND {SORT_KEY} <= {high}L"
    )
