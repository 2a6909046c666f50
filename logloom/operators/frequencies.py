"""Frequency tables, counters and their unions. Tasks pre-aggregate their rows before any shuffle."""

from pyspark.sql import DataFrame

from logloom.functions import times
from logloom.functions.sql import extend, named_columns
from logloom.operators.joins import union_all

# Request column expression for each non-time dimension.
_DIMENSION_KEYS = {"ips": "ip", "codes": "string(status)", "agents": "user_agent"}


def count_hits_by(requests_df: DataFrame, *keys: str) -> DataFrame:
    """Count requests as ``hits``, grouped by the given columns."""
    return requests_df.groupBy(*keys).agg(*named_columns(hits="count(*)"))


def count_hits_by_time(requests_df: DataFrame, dates_by: str = "none") -> DataFrame:
    """Count requests per local-time ``bucket`` and UTC offset, by second (``none``), ``hour`` or ``day``.

    Buckets use each log line's own offset, so the same instant logged in two offsets falls into two buckets.
    """
    bucket_width = times.bucket_width(dates_by)
    if bucket_width == times.DAY:
        bucket_expr = times.local_date("ts", "utc_offset_min")
    else:
        bucket_expr = times.local_timestamp("ts", "utc_offset_min", bucket_width)
    return count_hits_by(
        extend(requests_df, bucket=bucket_expr), "bucket", "utc_offset_min"
    )


def get_time_range(requests_df: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest request times, as RFC 3339 strings in their original offsets."""
    packed_time = times.pack_time("ts", "utc_offset_min")
    return requests_df.select(
        *named_columns(first=f"min({packed_time})", last=f"max({packed_time})")
    ).select(
        *named_columns(
            start_time=times.rfc3339_time(*times.unpack_time("first")),
            end_time=times.rfc3339_time(*times.unpack_time("last")),
        )
    )


def to_increments(changes_df: DataFrame) -> DataFrame:
    """Drop counter changes with a null key and add ``amount``: the delta, defaulting to 1."""
    return extend(
        changes_df.filter("counter_key IS NOT NULL"), amount="coalesce(delta, 1)"
    )


def aggregate_counters(changes_df: DataFrame) -> DataFrame:
    """Return each counter's ``total`` and number of ``changes``, deduplicating redelivered changes."""
    deduplicated_df = (
        to_increments(changes_df)
        .select("change_id", "counter_key", "amount")
        .distinct()
    )
    return deduplicated_df.groupBy("counter_key").agg(
        *named_columns(total="sum(amount)", changes="count(*)")
    )


def explode_request_keys(requests_df: DataFrame, *dimensions: str) -> DataFrame:
    """Unpivot each request into one ``(dimension, hit_key, hits)`` row per dimension (``ips``, ``codes``, ``agents``)."""
    stack_args = ", ".join(
        f"'{dimension}', {_DIMENSION_KEYS[dimension]}" for dimension in dimensions
    )
    stack_expr = f"stack({len(dimensions)}, {stack_args}) AS (dimension, hit_key)"
    return requests_df.selectExpr(stack_expr, "1L AS hits")


def union_hits(*sources: DataFrame) -> DataFrame:
    """Sum hits across up to 64 ``(dimension, hit_key, hits)`` tables; ``sources`` counts the tables containing each key."""
    if not 1 <= len(sources) <= 64:
        raise ValueError(f"from 1 to 64 sources can be united, not {len(sources)}")
    tagged_dfs = (
        extend(df, source_bit=f"shiftleft(1L, {index})")
        for index, df in enumerate(sources)
    )
    return (
        union_all(tagged_dfs)
        .groupBy("dimension", "hit_key")
        .agg(*named_columns(hits="sum(hits)", sources="bit_count(bit_or(source_bit))"))
    )


def union_distinct_keys(**sources: DataFrame) -> DataFrame:
    """Return the distinct ``(dimension, hit_key)`` pairs across all sources, with an ``in_<name>`` flag per source."""
    tagged_dfs = (
        df.selectExpr("dimension", "hit_key", f"{index} AS source")
        for index, df in enumerate(sources.values())
    )
    flag_exprs = {
        f"in_{name}": f"bool_or(source = {index})" for index, name in enumerate(sources)
    }
    return (
        union_all(tagged_dfs)
        .groupBy("dimension", "hit_key")
        .agg(*named_columns(**flag_exprs))
    )
