"""Mergeable log summaries that hold all the aggregates a report needs.

A summary has one row ``(dimension, hit_key, hits)`` for every client (``ips``), status (``codes``),
time bucket (``dates``) and user agent (``agents``). No dimension is truncated, so merging the summaries
of any split of the logs gives the summary of the whole. Rows of dimension ``totals`` hold the request
count in ``hits``, plus the other measures in :data:`MEASURE_AGGREGATES`. Summaries are stored in two
tables, ``summary_totals`` and ``summary_hits``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions import times
from logloom.functions.sql import extend, literals, named_columns
from logloom.functions.text import line_size_bytes
from logloom.operators.joins import union_all
from logloom.operators.parsing import parse_lines

SUMMARY_SCHEMA = (
    "dimension STRING, hit_key STRING, hits BIGINT, parse_errors BIGINT, file_size BIGINT,"
    " first_time BIGINT, last_time BIGINT"
)
# Aggregate function per measure for merging rows with the same key. Times are packed; see functions.times.pack_time.
MEASURE_AGGREGATES = {
    "hits": "sum",
    "parse_errors": "sum",
    "file_size": "sum",
    "first_time": "min",
    "last_time": "max",
}
IS_TOTALS = "dimension = 'totals'"

_AUDIT_COLUMNS = {
    "ips": "ip_hits",
    "codes": "code_hits",
    "dates": "date_hits",
    "agents": "agent_hits",
}


def summarize_lines(
    lines: DataFrame, dates_by: str = "hour", by: Sequence[str] = ()
) -> DataFrame:
    """Summarize the ``raw_line`` column, optionally grouped by the ``by`` columns.

    All dimensions are computed in one scan and one shuffle. Keys are cast to strings only after aggregation.
    """
    bucket = times.bucket_start("ts", "utc_offset_min", times.bucket_width(dates_by))
    parsed = extend(
        parse_lines(lines.select(*by, "raw_line")),
        bucket=times.pack_time(bucket, "utc_offset_min"),
        time=times.pack_time("ts", "utc_offset_min"),
        line_bytes=line_size_bytes("raw_line"),
    )
    keys = ["ip", "status", "bucket", "user_agent"]
    # Emulate grouping sets with one totals row and one row per key. Spark would not reuse the shuffle of native ones.
    row_exprs = (
        f"{dim is None}, " + ", ".join(key if key == dim else "NULL" for key in keys)
        for dim in [None, *keys]
    )
    stack_expr = f"stack({len(keys) + 1}, {', '.join(row_exprs)}) AS (is_totals, {', '.join(keys)})"
    aggregated = (
        parsed.selectExpr(*by, "time", "line_bytes", stack_expr)
        .groupBy(*by, "is_totals", *keys)
        .agg(
            *named_columns(
                hits="count(time)",
                parse_errors="count(*) - count(time)",
                file_size="sum(line_bytes)",
                first_time="min(time)",
                last_time="max(time)",
            )
        )
    )
    formatted_bucket = times.rfc3339_time(*times.unpack_time("bucket"))
    # Malformed lines count only toward the totals. Expressing this through ``hits`` also prevents later filters
    # on the dimension from being pushed below the shuffle, so multiple consumers of a summary can reuse it.
    labelled = aggregated.select(
        *by,
        *named_columns(
            dimension="""CASE WHEN is_totals THEN 'totals' WHEN hits = 0 THEN NULL
                              WHEN ip IS NOT NULL THEN 'ips' WHEN status IS NOT NULL THEN 'codes'
                              WHEN bucket IS NOT NULL THEN 'dates' ELSE 'agents' END""",
            hit_key=f"coalesce(ip, string(status), user_agent, {formatted_bucket}, '')",
            hits="hits",
            **{
                name: f"IF(is_totals, {name}, NULL)"
                for name in MEASURE_AGGREGATES
                if name != "hits"
            },
        ),
    )
    return labelled.filter("dimension IS NOT NULL")


def to_totals_rows(df: DataFrame, by: Sequence[str] = (), **measures: str) -> DataFrame:
    """Convert each row to a ``totals`` row with the given measures. Omitted measures have no effect on a merge."""
    defaults = {
        name: "0L" if agg_func == "sum" else "bigint(NULL)"
        for name, agg_func in MEASURE_AGGREGATES.items()
    }
    return df.select(
        *by, *named_columns(dimension="'totals'", hit_key="''", **(defaults | measures))
    )


def merge_summaries(*summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries by summing the counts per key and taking the overall time range."""
    agg_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in MEASURE_AGGREGATES.items()
    }
    return (
        union_all(summaries)
        .groupBy(*by, "dimension", "hit_key")
        .agg(*named_columns(**agg_exprs))
    )


def deduplicate_stored_hits(summary_hits: DataFrame, *dimensions: str) -> DataFrame:
    """Return the stored hit counts for the given dimensions (all by default), deduplicated within each summary."""
    filtered = summary_hits.filter(
        f"dimension IN ({literals(dimensions or _AUDIT_COLUMNS)})"
    )
    return (
        filtered.select("summary_id", "dimension", "hit_key", "hits")
        .distinct()
        .drop("summary_id")
    )


def merge_stored_summaries(
    summary_totals: DataFrame, summary_hits: DataFrame
) -> DataFrame:
    """Merge all stored summaries into one, including those present in only one of the two tables."""
    totals = to_totals_rows(
        summary_totals.distinct(),
        hits="total_requests",
        parse_errors="parse_errors",
        file_size="file_size",
        first_time=times.pack_time("first_ts", "coalesce(first_offset_min, 0)"),
        last_time=times.pack_time("last_ts", "coalesce(last_offset_min, 0)"),
    )
    return merge_summaries(totals, deduplicate_stored_hits(summary_hits))


def audit_stored_summaries(
    summary_totals: DataFrame, summary_hits: DataFrame
) -> DataFrame:
    """Check that each stored summary is complete: each of the four dimensions sums to its request count.

    The ``verdict`` is ``no_totals``, ``mismatch`` or ``ok``; interrupted writes cause the first two.
    """
    totals = to_totals_rows(summary_totals, ["summary_id"], hits="total_requests")
    deduplicated = (
        union_all([totals, summary_hits])
        .groupBy("summary_id", "dimension", "hit_key", "hits")
        .agg(*named_columns(copies="count(*)"))
    )
    sum_exprs = {
        name: f"sum(IF(dimension = '{dimension}', hits, 0))"
        for dimension, name in _AUDIT_COLUMNS.items()
    }
    totals_match = " AND ".join(f"{name} = total_requests" for name in sum_exprs)
    return (
        deduplicated.groupBy("summary_id")
        .agg(
            *named_columns(
                total_requests=f"max(hits) FILTER (WHERE {IS_TOTALS})",
                **sum_exprs,
                saved_twice="max(copies) > 1",
            )
        )
        .selectExpr(
            "summary_id",
            "total_requests",
            *sum_exprs,
            f"""CASE WHEN total_requests IS NULL THEN 'no_totals'
                     WHEN {totals_match} THEN 'ok' ELSE 'mismatch' END AS verdict""",
            "saved_twice",
        )
    )
