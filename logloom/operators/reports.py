"""Build reports of the top clients, status codes and timestamps, with totals, distinct counts and time range.

Ties are broken by ascending key: IP addresses as strings, status codes as numbers, and timestamps by
local time, then UTC offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from logloom.functions import times
from logloom.functions.sql import extend, literals, named_columns
from logloom.operators.joins import union_all
from logloom.operators.ranking import sort_key, top_per_group
from logloom.operators.summaries import IS_TOTALS, MEASURE_AGGREGATES

REPORT_SCHEMA = """
    ips ARRAY<STRUCT<hits BIGINT, key STRING>>,
    codes ARRAY<STRUCT<hits BIGINT, key INT>>,
    dates ARRAY<STRUCT<hits BIGINT, key STRING>>,
    totalRequests BIGINT,
    uniqueIps BIGINT,
    uniqueUserAgents BIGINT,
    statusCodes ARRAY<STRUCT<hits BIGINT, key INT>>,
    userAgents MAP<STRING, BOOLEAN>,
    timeRange STRUCT<start STRING, end STRING>,
    processingStats STRUCT<fileSize BIGINT, parseErrors BIGINT>
"""
TOP_LISTS = ("ips", "codes", "dates")

# Within a dimension, these two expressions sort a summary's string keys by their underlying values.
_TIE_BREAKERS = (
    "CASE dimension WHEN 'ips' THEN hit_key WHEN 'dates' THEN left(hit_key, 19) END",
    """CASE dimension WHEN 'codes' THEN try_cast(hit_key AS INT)
            WHEN 'dates' THEN try_cast(translate(substr(hit_key, 20), 'Z:', '0') AS INT) END""",
)


def build_report(
    summary: DataFrame, top: int = 10, descending: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a summary into one :data:`REPORT_SCHEMA` row, or one row per ``by`` group.

    The lists hold the ``top`` most frequent keys, or the least frequent if not ``descending``.
    ``statusCodes`` lists every status. ``userAgents`` is always null because its cardinality is unbounded.

    Each task keeps only its top clients and timestamps, and counts its other keys. Both branches
    reuse the same shuffle, so the summary is computed only once.
    """
    sortable = extend(
        summary, position=f"struct({', '.join(_top_list_sort_keys(descending))})"
    )
    top_keys = top_per_group(
        sortable.filter("dimension IN ('ips', 'dates')"),
        top,
        [*by, "dimension"],
        ["position"],
    )
    # Status codes have low cardinality and keep their keys; every other dimension is aggregated to one row.
    measure_exprs = {
        name: f"{agg_func}({name})" for name, agg_func in MEASURE_AGGREGATES.items()
    }
    code_key_exprs = {
        name: f"IF(dimension = 'codes', {name}, NULL)"
        for name in ("hit_key", "position")
    }
    dimension_totals = sortable.groupBy(
        *by, "dimension", *named_columns(**code_key_exprs)
    ).agg(*named_columns(**measure_exprs, keys="count(*)"))

    def collect_sorted(condition: str) -> str:
        return f"sort_array(collect_list(struct(position, hits, hit_key)) FILTER (WHERE {condition}))"

    def sum_where(measure: str, condition: str = IS_TOTALS) -> str:
        return f"coalesce(sum({measure}) FILTER (WHERE {condition}), 0)"

    def format_entries(array_expr: str, key_type: str) -> str:
        key_expr = f"try_cast(entry.hit_key AS {key_type})"
        return f"transform({array_expr}, entry -> named_struct('hits', entry.hits, 'key', {key_expr}))"

    def format_time(packed_time: str) -> str:
        return times.rfc3339_time(*times.unpack_time(packed_time))

    aggregated = (
        union_all([top_keys, dimension_totals])
        .groupBy(*by)
        .agg(
            *named_columns(
                ip_leaders=collect_sorted("dimension = 'ips' AND rank IS NOT NULL"),
                date_leaders=collect_sorted("dimension = 'dates' AND rank IS NOT NULL"),
                all_codes=collect_sorted("dimension = 'codes'"),
                ip_count=sum_where("keys", "dimension = 'ips'"),
                agent_count=sum_where("keys", "dimension = 'agents'"),
                requests=sum_where("hits"),
                parse_errors=sum_where("parse_errors"),
                file_size=sum_where("file_size"),
                first_time="min(first_time)",
                last_time="max(last_time)",
            )
        )
    )
    return aggregated.select(
        *by,
        *named_columns(
            ips=format_entries(f"slice(ip_leaders, 1, {top})", "STRING"),
            codes=format_entries(f"slice(all_codes, 1, {top})", "INT"),
            dates=format_entries(f"slice(date_leaders, 1, {top})", "STRING"),
            totalRequests="requests",
            uniqueIps="ip_count",
            uniqueUserAgents="agent_count",
            statusCodes=format_entries("all_codes", "INT"),
            userAgents="CAST(NULL AS MAP<STRING, BOOLEAN>)",
            timeRange=f"""named_struct('start', {format_time("first_time")},
                                       'end', {format_time("last_time")})""",
            processingStats="named_struct('fileSize', file_size, 'parseErrors', parse_errors)",
        ),
    )


def flatten_reports(reports: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flatten reports into ``(section, rank, item, amount)`` rows, one per list entry and scalar metric."""

    def row_expr(
        section: str, rank: str = "1", item: str = "NULL", amount: str = "NULL"
    ) -> str:
        return f"""named_struct('section', '{section}', 'rank', {rank},
                                'item', string({item}), 'amount', bigint({amount}))"""

    list_exprs = [
        f"transform({name}, (entry, index) -> {row_expr(name, 'index + 1', 'entry.key', 'entry.hits')})"
        for name in TOP_LISTS
    ]
    metric_exprs = [
        *(
            row_expr(name, amount=name)
            for name in ("totalRequests", "uniqueIps", "uniqueUserAgents")
        ),
        *(
            row_expr(name, amount=f"processingStats.{name}")
            for name in ("parseErrors", "fileSize")
        ),
        *(row_expr(name, item=f"timeRange.{name}") for name in ("start", "end")),
    ]
    return reports.selectExpr(
        *by,
        f"inline(concat({', '.join(list_exprs)}, array({', '.join(metric_exprs)})))",
    )


def rank_hits(summary: DataFrame, top: int = 10, descending: bool = True) -> DataFrame:
    """Return only the report's three top-N lists, as ``(dimension, rank, hit_key, hits)`` rows."""
    candidates = summary.filter(f"dimension IN ({literals(TOP_LISTS)})")
    ranked = top_per_group(
        candidates, top, ["dimension"], _top_list_sort_keys(descending)
    )
    return ranked.select("dimension", "rank", "hit_key", "hits")


def _top_list_sort_keys(descending: bool) -> list[str]:
    return [sort_key("hits", descending), *_TIE_BREAKERS]
