"""Template mining: infer route templates from paths and cluster malformed lines into patterns.

Whether values are merged or kept separate never depends on the volume of unrelated traffic.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from logloom.functions.addresses import ADDRESS_PATTERN
from logloom.functions.numbers import ANY_ERROR
from logloom.functions.sql import extend, literal, named_columns
from logloom.functions.text import tokens
from logloom.functions.times import LOG_TIME_PATTERN
from logloom.functions.urls import request_path
from logloom.operators.joins import null_safe_join
from logloom.operators.ranking import top_per_group
from logloom.sources.scratch import materialize

_EXTENSION = r"(?:\.[A-Za-z][A-Za-z0-9]{0,4})?\z"
# Path segments identified as variable by format alone: numbers, long hex ids and numbered slugs.
_SEGMENT_MASKS = {
    rf"\A(?:\d+|(?=.*\d)[0-9a-fA-F-]{{8,}})(?={_EXTENSION})": "{id}",
    rf"\A.*[-_]\d+(?={_EXTENSION})": "{slug}",
}
_ANY_SEGMENT_MASK = {rf"(?s)\A(?!\{{id\}}).+?(?={_EXTENSION})": "{slug}"}

# Paths that share this grouping key are compared segment by segment.
_ROUTE_GROUP_KEY = ("site", "section", "depth")
# Even among many slugs, a segment served this many times as often as the typical one stays literal.
_DOMINANCE_RATIO = 100
# A segment is rare if it has one successful hit, or at most this share of the typical count at its position.
_RARE_SHARE = 0.75
# With this many rare segments at a position, a segment needs the typical hit count to stay literal.
_MIN_TAIL_SIZE = 20

# Masks for the variable parts of a line, applied in this order.
_LINE_MASKS = {
    r'"[A-Z]+ +[^ "]+ +HTTP/[\d.]+"': "<request>",
    r'"[A-Za-z]+\s[^"]*\sHTTP/[\d.]+"': "<odd-request>",
    r'"[^"]*"': "<quoted>",
    r'"[^"]*\z': "<cut-quote>",
    rf"(?<![^ ]){LOG_TIME_PATTERN}(?![^ ])": "<time>",
    rf"(?<![^\s,]){ADDRESS_PATTERN}(?![^\s,\xA0])": "<ip>",
    r"[+-]\d{4}(?=\])": "<offset>",
    r"\d+": "<n>",
    r"\t": " <tab> ",
    r"\xA0": " <nbsp> ",
    r"\p{Cntrl}+": "<control>",
}
# Replaces every free-text word in a masked line with the same token, leaving only the layout.
_WORD_MASK = {r"(?<![^ ])(?:-|(?!<[a-z-]+>(?![^ ]))[\p{L}\p{M}<>@._'-]+)(?![^ ])": "w"}
# Placeholders that form a line's skeleton. A line with any of the first three is a corrupted request.
_REQUEST_PLACEHOLDERS = "time|request|odd-request"
_SKELETON_PLACEHOLDERS = f"{_REQUEST_PLACEHOLDERS}|quoted|cut-quote|tab|control"

_LINE_AGGREGATES = {
    "line_count": "sum(line_count)",
    "first_shipped_at": "min(first_shipped_at)",
    "last_shipped_at": "max(last_shipped_at)",
    "example_line": "min(example_line)",
}


def infer_route_templates(
    requests: DataFrame, min_path_share: float = 0.2
) -> DataFrame:
    """Infer each site's route templates, like ``/forum/thread/{id}/{slug}``, and aggregate their traffic.

    Segments that look like ids are masked up front; the rest are classified from the site's own paths.
    A segment is *served* if it has at least two successful responses and more successes than errors, which
    excludes scanner probes. Slugs are detected by a long tail of rare segments at the same position. The
    longer that tail, the more hits a served segment needs to stay literal, so any number of equally popular
    pages remain separate routes. A segment also stays literal if at least ``min_path_share`` of the distinct
    paths with the same section and depth have it at that position. Every request maps to exactly one route.
    """
    path_counts = requests.groupBy(
        "site", *named_columns(path=request_path("uri"))
    ).agg(
        *named_columns(
            hits="count(*)", errors=f"count_if({ANY_ERROR})", bytes="sum(resp_bytes)"
        )
    )
    paths = materialize(
        extend(
            path_counts,
            segments=f"transform(split(path, '/'), part -> {_apply_masks('part', _SEGMENT_MASKS)})",
        )
    )
    with_first_segment = extend(paths, segment="get(segments, 1)")
    literal_sections = extend(
        _find_literal_segments(with_first_segment, ["site"], min_path_share),
        is_fixed="true",
    )
    with_section = materialize(
        extend(
            null_safe_join(
                with_first_segment, literal_sections, ["site", "segment"], "left"
            ),
            section=f"IF(is_fixed, segment, {_apply_masks('segment', _ANY_SEGMENT_MASK)})",
            depth="size(segments)",
        ).drop("segment", "is_fixed")
    )
    position_keys = [*_ROUTE_GROUP_KEY, "position"]
    path_columns = ["path", "hits", "errors", "bytes"]
    path_segments = with_section.selectExpr(
        *_ROUTE_GROUP_KEY, *path_columns, "posexplode(segments) AS (position, segment)"
    )
    literal_segments = extend(
        _find_literal_segments(path_segments, position_keys, min_path_share),
        is_fixed="true",
    )
    route_segment = f"IF(position = 1, section, IF(is_fixed, segment, {_apply_masks('segment', _ANY_SEGMENT_MASK)}))"
    with_route = (
        null_safe_join(
            path_segments, literal_segments, [*position_keys, "segment"], "left"
        )
        .groupBy("site", *path_columns)
        .agg(
            *named_columns(
                route=f"array_join(sort_array(collect_list(struct(position, {route_segment} AS part))).part, '/')"
            )
        )
    )
    return with_route.groupBy("site", "route").agg(
        *named_columns(
            hits="sum(hits)",
            unique_paths="count(*)",
            errors="sum(errors)",
            total_bytes="coalesce(sum(bytes), 0)",
            example_path="min(struct(-hits, path)).path",
        )
    )


def cluster_rejected_lines(
    rejects: DataFrame, min_lines: int = 20, formats_per_skeleton: int = 5
) -> DataFrame:
    """Cluster malformed lines into recurring patterns to reveal unsupported log formats and corruption.

    Addresses, timestamps, numbers and quoted text are masked. Lines with the same reject reason and
    *skeleton* (the distinct placeholders in order, plus any leading bracket) form a cluster, which merges
    variants of the same fault. Among lines in other log formats, the most frequent exact layouts with at
    least ``min_lines`` lines get their own clusters. A ``pattern`` keeps the tokens common to all its lines
    and shows ``<*>`` for the rest. Only single-line clusters are reported as ``(other)``, and
    ``line_count`` sums to the total number of rejected lines.
    """
    masked_lines = rejects.select(
        "reject_reason",
        *named_columns(
            text=f"array_join({tokens(_apply_masks('raw_line', _LINE_MASKS))}, ' ')",
            line_count="1L",
            first_shipped_at="shipped_at",
            last_shipped_at="shipped_at",
            example_line="raw_line",
        ),
    )
    is_other_format = f"text NOT RLIKE '<(?:{_REQUEST_PLACEHOLDERS})>'"
    placeholders = f"array_join(array_distinct(regexp_extract_all(text, '<(?:{_SKELETON_PLACEHOLDERS})>', 0)), '')"
    distinct_texts = materialize(
        extend(
            masked_lines.groupBy("reject_reason", "text").agg(
                *named_columns(**_LINE_AGGREGATES)
            ),
            skeleton=f"concat(IF({is_other_format} AND left(text, 1) IN ('[', '{{', '('), left(text, 1), ''), {placeholders})",
            layout=f"IF({is_other_format}, md5({_apply_masks('text', _WORD_MASK)}), NULL)",
        )
    )
    skeleton_keys = ["reject_reason", "skeleton"]
    layouts = (
        distinct_texts.filter("layout IS NOT NULL")
        .groupBy(*skeleton_keys, "layout")
        .agg(*named_columns(size="sum(line_count)"))
    )
    top_layouts = top_per_group(
        layouts.filter(f"size >= {min_lines}"),
        formats_per_skeleton,
        skeleton_keys,
        ["-size", "layout"],
    )
    cluster_keys = [*skeleton_keys, "rank"]
    clustered = extend(
        null_safe_join(distinct_texts, top_layouts, [*skeleton_keys, "layout"], "left"),
        words=tokens("text"),
    )
    totals = clustered.groupBy(*cluster_keys).agg(*named_columns(**_LINE_AGGREGATES))
    pattern = "IF(line_count > 1, coalesce(shared_text, '(blank)'), '(other)')"
    return (
        null_safe_join(
            totals,
            _extract_common_template(clustered, cluster_keys),
            cluster_keys,
            "left",
        )
        .groupBy("reject_reason", *named_columns(pattern=pattern))
        .agg(*named_columns(**_LINE_AGGREGATES))
    )


def _find_literal_segments(
    path_segments: DataFrame, group_keys: Sequence[str], min_path_share: float
) -> DataFrame:
    """Return the ``segment`` values that stay literal in each group, given one row per distinct path."""
    segment_stats = extend(
        path_segments.groupBy(*group_keys, "segment").agg(
            *named_columns(
                paths="count(*)", good="sum(hits - errors)", bad="sum(errors)"
            )
        ),
        served="IF(good >= 2 AND good > bad, good, NULL)",
    )
    group_stats = segment_stats.groupBy(*group_keys).agg(
        *named_columns(all_paths="sum(paths)", typical="exp(avg(ln(nullif(good, 0))))")
    )
    with_group_stats = materialize(
        null_safe_join(segment_stats, group_stats, group_keys)
    )
    is_rare = f"good = 1 OR good BETWEEN 1 AND {_RARE_SHARE} * typical"
    rare_counts = with_group_stats.groupBy(*group_keys).agg(
        *named_columns(rare_words=f"count_if({is_rare})")
    )
    is_frequent = f"served >= typical * least(pow(rare_words / {_MIN_TAIL_SIZE}, 3), {_DOMINANCE_RATIO})"
    is_structural = f"paths >= {min_path_share} * all_paths AND (paths > 1 OR good > 0)"
    return (
        null_safe_join(with_group_stats, rare_counts, group_keys)
        .filter(f"{is_frequent} OR {is_structural}")
        .select(*group_keys, "segment")
    )


def _extract_common_template(
    texts: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Build each cluster's template from the ``words`` common to all its texts.

    Texts of unequal length are left-aligned over their common prefix and right-aligned after it.
    """
    token_pairs = extend(
        texts.selectExpr(
            *cluster_keys,
            "size(words) AS length",
            "posexplode(arrays_zip(words, reverse(words)))",
        ),
        front="col.words",
        back="col.`1`",
    )
    common_token_aggs = {
        side: f"IF(min({side}) = max({side}), min({side}), '<*>')"
        for side in ("front", "back")
    }
    length_aggs = {"shortest": "min(length)", "longest": "max(length)"}
    cluster_tokens = (
        token_pairs.groupBy(*cluster_keys, "pos")
        .agg(*named_columns(**common_token_aggs, **length_aggs))
        .groupBy(*cluster_keys)
        .agg(
            *named_columns(
                words="sort_array(collect_list(struct(pos, front, back)))",
                shortest="min(shortest)",
                longest="max(longest)",
            )
        )
    )
    aligned = extend(
        cluster_tokens,
        _opening="int(least(array_position(array_append(words.front, '<*>'), '<*>') - 1, shortest))",
        _ends="""concat(slice(words.front, 1, _opening), array('<*>'),
                        reverse(slice(words.back, 1, shortest - _opening)))""",
        shared_text=r"""regexp_replace(
            array_join(IF(shortest = longest, words.front, _ends), ' '), r'(?<=<\*>) <\*>', '')""",
    )
    return aligned.select(*cluster_keys, "shared_text")


def _apply_masks(text: str, masks: dict[str, str]) -> str:
    return reduce(
        lambda sql, pattern: f"regexp_replace({sql}, {literal(pattern)}, '{masks[pattern]}')",
        masks,
        text,
    )
