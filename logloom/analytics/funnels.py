"""Funnel analysis: conversion and drop-off across a sequence of pages within a time window."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from logloom.analytics.navigation import VISITOR_KEY, page_views
from logloom.functions.sql import extend, literal, named_columns
from logloom.operators.joins import union_all
from logloom.operators.ordered import (
    HOT_GROUP_ROWS,
    hot_group_filter,
    with_previous_unsliced,
    with_previous,
)
from logloom.operators.sessions import SESSION_GAP_SECONDS
from logloom.sources.scratch import materialize

_ORDER_COLUMNS = ("second", "request_id")


class FunnelStep(NamedTuple):
    """A funnel step that matches page views by exact ``path``, or by prefix if ``is_prefix`` is set."""

    path: str
    is_prefix: bool = False

    @property
    def condition(self) -> str:
        return (
            f"startswith(path, {literal(self.path)})"
            if self.is_prefix
            else f"path = {literal(self.path)}"
        )


def visit_funnel(
    requests: DataFrame,
    steps: Sequence[FunnelStep],
    within: int = SESSION_GAP_SECONDS,
    skew_threshold: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Return ``(site, step_no, visitors, conversion)`` for each step and each site with page views.

    A visitor reaches a step by viewing every step up to it in order, with the last view at most ``within``
    seconds after the first. Other views may occur in between, and every attempt is considered. ``conversion``
    is the share of the previous step's visitors; it is null for the first step and after a step with no visitors.

    Non-skewed visitors need one shuffle for all steps. Hot keys, visitors with more than ``skew_threshold``
    views, are split into slices to avoid skew.
    """
    if not steps or within < 0:
        raise ValueError(
            "a funnel needs at least one step, and a time limit that is not negative"
        )
    views = extend(page_views(requests), second="unix_seconds(ts)")
    step_flags = {
        f"is_{step_no}": step.condition for step_no, step in enumerate(steps, 1)
    }
    step_views = views.select(
        *VISITOR_KEY, *_ORDER_COLUMNS, *named_columns(**step_flags)
    ).filter(" OR ".join(step_flags))

    def compute_furthest_step(
        df: DataFrame, add_previous: Callable[[DataFrame, str], DataFrame]
    ) -> DataFrame:
        """Return the furthest step each visitor reached.

        Only the most recently started attempt is tracked per step, since it has the most time remaining.
        """
        df = extend(df, begun_1="IF(is_1, second, NULL)")
        for step_no in range(2, len(steps) + 1):
            attempt_start = {
                f"begun_{step_no}": f"IF(is_{step_no} AND second - previous <= {within}, previous, NULL)"
            }
            df = extend(add_previous(df, f"begun_{step_no - 1}"), **attempt_start).drop(
                "previous"
            )
        reached_exprs = ", ".join(
            f"IF(begun_{step_no} IS NULL, 0, {step_no})"
            for step_no in range(1, len(steps) + 1)
        )
        return df.groupBy(*VISITOR_KEY).agg(
            *named_columns(reached=f"max(greatest(0, {reached_exprs}))")
        )

    is_hot_key = hot_group_filter(step_views, VISITOR_KEY, skew_threshold)
    non_skewed_df = step_views.filter(f"NOT {is_hot_key or 'false'}")
    visitor_dfs = [
        compute_furthest_step(
            non_skewed_df,
            lambda df, value: with_previous_unsliced(
                df, VISITOR_KEY, _ORDER_COLUMNS, value
            ),
        )
    ]
    if is_hot_key:
        skewed_df = step_views.filter(is_hot_key)
        visitor_dfs += [
            compute_furthest_step(
                skewed_df,
                lambda df, value: materialize(
                    with_previous(df, VISITOR_KEY, _ORDER_COLUMNS, value, 0)
                ),
            )
        ]

    count_exprs = ", ".join(
        f"count_if(reached >= {step_no})" for step_no in range(1, len(steps) + 1)
    )
    per_site = (
        union_all([*visitor_dfs, views.select("site")])
        .groupBy("site")
        .agg(*named_columns(counts=f"array({count_exprs})"))
    )
    return per_site.selectExpr(
        "*", "posexplode(counts) AS (earlier_steps, visitors)"
    ).selectExpr(
        "site",
        "earlier_steps + 1 AS step_no",
        "visitors",
        "try_divide(visitors, get(counts, earlier_steps - 1)) AS conversion",
    )
