"""Anomaly detection and one-week forecasts based on each site's hourly and weekday/weekend seasonality.

Requests without a site are excluded. After the initial aggregation, every step works on one row per
site and hour, regardless of traffic volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from logloom.functions.sql import extend, named_columns
from logloom.functions.times import HOUR, period, period_start
from logloom.operators.periods import fill_gaps, fill_gaps_between
from logloom.sources.scratch import materialize

_HOURS_PER_WEEK = 168
# Hour 0 (the Unix epoch) falls on a Thursday.
_IS_WEEKEND = f"pmod(hour + 72, {_HOURS_PER_WEEK}) >= 120"
# Exponential decay factor for forecasts: a week's weight relative to the following week.
_WEEKLY_DECAY = 0.85
# A site is treated as fully active once its cumulative share of decay-weighted traffic reaches this value.
_OPENING_SHARE = 0.01

_SITE_WINDOW = "OVER (PARTITION BY site)"
# Peer hours share the same hour of day and day type (weekday or weekend).
_PEER_HOURS_WINDOW = f"OVER (PARTITION BY site, pmod(hour, 24), {_IS_WEEKEND})"


def traffic_anomalies(requests: DataFrame, threshold: float = 6) -> DataFrame:
    """Return the hours in which a site's traffic is an outlier for that hour of day and day type.

    ``score`` is the distance from the median in median absolute deviations, so the spikes and drops
    being detected do not distort the baseline.
    """
    hourly = fill_gaps(_count_hourly_hits(requests), ["site"], "hour").filter(
        "site IS NOT NULL"
    )
    with_median = extend(hourly, usual_hits=f"median(hits) {_PEER_HOURS_WINDOW}")
    with_mad = extend(
        with_median,
        spread=f"greatest(median(abs(hits - usual_hits)) {_PEER_HOURS_WINDOW}, 1D)",
    )
    return with_mad.selectExpr(
        "site",
        f"{period_start('hour', HOUR)} AS hour_start",
        "hits",
        "usual_hits",
        "spread",
        "(hits - usual_hits) / spread AS score",
    ).filter(f"abs(score) >= {threshold}")


def traffic_forecast(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Forecast each site's hourly requests for the week starting at ``cutoff``, using only earlier data.

    ``actual_hits`` holds the observed count and does not affect ``forecast_hits``.
    """
    if cutoff.tzinfo is None or cutoff.timestamp() % HOUR:
        raise ValueError("the cutoff must be a whole UTC hour with a time zone")
    baseline = _build_weekly_baseline(
        requests, first_hour=int(cutoff.timestamp()) // HOUR
    )
    return _denoise_baseline(baseline).selectExpr(
        "site",
        f"{period_start('hour', HOUR)} AS hour_start",
        "actual_hits",
        "greatest(expected, 0D) AS forecast_hits",
    )


def _count_hourly_hits(requests: DataFrame) -> DataFrame:
    return requests.groupBy("site", *named_columns(hour=period("ts", HOUR))).agg(
        *named_columns(hits="count(*)")
    )


def _build_weekly_baseline(requests: DataFrame, first_hour: int) -> DataFrame:
    """Return the week starting at ``first_hour`` with ``actual_hits`` and the baseline ``typical``.

    The baseline is an exponentially weighted average of earlier weeks. Weeks without traffic count as zeros
    to the extent that the site already existed. That is estimated from its cumulative share of traffic, so
    an isolated request from a reset clock has a negligible effect.
    """
    last_hour = first_hour + _HOURS_PER_WEEK - 1
    hourly = _count_hourly_hits(requests).filter(
        f"site IS NOT NULL AND hour <= {last_hour}"
    )
    decayed = materialize(
        extend(
            hourly,
            age=f"({last_hour} - hour) div {_HOURS_PER_WEEK}",
            faded=f"pow({_WEEKLY_DECAY}, age - 1) * hits",
        )
    )
    cumulative_share = f"try_divide(sum(faded) OVER (PARTITION BY site ORDER BY age DESC), sum(faded) {_SITE_WINDOW})"
    # Each active week also accounts for the weights of the empty weeks that follow it.
    active_weeks = extend(
        decayed.filter("age > 0")
        .groupBy("site", "age")
        .agg(*named_columns(faded="sum(faded)")),
        existed=f"least({cumulative_share} / {_OPENING_SHARE}, 1)",
        next_age="lag(age, 1, 0) OVER (PARTITION BY site ORDER BY age)",
    ).drop("faded")
    span_weight = f"(pow({_WEEKLY_DECAY}, next_age) - pow({_WEEKLY_DECAY}, age)) / (1 - {_WEEKLY_DECAY})"
    total_weights = active_weeks.groupBy("site").agg(
        *named_columns(all_weights=f"sum(existed * {span_weight})")
    )
    by_hour_of_week = (
        decayed.join(active_weeks, ["site", "age"], "left")
        .groupBy("site", *named_columns(hour=f"hour + age * {_HOURS_PER_WEEK}"))
        .agg(
            *named_columns(
                weighted_hits="sum(IF(age > 0, existed * faded, 0))",
                actual_hits="sum(IF(age = 0, hits, 0))",
            )
        )
    )
    full_week = fill_gaps_between(
        by_hour_of_week, ["site"], "hour", first_hour, last_hour
    )
    return extend(
        full_week.join(total_weights, "site"), typical="weighted_hits / all_weights"
    )


def _denoise_baseline(baseline: DataFrame) -> DataFrame:
    """Add ``expected``, a denoised estimate of ``typical``.

    Fits an intercept, a weekend indicator and two daily harmonics by least squares. The mean residual of
    each group of peer hours is then added back, shrunk according to the noise level: almost none of it on
    a low-traffic site, and all of it on a high-traffic one.
    """
    # The regressors are uncorrelated over a full week, so each slope can come from a simple regression.
    harmonics = [
        f"{trig_func}(pmod(hour, 24) * {k} * pi() / 12)"
        for k in (1, 2)
        for trig_func in ("sin", "cos")
    ]
    effects = " + ".join(
        f"regr_slope(typical, {x}) {_SITE_WINDOW} * ({x} - avg({x}) {_SITE_WINDOW})"
        for x in [f"int({_IS_WEEKEND})", *harmonics]
    )
    fitted = extend(baseline, smooth=f"avg(typical) {_SITE_WINDOW} + {effects}")
    with_residuals = extend(
        fitted,
        shared=f"avg(typical - smooth) {_PEER_HOURS_WINDOW}",
        noise=f"var_samp(typical - smooth) {_PEER_HOURS_WINDOW} / count(*) {_PEER_HOURS_WINDOW}",
    )
    shrinkage_factor = f"greatest(1 - try_divide(avg(noise) {_SITE_WINDOW}, avg(shared * shared) {_SITE_WINDOW}), 0)"
    return extend(with_residuals, expected=f"smooth + {shrinkage_factor} * shared")
