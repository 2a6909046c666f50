"""Client behaviour models trained with MLlib: bot classification and clustering."""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.numbers import CLIENT_ERROR
from logloom.functions.sql import extend, named_columns
from logloom.functions.times import HOUR, period
from logloom.functions.urls import (
    ASSET_PREFIX,
    SERVICE_PREFIX,
    has_path_prefix,
    request_path,
)
from logloom.sources.scratch import materialize_and_measure

logger = logging.getLogger(__name__)

# Each feature is the fraction of a client's requests that match the predicate.
_CLUSTERING_FEATURES = {"error_share": CLIENT_ERROR, "direct_share": "referrer IS NULL"}
_BOT_FEATURES = {
    **_CLUSTERING_FEATURES,
    "asset_share": has_path_prefix("uri", ASSET_PREFIX),
    "service_share": has_path_prefix("uri", SERVICE_PREFIX),
    "login_share": "remote_user NOT IN ('', '-')",
    "cached_share": "status = 304",
    "get_share": "method = 'GET'",
    "old_protocol_share": "startswith(protocol, 'HTTP/1')",
    "platform_agent_share": "contains(user_agent, '(')",
    "robot_agent_share": "contains(user_agent, 'bot') OR contains(user_agent, 'Bot')",
}
_COUNT_COLUMNS = ("hits", "unique_paths", "active_hours")
_LOG_COUNT_FEATURES = [f"log1p({column})" for column in _COUNT_COLUMNS]
_SCORE_DECIMALS = 6


@dataclass(frozen=True)
class BotModel:
    """Logistic regression model. ``weights`` are keyed by SQL expressions over :func:`build_bot_features`."""

    intercept: float
    weights: dict[str, float]


def build_bot_features(requests: DataFrame) -> DataFrame:
    """Return one row of bot model features per IP address, based only on its behaviour."""
    return _aggregate_client_features(requests, _BOT_FEATURES)


def train_bot_model(features_df: DataFrame, labels: DataFrame) -> BotModel:
    """Train a bot-versus-human classifier, excluding held-out and null labels.

    If either class has no examples, the model gives every client the smoothed bot prior.
    """
    feature_exprs = [*_LOG_COUNT_FEATURES, *_BOT_FEATURES]
    train_labels = labels.filter("NOT held_out AND is_bot IS NOT NULL")
    train_df, class_counts = materialize_and_measure(
        features_df.join(
            train_labels.selectExpr("ip", "double(is_bot) AS label"), "ip"
        ),
        bots="count_if(label = 1)",
        people="count_if(label = 0)",
    )
    if not (class_counts["bots"] and class_counts["people"]):
        logger.warning(
            "Nothing to learn from %(bots)d bots and %(people)d people", class_counts
        )
        return BotModel(
            math.log((class_counts["bots"] + 1) / (class_counts["people"] + 2)), {}
        )
    lr_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        _with_feature_vector(train_df, feature_exprs)
    )
    weights = dict(
        zip(feature_exprs, lr_model.coefficients.toArray().tolist(), strict=True)
    )
    return BotModel(lr_model.intercept, weights)


def score_bots(features_df: DataFrame, model: BotModel) -> DataFrame:
    """Score each client from 0 (human) to 1 (bot)."""
    terms = [
        f"{model.intercept!r}D",
        *(f"{weight!r}D * {feature}" for feature, weight in model.weights.items()),
    ]
    score_expr = f"round(1 / (1 + exp(-({' + '.join(terms)}))), {_SCORE_DECIMALS})"
    return features_df.select(
        "ip",
        "hits",
        *named_columns(bot_score=score_expr, predicted_bot="bot_score >= 0.5"),
    )


def held_out_quality(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Evaluate :func:`score_bots` against the held-out labels and return one row of metrics.

    ``roc_auc`` is exact: the probability that a bot scores higher than a human, with ties counting as half.
    """
    holdout_df = scores.join(labels.filter("held_out AND is_bot IS NOT NULL"), "ip")
    # Scores are rounded to six decimals, which bounds the number of rows in the global sort.
    per_score = holdout_df.groupBy("bot_score", "predicted_bot").agg(
        *named_columns(bots="count_if(is_bot)", people="count_if(NOT is_bot)")
    )
    cumulative_df = extend(
        per_score, beaten="sum(people) OVER (ORDER BY bot_score) - people / 2"
    )
    true_positives = "sum(IF(predicted_bot, bots, 0))"
    return cumulative_df.select(
        *named_columns(
            held_out_bots="coalesce(sum(bots), 0)",
            held_out_people="coalesce(sum(people), 0)",
            roc_auc="try_divide(sum(bots * beaten), double(sum(bots)) * sum(people))",
            bot_precision=f"try_divide({true_positives}, sum(IF(predicted_bot, bots + people, 0)))",
            bot_recall=f"try_divide({true_positives}, sum(bots))",
        )
    )


def cluster_clients(
    requests: DataFrame, num_clusters: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster clients by behaviour into unlabelled groups such as readers, crawlers and scanners.

    Runs k-means on three log-transformed counts and two ratios, each scaled to unit variance.
    """
    feature_exprs = [*_LOG_COUNT_FEATURES, *_CLUSTERING_FEATURES]
    features_df, stats = materialize_and_measure(
        _aggregate_client_features(requests, _CLUSTERING_FEATURES),
        **{
            f"spread_{i}": f"stddev_pop({expr})" for i, expr in enumerate(feature_exprs)
        },
    )
    stddevs = (stats[f"spread_{i}"] or 0 for i in range(len(feature_exprs)))
    scaled_exprs = [
        f"{expr} / {stddev!r}D"
        for expr, stddev in zip(feature_exprs, stddevs)
        if stddev > 1e-9
    ]
    if not scaled_exprs:
        return extend(features_df, cluster="0")
    vectors_df = _with_feature_vector(features_df, scaled_exprs)
    model = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster").fit(
        vectors_df
    )
    return model.transform(vectors_df).drop("features")


def _aggregate_client_features(
    requests: DataFrame, predicates: dict[str, str]
) -> DataFrame:
    flags_df = requests.select(
        "ip",
        *named_columns(path=request_path("uri"), hour=period("ts", HOUR), **predicates),
    )
    return flags_df.groupBy("ip").agg(
        *named_columns(
            hits="count(*)",
            unique_paths="count(DISTINCT path)",
            active_hours="count(DISTINCT hour)",
            **{feature: f"count_if({feature}) / count(*)" for feature in predicates},
        )
    )


def _with_feature_vector(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(feature_exprs)})"))
    )
