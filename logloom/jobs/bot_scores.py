"""Classify each client as a human or a bot, and save the model and its evaluation metrics."""

import json
import logging
from dataclasses import asdict
from os import fspath

from pyspark.sql import DataFrame

from logloom.analytics import behaviour
from logloom.sources.filesystem import Location, StoragePath
from logloom.sources.outputs import overwrite_table
from logloom.sources.scratch import materialize

logger = logging.getLogger(__name__)


def classify_clients(
    requests: DataFrame, labels: DataFrame, output: Location
) -> DataFrame:
    """Train a model on the training split of the labels, then write and return every client's score.

    Writes the ``scores`` table under ``output``, along with ``model.json``, which contains the model
    weights and the evaluation metrics on the held-out labels.
    """
    features_df = materialize(behaviour.build_bot_features(requests))
    model = behaviour.train_bot_model(features_df, labels)
    scores_df = overwrite_table(
        behaviour.score_bots(features_df, model), f"{fspath(output)}/scores"
    )
    metrics = behaviour.held_out_quality(scores_df, labels).first().asDict()
    logger.info("Quality on held-out labels: %s", metrics)
    model_json = json.dumps({**asdict(model), "held_out_quality": metrics}, indent=2)
    StoragePath(requests.sparkSession, f"{fspath(output)}/model.json").write_text(
        model_json
    )
    return scores_df
