"""Predefined queries that run the models on a dataset.

Queries with a cutoff train on the events before it and evaluate on those from it onward. The
evaluation metrics are logged and written alongside the result.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from playmart.functions.times import timestamp_literal
from playmart.learning import propensity
from playmart.learning.recommendations import Recommender
from playmart.learning.segments import segment_listeners
from playmart.sources.dataset import Dataset
from playmart.storage.scratch import create_scratch_folder

CUTOFF = date(2025, 2, 21)

_log = logging.getLogger(__name__)


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unheard artists per listener, based on their plays before the cutoff."""
    events = Dataset(spark, data_dir).events
    before_cutoff = col("ts") < timestamp_literal(cutoff)
    model = Recommender(events.filter(before_cutoff))
    return _write_with_quality_report(
        "recommendations",
        model.recommendations(),
        lambda stored_df: model.hit_rates(stored_df, events.filter(~before_cutoff)),
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each recent listener's probability of no plays in the four weeks from the cutoff."""
    return _predict_and_evaluate(
        "churn", Dataset(spark, data_dir).events, propensity.CHURN, cutoff
    )


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each free listener's probability of subscribing in the four weeks from the cutoff."""
    return _predict_and_evaluate(
        "upgrades", Dataset(spark, data_dir).events, propensity.UPGRADE, cutoff
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day they listen."""
    return segment_listeners(Dataset(spark, data_dir).events)


def _predict_and_evaluate(
    name: str, events: DataFrame, task: propensity.PredictionTask, cutoff: date
) -> DataFrame:
    return _write_with_quality_report(
        name,
        propensity.predict(events, task, cutoff),
        lambda stored_df: propensity.evaluate(stored_df, events, task, cutoff),
    )


def _write_with_quality_report(
    name: str, result_df: DataFrame, evaluate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the result and its metrics row (``quality.json``), then return the stored result."""
    spark = result_df.sparkSession
    folder = create_scratch_folder(spark, name)
    result_df.write.parquet(folder / "result")
    stored_df = spark.read.schema(result_df.schema).parquet(folder / "result")
    metrics_json = json.dumps(evaluate(stored_df).first().asDict())
    folder.write_text("quality.json", metrics_json)
    _log.info("quality of the %s in %s: %s", name, folder.uri, metrics_json)
    return stored_df
