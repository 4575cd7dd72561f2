"""Predict each listener's propensity to churn or upgrade in the four weeks from a cutoff.

A logistic regression is trained on earlier cutoffs whose four-week label windows end by the
prediction cutoff, so events on or after the cutoff cannot leak into the model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, explode, expr, lit

from playmart.functions.times import timestamp_literal
from playmart.operators.events import PLAY_PAGE
from playmart.operators.rows import filter_non_null
from playmart.session import create_local_df
from playmart.storage.scratch import materialize_with_metrics

HORIZON_DAYS = 28

# Training cutoffs, in days before the prediction cutoff.
_TRAINING_OFFSET_DAYS = (28, 35, 42, 49)

_PLAY_CONDITION = f"page = '{PLAY_PAGE}'"

# Events counted per user over the four weeks before a cutoff.
_COUNTED_EVENTS = {
    "plays": _PLAY_CONDITION,
    "free_events": "level = 'free'",
    "paid_events": "level = 'paid'",
    "likes": "page = 'Like'",
    "dislikes": "page = 'Dislike'",
    "errors": "page = 'Error'",
    "adverts": "page = 'Advert'",
    "upgrade_views": "page = 'Upgrade'",
    "downgrade_views": "page = 'Downgrade'",
    "closings": "page = 'CloseAccount'",
}

_FEATURES = (
    "log1p(plays)",
    "log1p(active_days)",
    "log1p(recent_days)",
    "log(idle_days)",
    "idle_days",
    "log(known_days)",
    "sign(closings)",
    "sign(paid_events)",
    "log1p(upgrade_views)",
    *(
        f"{count_col} / (plays + 20)"
        for count_col in (
            "likes",
            "dislikes",
            "errors",
            "adverts",
            "upgrade_views",
            "downgrade_views",
        )
    ),
)


@dataclass(frozen=True)
class PredictionTask:
    """A binary prediction task defined by SQL predicates.

    Attributes:
        asked_of: Predicate selecting eligible users by their event counts in the four weeks
            before the cutoff.
        event: Predicate for the events that determine the label in the four weeks from the cutoff.
        if_present: If true, the label is positive when such an event occurs; otherwise it is
            positive when none does.
        last_time: The timestamp column returned with each user, ``last_play`` or ``last_seen``.
    """

    asked_of: str
    event: str
    if_present: bool
    last_time: str


CHURN = PredictionTask(
    "plays > 0", _PLAY_CONDITION, if_present=False, last_time="last_play"
)
UPGRADE = PredictionTask(
    "free_events > 0 AND paid_events = 0",
    "page = 'SubmitUpgrade'",
    if_present=True,
    last_time="last_seen",
)


def predict(events: DataFrame, task: PredictionTask, cutoff: date) -> DataFrame:
    """Return each eligible user with the predicted ``probability`` of the outcome.

    Unless the training data contains both classes, every user gets the smoothed positive rate.
    """
    history = filter_non_null(events, "userid").filter(
        col("ts") < timestamp_literal(cutoff)
    )
    examples, metrics = materialize_with_metrics(
        _build_examples(history, task, cutoff),
        "examples",
        count=expr("count_if(lead > 0)"),
        positives=expr("count_if(lead > 0 AND label = 1)"),
    )
    if 0 < metrics["positives"] < metrics["count"]:
        probability = _fit_model(examples.filter("lead > 0"))
    else:
        probability = lit((metrics["positives"] + 1) / (metrics["count"] + 2))
    return examples.filter("lead = 0").select(
        "user_id", task.last_time, F.round(probability, 8).alias("probability")
    )


def evaluate(
    predictions: DataFrame, events: DataFrame, task: PredictionTask, cutoff: date
) -> DataFrame:
    """Return one row of metrics comparing predictions with outcomes in the next four weeks."""
    end = cutoff + timedelta(days=HORIZON_DAYS)
    holdout = events.filter(
        (col("ts") >= timestamp_literal(cutoff)) & (col("ts") < timestamp_literal(end))
    )
    users_with_event = holdout.filter(task.event).selectExpr(
        "userid AS user_id", "true AS present"
    )
    outcomes, metrics = materialize_with_metrics(
        predictions.join(users_with_event.distinct(), "user_id", "left").selectExpr(
            "probability", f"double((present IS NOT NULL) = {task.if_present}) AS label"
        ),
        "outcomes",
        users=count("*"),
        true_share=avg("label"),
        mean_probability=avg("probability"),
    )
    has_both_classes = metrics["users"] and 0 < metrics["true_share"] < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(outcomes) if has_both_classes else None
    return create_local_df(
        events.sparkSession,
        [(metrics["users"], metrics["true_share"], metrics["mean_probability"], auc)],
        "users bigint, true_share double, mean_probability double, auc double",
    )


def _fit_model(examples: DataFrame) -> Column:
    """Fit the model and return it as a SQL expression over ``features`` so scoring uses codegen."""
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    model = LogisticRegression(regParam=0.02, maxIter=50, tol=1e-4).fit(training_df)
    terms = [
        f"{weight}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    return expr(f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))")


def _build_examples(
    history: DataFrame, task: PredictionTask, cutoff: date
) -> DataFrame:
    """Build features and a label per user and ``lead``, the offset in days before ``cutoff``."""
    daily_df = history.groupBy(
        "userid", datediff(lit(cutoff), "ts").alias("days_ago")
    ).agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in _COUNTED_EVENTS.items()
        ),
        expr(f"count_if({task.event}) AS deciding"),
        expr(f"max(if({_PLAY_CONDITION}, ts, NULL)) AS last_play"),
        F.max("ts").alias("last_seen"),
    )
    lookback_filter = "FILTER (WHERE age > 0)"
    return (
        daily_df.withColumn("lead", explode(lit([0, *_TRAINING_OFFSET_DAYS])))
        .withColumn("age", expr("days_ago - lead"))
        .filter(f"age > -{HORIZON_DAYS} AND age <= {HORIZON_DAYS}")
        .groupBy("userid", "lead")
        .agg(
            *(
                expr(f"sum({name}) {lookback_filter} AS {name}")
                for name in _COUNTED_EVENTS
            ),
            expr(f"count(*) {lookback_filter} AS active_days"),
            expr("count_if(age BETWEEN 1 AND 7) AS recent_days"),
            expr(f"min(age) {lookback_filter} AS idle_days"),
            expr("max(age) AS known_days"),
            expr(f"max({task.last_time}) {lookback_filter} AS {task.last_time}"),
            expr("count_if(age <= 0 AND deciding > 0) > 0 AS present"),
        )
        .filter(task.asked_of)
        .selectExpr(
            "userid AS user_id",
            "lead",
            task.last_time,
            f"array({', '.join(f'double({feature})' for feature in _FEATURES)}) AS features",
            f"double(present = {task.if_present}) AS label",
        )
    )
