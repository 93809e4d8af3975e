"""Prediction of which users will return within a given horizon."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.times import HOUR, elapsed
from streamtally.operators.learning import (
    EvaluationResult,
    area_under_roc,
    train_classifier,
    with_probability,
)
from streamtally.plans.events import game_events
from streamtally.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Default prediction time and horizon.
CUT_OFF = datetime(2024, 11, 4, tzinfo=timezone.utc)
HORIZON = timedelta(hours=48)
FEATURES = ["days_away", "log_hours_away", "recent_hours", "recent_days"]
_RECENT_DAYS = 3
# Cap on ``days_away``, so that a few long-inactive users do not dominate its scale.
_LONG_ABSENCE_DAYS = 30


def build_activity_features(events: DataFrame, cut_off: datetime) -> DataFrame:
    """Build recency and frequency features as of ``cut_off`` for each user active before it.

    Frequency uses a fixed lookback window, so it is comparable across cut-offs.
    """
    hours_ago = F.col("hours_ago")
    hourly_activity = (
        events.where(F.col("received_at") < cut_off)
        .groupBy(
            "user_name", elapsed("received_at", F.lit(cut_off), HOUR).alias("hours_ago")
        )
        .agg(F.count("*").alias("events"), F.max("received_at").alias("latest"))
    )
    active_day_flags = (
        F.max((F.floor(hours_ago / 24) == day).cast("int"))
        for day in range(_RECENT_DAYS)
    )
    return hourly_activity.groupBy("user_name").agg(
        F.sum("events").alias("past_events"),
        F.max("latest").alias("last_received_at"),
        F.least(F.min(hours_ago) / 24, F.lit(_LONG_ABSENCE_DAYS)).alias("days_away"),
        F.log1p(F.min(hours_ago)).alias("log_hours_away"),
        F.log1p(F.count_if(hours_ago < 24 * _RECENT_DAYS)).alias("recent_hours"),
        sum(active_day_flags).alias("recent_days"),
    )


def with_return_label(
    users: DataFrame, events: DataFrame, cut_off: datetime, horizon: timedelta
) -> DataFrame:
    """Add ``returned``: whether any of the user's events arrived in ``[cut_off, cut_off + horizon)``."""
    received_at = F.col("received_at")
    horizon_events = events.where(
        (received_at >= cut_off) & (received_at < cut_off + horizon)
    )
    returning_users = horizon_events.select(
        "user_name", F.lit(True).alias("returned")
    ).distinct()
    return users.join(returning_users, "user_name", "left").fillna(False, ["returned"])


def run_return_prediction(
    events: DataFrame,
    model_path: str,
    cut_off: datetime = CUT_OFF,
    horizon: timedelta = HORIZON,
) -> EvaluationResult:
    """Predict which users return after ``cut_off``, and evaluate against the actual outcomes.

    Training uses a cut-off one horizon earlier, so all training labels are known by ``cut_off``.
    Every user active before that earlier cut-off is a training example.
    """
    train_cut_off = cut_off - horizon
    train_df = materialize(
        with_return_label(
            build_activity_features(events, train_cut_off),
            events,
            train_cut_off,
            horizon,
        )
    )
    train_classifier(train_df, FEATURES, "returned", model_path)
    model = PipelineModel.load(model_path)
    predictions = with_probability(
        build_activity_features(events, cut_off), model, "return_probability"
    )
    eval_df = materialize(with_return_label(predictions, events, cut_off, horizon))
    auc = area_under_roc(eval_df, "returned", "return_probability")
    log.info("return model %s: area under the ROC curve is %s", model_path, auc)
    return EvaluationResult(eval_df.drop(*FEATURES, "returned"), auc)


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's probability of playing again within two days of the cut-off."""
    model_path = new_folder(spark, "return_model")
    return run_return_prediction(game_events(spark, data_dir), model_path).rows
