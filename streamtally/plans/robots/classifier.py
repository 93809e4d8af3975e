"""Robot classifiers trained on gameplay features and moderator labels."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import HOUR, MILLISECOND, SECOND, elapsed
from streamtally.operators.learning import (
    EvaluationResult,
    area_under_roc,
    train_classifier,
    with_probability,
)
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.sessions import SESSION_GAP
from streamtally.operators.totals import with_window_start
from streamtally.plans.events import game_events
from streamtally.plans.live.messages import EVENT_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS, USER_LABELS
from streamtally.streaming.intake import Branch, start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.windows import (
    window_expiry,
    watermark_deadline,
    assign_open_windows,
    is_within_lateness,
)
from streamtally.workspace import materialize, new_folder

log = logging.getLogger(__name__)

# Labels assigned at or after this time are held out of training.
HOLD_OUT_FROM = datetime(2024, 11, 10, tzinfo=timezone.utc)
USER_FEATURES = [
    "volume",
    "burst_size",
    "pause",
    "irregularity",
    "hop_rate",
    "has_hopped",
]
HOUR_FEATURES = ["volume", "density", "pause", "is_lone", "has_hopped"]
_SLOTS_PER_WINDOW = 60


def with_train_test_split(
    labels: DataFrame, hold_out_from: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Drop null labels and assign the rest to ``train`` or ``test`` by labelling time."""
    split = F.when(F.col("labelled_at") < hold_out_from, "train").otherwise("test")
    known_labels = labels.where(F.isnotnull("is_robot"))
    return known_labels.select("user_name", "is_robot", split.alias("label_use"))


def user_features(events: DataFrame) -> DataFrame:
    """Build per-user features for event volume, rate, timing regularity and team switching."""
    lagged_events = with_preceding_aggregates(
        events.select("user_name", "team_name", "event_time", "event_id"),
        ["user_name"],
        [F.unix_micros("event_time"), F.col("event_id")],
        previous={
            "time_before": F.col("event_time"),
            "team_before": F.col("team_name"),
        },
    )
    gap_ms = elapsed("time_before", "event_time", MILLISECOND)
    pause_ms = F.when(gap_ms < SESSION_GAP // MILLISECOND, gap_ms)
    user_stats = lagged_events.groupBy("user_name").agg(
        F.count("*").alias("events"),
        F.count(pause_ms).alias("pauses"),
        F.sum(pause_ms).alias("paused"),
        F.sum(pause_ms * pause_ms).alias("squares"),
        F.count_if(F.col("team_name") != F.col("team_before")).alias("hops"),
    )
    events = F.col("events")
    pause_count = F.col("pauses")
    team_switches = F.col("hops")
    mean = F.try_divide("paused", pause_count)
    variance = F.greatest(F.try_divide("squares", pause_count) - mean * mean, F.lit(0))

    def shrink_to_prior(observed: Column, prior: Column) -> Column:
        """Shrink the observed value towards a prior, as estimates from few pauses are noisy."""
        return (F.coalesce(observed, prior) * pause_count + 3 * prior) / (
            pause_count + 3
        )

    return user_stats.select(
        "user_name",
        F.log(events).alias("volume"),
        F.log(events / (events - pause_count)).alias("burst_size"),
        shrink_to_prior(F.log1p(mean / 1000), F.log1p(F.lit(30))).alias("pause"),
        shrink_to_prior(F.try_divide(F.sqrt(variance), mean), F.lit(1)).alias(
            "irregularity"
        ),
        F.sqrt(team_switches / events).alias("hop_rate"),
        (team_switches > 0).cast("double").alias("has_hopped"),
    )


def run_robot_classifier(
    events: DataFrame, labels: DataFrame, model_path: str
) -> EvaluationResult:
    """Train and save the model, score all users, and evaluate on the held-out test set."""
    joined = user_features(events).join(
        with_train_test_split(labels), "user_name", "left"
    )
    users = materialize(joined.fillna("none", ["label_use"]))
    split = F.col("label_use")
    train_classifier(
        users.where(split == "train"), USER_FEATURES, "is_robot", model_path
    )
    predictions = with_probability(
        users, PipelineModel.load(model_path), "robot_probability"
    )
    auc = area_under_roc(
        predictions.where(split == "test"), "is_robot", "robot_probability"
    )
    log.info(
        "robot model %s: area under the ROC curve on test users is %s", model_path, auc
    )
    return EvaluationResult(
        predictions.select("user_name", "label_use", "robot_probability"), auc
    )


def window_features(
    windowed_events: DataFrame, size: timedelta, *keys: str
) -> DataFrame:
    """Build features per user and window from a batch or streaming DataFrame.

    All aggregates are exact and of fixed size, so training and live scoring see the same values.
    """
    slot = elapsed("window_start", "event_time", size / _SLOTS_PER_WINDOW).cast("int")
    slot_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), slot)
    team_hash = F.xxhash64("team_name")
    window_stats = windowed_events.groupBy(*keys, "window_start", "user_name").agg(
        F.count("*").alias("event_count"),
        F.bit_count(F.bit_or(slot_bit)).alias("slots"),
        elapsed(F.min("event_time"), F.max("event_time"), SECOND).alias("seconds"),
        (F.min(team_hash) != F.max(team_hash)).cast("double").alias("has_hopped"),
    )
    event_count = F.col("event_count")
    return window_stats.select(
        "window_start",
        "user_name",
        "event_count",
        F.log(event_count).alias("volume"),
        F.log(event_count / F.col("slots")).alias("density"),
        F.log1p((F.col("seconds") + 30) / event_count).alias("pause"),
        (event_count == 1).cast("double").alias("is_lone"),
        "has_hopped",
    )


def train_window_model(
    events: DataFrame, labels: DataFrame, model_path: str, size: timedelta = HOUR
) -> None:
    """Train on the training users' window features, dropping late events as the live job does."""
    on_time_events = with_window_start(events, size).where(
        is_within_lateness("received_at", size)
    )
    train_labels = with_train_test_split(labels).where(F.col("label_use") == "train")
    train_df = materialize(
        window_features(on_time_events, size).join(train_labels, "user_name")
    )
    train_classifier(train_df, HOUR_FEATURES, "is_robot", model_path)


def start_robot_scores(
    events: Source, output: LiveOutput, model_path: str, size: timedelta = HOUR
) -> list[StreamingQuery]:
    """As each window closes, append the saved model's score for each user to ``robot_scores``."""
    model = PipelineModel.load(model_path)
    table = output.append_table(
        "robot_scores",
        "window_start timestamp, user_name string, event_count bigint, robot_probability double",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions = with_probability(batch_df, model, "robot_probability")
        table.append(predictions.drop(*HOUR_FEATURES), batch_id)

    def start_query(stream: DataFrame) -> StreamingQuery:
        features = window_features(assign_open_windows(stream, size), size, "closes_at")
        return output.each_batch(features, "robot_scores", score_batch)

    branch = Branch(
        "robot_scores", start_query, watermark_deadline(window_expiry(size))
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's robot probability and whether their label was used for training."""
    events = game_events(spark, data_dir)
    labels = USER_LABELS.read(spark, data_dir)
    return run_robot_classifier(events, labels, new_folder(spark, "robot_model")).rows


def live_robot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the robot probability per user and hourly window, scored as each window closes."""
    model_path = new_folder(spark, "robot_window_model")
    train_window_model(
        game_events(spark, data_dir), USER_LABELS.read(spark, data_dir), model_path
    )
    job = partial(start_robot_scores, model_path=model_path)
    return replay(spark, GAME_EVENTS, data_dir, job).read("robot_scores")
