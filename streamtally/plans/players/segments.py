"""User segmentation by session frequency, intensity and duration."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.sessions import session_length, sessions
from streamtally.plans.events import game_events
from streamtally.workspace import materialize, new_folder

NUM_SEGMENTS = 4
MEASURES = ["session_count", "events_per_session", "mean_minutes"]


def compute_engagement(events: DataFrame) -> DataFrame:
    """Compute each user's session count, and mean events and whole minutes per session."""
    return (
        sessions(events, ["user_name"])
        .groupBy("user_name")
        .agg(
            F.count("*").alias("session_count"),
            F.avg("event_count").alias("events_per_session"),
            F.avg(session_length()).alias("mean_minutes"),
        )
    )


def run_segmentation(
    events: DataFrame, model_path: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Assign each user a ``segment``, and save the scaler and k-means model to ``model_path``.

    The features are long-tailed, so they are log-transformed and standardized before clustering.
    """
    engagement = materialize(compute_engagement(events))
    if engagement.isEmpty():
        return engagement.withColumn("segment", F.lit(0))
    features = engagement.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.log, MEASURES)))
    )
    stages = [
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True),
        KMeans(k=segments, predictionCol="segment", maxIter=100, tol=2e-3, seed=1),
    ]
    model = Pipeline(stages=stages).fit(features)
    model.save(model_path)
    return model.transform(features).select("user_name", *MEASURES, "segment")


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments and return each user's engagement metrics and segment."""
    return run_segmentation(
        game_events(spark, data_dir), new_folder(spark, "segment_model")
    )
