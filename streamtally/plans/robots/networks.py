"""Graph-based robot detection using shared team memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.graphs import (
    find_connected_components,
    compute_bipartite_pagerank,
)
from streamtally.operators.totals import with_group_totals
from streamtally.plans.events import game_events
from streamtally.sources.tables import GAME_EVENTS, USER_LABELS
from streamtally.workspace import materialize

SUSPICION_STEPS = 10
SUSPICION_DAMPING = 0.85


def team_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's network: the connected component of teams linked by shared users.

    Robots switch between teams, so a robot ring appears as one network. A network is identified by
    its minimum team name. Events without a user or team name are excluded.
    """
    has_names = (F.col("user_name") != "") & (F.col("team_name") != "")
    events = GAME_EVENTS.read(spark, data_dir).where(has_names)
    memberships = materialize(events.select("user_name", "team_name").distinct())
    networks = find_connected_components(memberships, "team_name", "user_name").toDF(
        "team_name", "network"
    )
    # A user's teams are all in one network, so assign each user to one team to avoid double counting.
    user_assignments = memberships.groupBy("user_name").agg(
        F.min("team_name").alias("team_name")
    )
    teams = networks.join(
        user_assignments.groupBy("team_name").count(), "team_name", "left"
    ).select(
        "team_name",
        "network",
        F.lit(1).alias("team_count"),
        F.col("count").alias("user_count"),
    )
    size_aggs = {"team_count": F.sum, "user_count": F.sum}
    return with_group_totals(teams, ["network"], ["team_name"], size_aggs).select(
        *teams.columns
    )


def robot_suspicion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's suspicion score with personalized PageRank seeded from known robots.

    Known robots share an initial score of 1, which propagates to teams and back to users for ten
    iterations, weighted by event count. The score is used to rank the moderation queue.
    """
    event_counts = (
        game_events(spark, data_dir).groupBy("user_name", "team_name").count()
    )
    labels = USER_LABELS.read(spark, data_dir)
    known_robot = F.coalesce("is_robot", F.lit(False)).alias("known_robot")
    edges = materialize(
        event_counts.join(labels, "user_name", "left").select(
            "user_name", "team_name", F.col("count").alias("weight"), known_robot
        )
    )
    robot_count = (
        edges.where("known_robot").agg(F.count_distinct("user_name")).first()[0]
    )
    initial_score = F.when(F.col("known_robot"), 1 / max(robot_count, 1)).otherwise(0.0)
    edges = edges.withColumn("start", initial_score)
    scores = compute_bipartite_pagerank(
        edges, "user_name", "team_name", SUSPICION_STEPS, SUSPICION_DAMPING
    )
    return scores.join(labels, "user_name", "left").select(
        "user_name", F.col("value").alias("suspicion"), known_robot
    )
