"""Team membership history and user retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.times import utc_day
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.totals import count_and_sum_scores
from streamtally.plans.events import game_events
from streamtally.workspace import materialize

_MAX_BIGINT = 2**63 - 1


def team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's spells (runs of consecutive events for one team), numbered in order.

    The first event of a spell is a boundary row holding the user's running count and score before
    it. A sentinel row with the user's overall totals ends the last spell. A spell's totals are the
    difference between consecutive boundary rows.
    """
    events = game_events(spark, data_dir).drop("received_at")
    event_micros = F.unix_micros("event_time")
    spell_starts = with_preceding_aggregates(
        events,
        ["user_name"],
        [event_micros, F.col("event_id")],
        sums={"event_count": F.lit(1), "total_score": F.col("score")},
        previous={"team_before": F.col("team_name")},
    ).where(~F.equal_null("team_name", "team_before"))
    boundaries = spell_starts.drop("score", "team_before").unionByName(
        count_and_sum_scores(events, "user_name"), allowMissingColumns=True
    )
    boundary_pairs = with_preceding_aggregates(
        materialize(boundaries),
        ["user_name"],
        [
            F.coalesce(column, F.lit(_MAX_BIGINT))
            for column in (event_micros, F.col("event_id"))
        ],
        sums={"spell_no": F.lit(1)},
        previous={
            "opening": F.struct("team_name", "event_time", "event_count", "total_score")
        },
    )
    return boundary_pairs.where(F.col("spell_no") > 0).select(
        "user_name",
        "spell_no",
        "opening.team_name",
        F.col("opening.event_time").alias("valid_from"),
        F.col("event_time").alias("valid_to"),
        *(
            (F.col(c) - F.col(f"opening.{c}")).alias(c)
            for c in ("event_count", "total_score")
        ),
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention per daily cohort and day offset.

    A user's cohort is the UTC day of their first event. Days with no activity produce no row.
    """
    user_days = game_events(spark, data_dir).select(
        "user_name", utc_day("event_time").alias("day")
    )
    # In both windows, each partition has at most one row per calendar day.
    cohort_activity = (
        user_days.distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_name")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohort_activity.withColumn("cohort_users", cohort_users).withColumn(
        "retention", F.col("active_users") / F.col("cohort_users")
    )
