"""Historical summaries: daily and weekly rollups, score milestones and duplicate event impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.numbers import sum_or_zero
from streamtally.functions.sketches import distinct_sketch
from streamtally.functions.times import local_day, utc_day
from streamtally.operators.milestones import find_threshold_crossings
from streamtally.operators.totals import count_and_sum_scores
from streamtally.plans.events import game_events
from streamtally.sinks.tables import save_snapshot
from streamtally.workspace import new_folder


def score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events, scores and distinct users by local day and team, with sub- and grand totals.

    ``grain`` is the row's grouping level. Events and scores are additive; distinct users are not.
    """
    day_col, team_col = "local_day", "team_name"
    events = game_events(spark, data_dir).withColumn(day_col, local_day("event_time"))
    user_totals = count_and_sum_scores(events, day_col, team_col, "user_name")
    measures = {
        "event_count": sum_or_zero("event_count"),
        "total_score": F.sum("total_score"),
        "active_users": F.count_distinct("user_name"),
    }
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    subtotals = user_totals.groupingSets(
        [[day_col, team_col], [day_col], [team_col]], day_col, team_col
    ).agg(*agg_exprs)
    grain = (
        F.when(F.isnotnull(day_col) & F.isnotnull(team_col), "day_team")
        .when(F.isnotnull(day_col), "day")
        .when(F.isnotnull(team_col), "team")
        .otherwise("all")
    )
    # Compute the grand total outside the grouping sets so the row exists even for empty input.
    rollup = subtotals.unionByName(
        user_totals.agg(*agg_exprs), allowMissingColumns=True
    )
    return rollup.select(grain.alias("grain"), day_col, team_col, *measures)


def approx_rolling_team_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's distinct users per UTC day and over a trailing seven-day window."""
    snapshot_dir = new_folder(spark, "team_user_sketches")
    return estimate_rolling_users(
        save_snapshot(daily_user_sketches(game_events(spark, data_dir)), snapshot_dir)
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a bounded-size HLL sketch of users per team and day, mergeable over any date range."""
    return events.groupBy("team_name", utc_day("event_time").alias("play_day")).agg(
        F.count("*").alias("event_count"), distinct_sketch("user_name").alias("users")
    )


def estimate_rolling_users(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate rolling distinct users by merging the daily sketches in each trailing window."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("team_name", F.date_add("play_day", F.col("age")).alias("play_day"))
        .agg(
            F.max(F.when(is_current_day, F.col("event_count"))).alias("event_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("users"))).alias(
                "approx_day_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_week_users"),
        )
        .where(F.col("event_count").isNotNull())
    )


def threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events at which a team's running total crosses a multiple of 5000.

    The streaming job uses arrival order; this query uses event-time order to identify who actually
    scored the deciding points. Timestamp ties are broken by event ID.
    """
    order_by = [F.unix_micros("event_time"), F.col("event_id")]
    return find_threshold_crossings(
        game_events(spark, data_dir), ["team_name"], order_by
    ).select("event_id", "team_name", "user_name", "event_time", "total_score")


def resent_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's total score before and after deduplicating resent events.

    A resent event gets a new ID, so the deduplication key is user, team, score and event time.
    """
    copy_count, score = F.col("count"), F.col("score")
    grouped_events = game_events(spark, data_dir).groupBy(
        "team_name", "user_name", "event_time", score
    )
    return (
        grouped_events.count()
        .groupBy("team_name")
        .agg(
            F.sum(copy_count - 1).alias("resent_events"),
            F.sum(copy_count * score).alias("total_score"),
            F.sum(score).alias("total_without_resent"),
        )
    )
