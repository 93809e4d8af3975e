"""Reports on the robot detection rule: flagged users, score impact and threshold tuning."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.numbers import exceeds_mean
from streamtally.functions.times import HOUR, to_micros
from streamtally.operators.outliers import (
    OUTLIER_WEIGHT,
    find_outliers,
    is_outlier,
    with_population_stats,
    with_outlier_flag,
)
from streamtally.operators.peeling import peel_outliers
from streamtally.operators.totals import (
    WINDOW_KEYS,
    with_window_start,
    sum_scores,
    count_and_sum_scores,
    with_group_totals,
)
from streamtally.plans.events import (
    game_events,
    hourly_user_team_totals,
    hourly_user_totals,
)
from streamtally.sources.tables import GAME_EVENTS, USER_LABELS
from streamtally.workspace import materialize

log = logging.getLogger(__name__)

# Outlier weights to compare, as percentages of the mean.
WEIGHT_PERCENTS = (150, 200, 250, 300, 400, 600)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly event, user and team counts, plus the mean user total (the rule's baseline)."""
    user_team_totals = count_and_sum_scores(
        with_window_start(game_events(spark, data_dir)),
        *WINDOW_KEYS,
        "user_name",
        "team_name",
    )
    user_count = F.count_distinct("user_name")
    return user_team_totals.groupBy(*WINDOW_KEYS).agg(
        F.sum("event_count").alias("event_count"),
        user_count.alias("active_users"),
        F.count_distinct("team_name").alias("active_teams"),
        (F.sum("total_score") / user_count).alias("mean_user_total"),
    )


def outlier_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suspected robots for each hour, with the mean they were compared against.

    Robots score far more than humans. A user is flagged in an hour if their total across all
    teams is strictly above 2.5 times the mean of that hour's user totals, including their own.
    """
    outliers = materialize(
        find_outliers(hourly_user_totals(spark, data_dir), WINDOW_KEYS, "user_name")
    )
    log.info("flagged %d users, counting each once per hour", outliers.count())
    return outliers


def outlier_users_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers by all-time total score, including events with no team or timestamp."""
    has_user_and_score = F.isnotnull("user_name") & F.isnotnull("score")
    scored_events = GAME_EVENTS.read(spark, data_dir).where(has_user_and_score)
    return find_outliers(sum_scores(scored_events, "user_name"), [], "user_name")


def iterated_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly outliers iteratively, excluding already flagged users on each pass.

    An extreme outlier inflates the mean and masks smaller ones, which later passes detect.
    """
    return peel_outliers(hourly_user_totals(spark, data_dir), "user_name")


def click_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers by hourly event count, and whether the score rule also flags them.

    A score-only rule misses robots that generate many low-scoring events.
    """
    totals = count_and_sum_scores(
        with_window_start(game_events(spark, data_dir)), *WINDOW_KEYS, "user_name"
    )
    sum_columns = {
        "all_users": F.lit(1),
        "all_events": F.col("event_count"),
        "all_scores": F.col("total_score"),
    }
    user_metrics = totals.withColumns(sum_columns)
    total_users = F.col("all_users")
    total_events = F.col("all_events")
    return (
        with_group_totals(
            user_metrics, WINDOW_KEYS, ["user_name"], dict.fromkeys(sum_columns, F.sum)
        )
        .where(
            exceeds_mean(
                F.col("event_count"), total_events, total_users, OUTLIER_WEIGHT
            )
        )
        .select(
            *WINDOW_KEYS,
            "user_name",
            "event_count",
            (total_events / total_users).alias("mean_event_count"),
            is_outlier().alias("flagged_by_score"),
        )
    )


def outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly flagged user counts, points removed, and the winner before and after removal.

    This shows whether filtering out robots changes the outcome. Ties are broken by team name.
    """
    is_flagged = F.col("is_flagged")
    score = F.col("total_score")
    totals_with_flags = with_outlier_flag(
        hourly_user_team_totals(spark, data_dir), WINDOW_KEYS, "user_name", "team_name"
    )
    team_totals = totals_with_flags.groupBy(*WINDOW_KEYS, "team_name").agg(
        F.count_if(is_flagged & F.col("is_first_team")).alias("flagged_users"),
        F.sum(score).alias("raw"),
        F.sum(F.when(~is_flagged, score)).alias("clean"),
    )

    def pick_winner(total_col: str) -> Column:
        sort_key = F.struct(F.bitwise_not(total_col).alias("behind"), "team_name")
        return F.min(F.when(F.isnotnull(total_col), sort_key))["team_name"]

    return team_totals.groupBy(*WINDOW_KEYS).agg(
        F.sum("flagged_users").alias("flagged_users"),
        F.sum(F.col("raw") - F.coalesce("clean", F.lit(0))).alias("removed_score"),
        pick_winner("raw").alias("raw_winner"),
        pick_winner("clean").alias("clean_winner"),
    )


def repeat_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users flagged in two or more hours, with longest streak and number of teams helped.

    A single flag may be luck, while repeated flags warrant moderator review.
    """
    is_flagged = F.col("is_flagged")
    totals_with_flags = materialize(
        with_outlier_flag(
            hourly_user_team_totals(spark, data_dir),
            WINDOW_KEYS,
            "user_name",
            "team_name",
        )
    )
    # Gaps and islands: window start minus row number (in hours) is constant for consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("user_name", is_flagged).orderBy(*WINDOW_KEYS)
    )
    streak_id = F.unix_micros("window_start") - row_number.cast("bigint") * to_micros(
        HOUR
    )
    flagged_streak_length = F.when(is_flagged, F.col("count"))
    user_hours = (
        totals_with_flags.where("is_first_team")
        .withColumn("run", streak_id)
        .groupBy("user_name", is_flagged, "run")
        .count()
        .groupBy("user_name")
        .agg(
            F.sum(flagged_streak_length).alias("flagged_hours"),
            F.sum("count").alias("active_hours"),
            F.max(flagged_streak_length).alias("longest_run"),
        )
    )
    teams_helped = F.count_distinct("team_name").alias("teams_helped")
    team_counts = (
        totals_with_flags.where(is_flagged).groupBy("user_name").agg(teams_helped)
    )
    return user_hours.where(F.col("flagged_hours") >= 2).join(team_counts, "user_name")


def outlier_weight_sweep(
    spark: SparkSession, data_dir: str, weight_percents: Sequence[int] = WEIGHT_PERCENTS
) -> DataFrame:
    """Evaluate the rule against moderator labels for several outlier weights.

    A user is suspected if flagged in any hour. Null labels count as neither robot nor human.
    """
    totals = with_population_stats(
        hourly_user_totals(spark, data_dir), WINDOW_KEYS, "user_name"
    )
    ever_flagged_exprs = (
        F.bool_or(is_outlier(Fraction(p, 100))).alias(f"at_{p}")
        for p in weight_percents
    )
    user_flags = totals.groupBy("user_name").agg(*ever_flagged_exprs)
    labelled_users = user_flags.join(
        USER_LABELS.read(spark, data_dir), "user_name", "left"
    )
    is_robot = F.col("is_robot")

    def build_metrics(percent: int) -> Column:
        is_suspected = F.col(f"at_{percent}")
        return F.struct(
            F.lit(percent).alias("weight_percent"),
            F.count_if(is_suspected).alias("suspected_users"),
            F.count_if(is_suspected & is_robot).alias("robots_caught"),
            F.count_if(~is_suspected & is_robot).alias("robots_missed"),
            F.count_if(is_suspected & ~is_robot).alias("humans_suspected"),
        )

    return labelled_users.agg(
        F.array(*map(build_metrics, weight_percents)).alias("rows")
    ).select(F.inline("rows"))
