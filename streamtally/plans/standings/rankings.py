"""Score rankings: teams per hour, users overall, and top scorers within each team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamtally.functions.times import HOUR, shift
from streamtally.operators.ranking import top_n_per_group, with_rank_stats
from streamtally.operators.totals import with_window_start, sum_scores
from streamtally.plans.events import game_events
from streamtally.workspace import materialize

RANKED_TEAMS = 10
TOP_SCORERS = 3


def hourly_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten teams per hour, including ties, with their rank in the previous hour.

    The previous rank is computed over all teams, and is null if the team did not play that hour.
    """
    totals = sum_scores(
        with_window_start(game_events(spark, data_dir)), "window_start", "team_name"
    )
    ranked_teams = with_rank_stats(
        materialize(totals), ["window_start"], "team_name", "total_score"
    )
    rank = F.col("ahead") + 1
    team_window = Window.partitionBy("team_name").orderBy("window_start")
    played_previous_hour = F.lag("window_start").over(team_window) == shift(
        "window_start", -HOUR
    )
    return ranked_teams.select(
        "window_start",
        "team_name",
        "total_score",
        rank.alias("team_rank"),
        F.when(played_previous_hour, F.lag(rank).over(team_window)).alias(
            "previous_rank"
        ),
    ).where(F.col("team_rank") <= RANKED_TEAMS)


def user_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's overall rank, gap to the next higher total and fraction of users below."""
    totals = materialize(sum_scores(game_events(spark, data_dir), "user_name"))
    user_count = totals.count()
    return with_rank_stats(totals, [], "user_name", "total_score").select(
        "user_name",
        "total_score",
        (F.col("ahead") + 1).alias("user_rank"),
        (F.col("next_better") - F.col("total_score")).alias("points_behind"),
        ((user_count - F.col("ahead") - F.col("level")) / user_count).alias(
            "share_below"
        ),
    )


def team_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top three scorers, with their share of the team total if it is positive."""
    scorer_totals = sum_scores(game_events(spark, data_dir), "team_name", "user_name")
    order_by = [F.desc("total_score"), "user_name"]
    top_scorers = top_n_per_group(
        scorer_totals, ["team_name"], order_by, TOP_SCORERS, "place"
    )
    team_totals = scorer_totals.groupBy("team_name").agg(
        F.sum("total_score").alias("team_total")
    )
    share = F.when(F.col("team_total") > 0, F.col("total_score") / F.col("team_total"))
    return top_scorers.join(team_totals, "team_name").select(
        "team_name",
        "user_name",
        "place",
        "total_score",
        "team_total",
        share.alias("share"),
    )
