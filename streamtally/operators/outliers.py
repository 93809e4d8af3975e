"""Bot detection: a user whose total is far above the mean user total is an outlier."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.numbers import exceeds_mean
from streamtally.operators.totals import aggregate_by_key, with_group_totals

# A total is an outlier if it exceeds this multiple of the mean.
OUTLIER_WEIGHT = 2.5


def with_population_stats(
    totals: DataFrame, window_keys: Sequence[str], user_col: str
) -> DataFrame:
    """Add per-window population statistics alongside each user's ``total_score``.

    Adds ``all_users``, ``all_scores`` and their ratio ``mean_user_total``. With no window
    keys, all users form one population.
    """
    with_measures = totals.withColumns(
        {"all_users": F.lit(1), "all_scores": F.col("total_score")}
    )
    return with_group_totals(
        with_measures,
        window_keys,
        [user_col],
        {"all_users": F.sum, "all_scores": F.sum},
    ).withColumn("mean_user_total", F.col("all_scores") / F.col("all_users"))


def is_outlier(weight: float | Fraction = OUTLIER_WEIGHT) -> Column:
    """Return the exact outlier predicate for rows from ``with_population_stats``."""
    return exceeds_mean(
        F.col("total_score"), F.col("all_scores"), F.col("all_users"), weight
    )


def find_outliers(
    totals: DataFrame,
    window_keys: Sequence[str],
    user_col: str,
    weight: float = OUTLIER_WEIGHT,
) -> DataFrame:
    """Return the flagged users in each window, given one ``total_score`` per window and user."""
    flagged = with_population_stats(totals, window_keys, user_col).where(
        is_outlier(weight)
    )
    return flagged.select(*window_keys, user_col, "total_score", "mean_user_total")


def find_outliers_across_teams(
    user_team_totals: DataFrame,
    window_keys: Sequence[str],
    user_col: str,
    weight: float = OUTLIER_WEIGHT,
) -> DataFrame:
    """Sum each user's totals across teams, then apply ``find_outliers``."""
    user_totals = aggregate_by_key(
        user_team_totals, [*window_keys, user_col], {"total_score": F.sum}
    )
    return find_outliers(user_totals, window_keys, user_col, weight)


def with_outlier_flag(
    user_team_totals: DataFrame,
    window_keys: Sequence[str],
    user_col: str,
    team_col: str,
    weight: float = OUTLIER_WEIGHT,
) -> DataFrame:
    """Add ``is_flagged`` to rows holding one ``total_score`` per window, user and team.

    ``is_first_team`` marks one row per user and window, for counting distinct users.
    """
    user_totals = user_team_totals.groupBy(*window_keys, user_col).agg(
        F.sum("total_score").alias("total_score"), F.min(team_col).alias("_first_team")
    )
    user_flags = with_population_stats(user_totals, window_keys, user_col).select(
        *window_keys, user_col, "_first_team", is_outlier(weight).alias("is_flagged")
    )
    return (
        user_team_totals.join(user_flags, [*window_keys, user_col])
        .withColumn("is_first_team", F.col(team_col) == F.col("_first_team"))
        .drop("_first_team")
    )


def drop_flagged_users(
    df: DataFrame, flagged: DataFrame, window_keys: Sequence[str], user_col: str
) -> DataFrame:
    """Drop the rows of users who are flagged in the same window."""
    return df.join(flagged, [*window_keys, user_col], "left_anti")


def sum_unflagged_team_scores(
    user_team_totals: DataFrame,
    flagged: DataFrame,
    window_keys: Sequence[str],
    user_col: str,
    team_col: str,
) -> DataFrame:
    """Sum ``total_score`` per window and team, excluding flagged users."""
    unflagged = drop_flagged_users(user_team_totals, flagged, window_keys, user_col)
    return aggregate_by_key(unflagged, [*window_keys, team_col], {"total_score": F.sum})
