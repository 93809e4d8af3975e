"""Iterative outlier removal (peeling): retest the remaining users until none is flagged.

Each round removes only the highest totals, so it is defined by a single threshold, ``cut``.
Thresholds are computed on the distinct totals of each window, with multiple rounds per pass, and
joined back to the users at the end.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.operators.outliers import OUTLIER_WEIGHT
from streamtally.operators.ranking import top_n_per_group
from streamtally.operators.totals import with_group_totals
from streamtally.session import pickle_by_value
from streamtally.workspace import materialize

# How many of a window's highest remaining totals are examined in each pass.
TOTALS_PER_PASS = 1000
_TEST_SCHEMA = (
    "window bigint, round_no int, cut bigint, mean_user_total double, goes_on boolean"
)
_LONG_MAX = 2**63 - 1


def peel_outliers(
    totals: DataFrame,
    user_col: str,
    weight: float = OUTLIER_WEIGHT,
    reach: int = TOTALS_PER_PASS,
) -> DataFrame:
    """Return outliers per ``window_start``, with the ``round_no`` and mean that flagged them.

    Each pass completes at least one round for every unfinished window, and as many more as can be
    computed from its ``reach`` highest totals.
    """
    totals = materialize(totals.withColumn("window", F.unix_micros("window_start")))
    remaining = (
        totals.groupBy("window", "total_score")
        .agg(F.count("*").alias("users"))
        .withColumn("round_no", F.lit(0))
    )
    pass_results = []
    while True:
        pass_results.append(materialize(_run_peeling_pass(remaining, weight, reach)))
        unfinished = (
            pass_results[-1].where("goes_on").select("window", "round_no", "cut")
        )
        if unfinished.isEmpty():
            break
        with_threshold = _salted_join_on_window(
            remaining.drop("round_no"), "total_score", unfinished
        )
        remaining = materialize(
            with_threshold.where(F.col("total_score") <= F.col("cut")).drop("cut")
        )

    round_struct = F.struct("round_no", "cut", "mean_user_total")
    rounds_by_window = reduce(DataFrame.unionByName, pass_results).groupBy("window")
    joined = _salted_join_on_window(
        totals,
        user_col,
        rounds_by_window.agg(F.collect_list(round_struct).alias("tests")),
    )
    first_flagged_round = F.array_min(
        F.filter("tests", lambda x: F.col("total_score") > x["cut"])
    )
    flagged = joined.withColumn("hit", first_flagged_round).where(
        F.col("hit").isNotNull()
    )
    return flagged.select(
        "window_start", user_col, "total_score", "hit.round_no", "hit.mean_user_total"
    )


def _salted_join_on_window(
    df: DataFrame, salt_col: str, windows: DataFrame
) -> DataFrame:
    """Inner join to a table with one row per ``window``, salting to avoid skew on large windows."""
    with_count = df.withColumn("_rows", F.lit(1))
    return with_group_totals(
        with_count,
        ["window"],
        [salt_col],
        {"_rows": F.sum},
        lambda totals: totals.join(windows, "window"),
    ).drop("_rows")


def _run_peeling_pass(remaining: DataFrame, weight: float, reach: int) -> DataFrame:
    population = remaining.groupBy("window").agg(
        F.sum("users").alias("all_users"),
        F.sum(F.col("users") * F.col("total_score")).alias("all_scores"),
    )
    top_totals = top_n_per_group(
        remaining, ["window"], [F.desc("total_score")], reach, "place"
    )
    run_rounds = pickle_by_value(_run_peeling_rounds)
    exact_weight = Fraction(str(weight))
    by_window = top_totals.join(population, "window").groupBy("window")
    return by_window.applyInPandas(
        lambda pdf: run_rounds(pdf, exact_weight), _TEST_SCHEMA
    )


def _run_peeling_rounds(greatest: pd.DataFrame, weight: Fraction) -> pd.DataFrame:
    """Run rounds on one window until no user is flagged or the given totals are exhausted."""
    window, round_no, user_count, score_sum = (
        int(greatest[name].iloc[0])
        for name in ("window", "round_no", "all_users", "all_scores")
    )
    stack = sorted(zip(greatest["total_score"].tolist(), greatest["users"].tolist()))
    rounds = []
    while stack and stack[-1][0] > (threshold := weight * score_sum // user_count):
        round_no = round_no + 1
        mean = score_sum / user_count
        while stack and stack[-1][0] > threshold:
            total, count = stack.pop()
            user_count = user_count - count
            score_sum = score_sum - total * count
        rounds.append(
            (
                window,
                round_no,
                max(threshold, -_LONG_MAX),
                mean,
                user_count > 0 and not stack,
            )
        )
    return pd.DataFrame(rounds)
