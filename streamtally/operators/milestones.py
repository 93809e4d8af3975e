"""Find the events at which a running total crosses a multiple of a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.functions.numbers import truncating_div
from streamtally.operators.ordered import with_preceding_aggregates

# Default interval between milestones, in points.
MILESTONE_THRESHOLD = 5000


def validate_threshold(threshold: int) -> None:
    if threshold <= 0:
        raise ValueError(f"the threshold must be positive, got {threshold}")


def find_threshold_crossings(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    threshold: int = MILESTONE_THRESHOLD,
) -> DataFrame:
    """Return the events that increase a key's running score divided by ``threshold`` (truncated).

    Each event appears once, even if it crosses several multiples, with the new ``total_score``.
    """
    validate_threshold(threshold)
    totals_df = with_preceding_aggregates(
        events, keys, order_by, sums={"_before": F.col("score")}
    )
    prev_total = F.col("_before")
    new_total = F.col("_before") + F.col("score")
    is_crossing = truncating_div(new_total, threshold) > truncating_div(
        prev_total, threshold
    )
    return (
        totals_df.where(is_crossing)
        .withColumn("total_score", new_total)
        .drop("_before")
    )
