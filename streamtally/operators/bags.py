"""Compare DataFrames as bags (multisets), ignoring row order but counting duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_ERROR_ROWS = 10


class BagMismatchError(RuntimeError):
    """Raised when two DataFrames that should contain the same rows differ."""


def bag_difference(
    left_df: DataFrame,
    right_df: DataFrame,
    count_cols: tuple[str, str] = ("left_count", "right_count"),
) -> DataFrame:
    """Return rows whose counts differ between the two sides, with the counts in ``count_cols``.

    Uses a single aggregation over the union; duplicates are pre-aggregated before the shuffle.
    """
    union_df = left_df.withColumn("_left", F.lit(True)).unionByName(
        right_df.withColumn("_left", F.lit(False))
    )
    return (
        union_df.groupBy(*left_df.columns)
        .agg(
            F.count_if("_left").alias(count_cols[0]),
            F.count_if(~F.col("_left")).alias(count_cols[1]),
        )
        .where(F.col(count_cols[0]) != F.col(count_cols[1]))
    )


def require_no_difference(diff_df: DataFrame) -> None:
    """Raise ``BagMismatchError`` with sample rows if ``diff_df`` is not empty."""
    sample_rows = diff_df.take(_MAX_ERROR_ROWS)
    if sample_rows:
        details = "\n".join(f"  {row.asDict()}" for row in sample_rows)
        raise BagMismatchError(f"the two sides differ, for example in:\n{details}")
