"""Ranking and top-N operators that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.totals import with_group_totals
from streamtally.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a ``row_number`` limit in every task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups are not shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def with_rank_stats(
    df: DataFrame, keys: Sequence[str], id_col: str, value_col: str
) -> DataFrame:
    """Add rank statistics within each group, ordered by the integer ``value_col`` descending.

    The new columns are ``ahead`` (count of rows with a greater value), ``level`` (count of tied
    rows, including this one) and ``next_better`` (the next higher value, or null). Only the
    distinct values are sorted.
    """

    def rank_values(value_counts: DataFrame) -> DataFrame:
        return with_preceding_aggregates(
            materialize(value_counts),
            keys,
            [F.bitwise_not(value_col)],
            sums={"ahead": F.col("level")},
            previous={"next_better": F.col(value_col)},
        )

    with_count = df.withColumn("level", F.lit(1))
    return with_group_totals(
        with_count, [*keys, value_col], [id_col], {"level": F.sum}, rank_values
    )
