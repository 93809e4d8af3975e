"""Ordered running aggregates per key, with skewed keys split across multiple tasks.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task. Here a fixed-size
sample identifies the skewed keys and splits each into contiguous slices. The window runs per
slice and is combined with aggregates of the key's preceding slices to give an exact result.
Sampling affects only the split points, never the result.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamtally.session import get_shuffle_partitions

# The sample size scales with the cluster, within these bounds, regardless of data volume.
MIN_SPLIT_POINTS = 256
MAX_SPLIT_POINTS = 32_768
_SPLIT_POINTS_PER_TASK = 8


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the rows that strictly precede each row within its key.

    ``order_by`` lists non-null integer columns that together are unique within a key. Each mapping
    goes from an output column name to an expression: ``sums`` gives its sum over the preceding rows
    (0 for the first row), ``maxima`` its maximum and ``previous`` its value in the previous row
    (both null for the first row). ``df`` is read up to three times, so it should be a plain scan,
    cached or materialized.
    """
    sums, maxima, previous = sums or {}, maxima or {}, previous or {}
    hashed = df.withColumn("_key_hash", F.xxhash64(F.lit(0), *keys))
    position = [F.col("_key_hash"), *(column.cast("long") for column in order_by)]
    split_points = _sample_split_points(hashed, position)
    if not split_points:
        return df.withColumns(
            _preceding_window_columns(keys, order_by, sums, maxima, previous)
        )

    skewed_hashes = ", ".join(sorted({f"{point[0]}L" for point in split_points}))
    is_skewed = F.expr(f"_key_hash IN ({skewed_hashes})")
    sliced = (
        hashed.withColumn("_position", F.when(is_skewed, F.array(*position)))
        .withColumn(
            "_slice",
            F.when(is_skewed, slice_index(F.col("_position"), split_points)).otherwise(
                0
            ),
        )
        .drop("_position")
    )
    slice_keys = [*keys, "_slice"]
    is_slice_start = (
        F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)) == 1
    )
    windowed = sliced.drop("_key_hash").withColumns(
        {
            **_preceding_window_columns(slice_keys, order_by, sums, maxima, previous),
            "_opens_slice": is_slice_start,
        }
    )

    slice_summaries = (
        sliced.where(is_skewed)
        .groupBy(*slice_keys)
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(F.max(value).alias(name) for name, value in maxima.items()),
            *(
                F.max_by(value, F.struct(*order_by)).alias(name)
                for name, value in previous.items()
            ),
        )
    )
    summary_cols = (
        {name: F.col(name) for name in names} for names in (sums, maxima, previous)
    )
    carryover_cols = _preceding_window_columns(keys, [F.col("_slice")], *summary_cols)
    carryover = slice_summaries.select(
        *(F.col(name).alias(f"_carried_{name}") for name in slice_keys),
        *(value.alias(f"_carried_{name}") for name, value in carryover_cols.items()),
    )

    # Safe to broadcast: each slice starts at a split point or is the first slice of a skewed key,
    # so there are at most 2 * MAX_SPLIT_POINTS rows.
    join_condition = [
        F.col(name).eqNullSafe(F.col(f"_carried_{name}")) for name in slice_keys
    ]
    return windowed.join(F.broadcast(carryover), join_condition, "left").select(
        *df.columns,
        *((F.col(n) + F.coalesce(f"_carried_{n}", F.lit(0))).alias(n) for n in sums),
        *(F.greatest(n, f"_carried_{n}").alias(n) for n in maxima),
        *(
            F.when(F.col("_opens_slice"), F.col(f"_carried_{n}"))
            .otherwise(F.col(n))
            .alias(n)
            for n in previous
        ),
    )


def range_partition(
    df: DataFrame,
    order_by: Sequence[Column],
    num_partitions: int,
    reference_df: DataFrame,
) -> DataFrame:
    """Range-partition ``df`` by ``order_by`` into at most ``num_partitions`` partitions.

    ``repartitionByRange`` would compute the input twice. Here the bounds are sampled from
    ``reference_df``, which is cheap to read and has the same integer ``order_by`` values.
    """
    # The row ID is a tiebreaker, so rows with equal sort keys can span several partitions.
    position = [*order_by, F.col("_row")]
    numbered, reference_df = (
        t.withColumn("_row", F.monotonically_increasing_id())
        for t in (df, reference_df)
    )
    sample = (
        sorted(
            _sample_positions(
                reference_df, position, _SPLIT_POINTS_PER_TASK * num_partitions
            )
        )
        if num_partitions > 1
        else []
    )
    split_points = sample[_SPLIT_POINTS_PER_TASK::_SPLIT_POINTS_PER_TASK]
    assigned = numbered.withColumn(
        "_part",
        slice_index(F.array(*position), split_points) if split_points else F.lit(0),
    )
    return assigned.repartitionById(len(split_points) + 1, "_part").drop(
        "_row", "_part"
    )


def _preceding_window_columns(
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> dict[str, Column]:
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.coalesce(F.sum(value).over(preceding), F.lit(0))
            for name, value in sums.items()
        },
        **{name: F.max(value).over(preceding) for name, value in maxima.items()},
        **{name: F.lag(value).over(window_spec) for name, value in previous.items()},
    }


def _sample_split_points(
    df: DataFrame, position: Sequence[Column]
) -> list[tuple[int, ...]]:
    """Return sorted split points for keys with over a quarter of one task's share of rows."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    sample_size = min(
        max(_SPLIT_POINTS_PER_TASK * num_tasks, MIN_SPLIT_POINTS), MAX_SPLIT_POINTS
    )
    sample = _sample_positions(df, position, sample_size)
    key_counts = Counter(row[0] for row in sample)
    return sorted(
        row for row in sample if 4 * num_tasks * key_counts[row[0]] > sample_size
    )


def _sample_positions(
    df: DataFrame, position: Sequence[Column], sample_size: int
) -> list[tuple[int, ...]]:
    """Sample up to ``sample_size`` positions.

    Rows are hashed into ``sample_size`` buckets and the row with the smallest hash is taken from
    each. This gives a uniform sample in one pass without knowing the row count.
    """
    names = [f"p{index}" for index in range(len(position))]
    hashed = df.select(*position).toDF(*names).withColumn("ticket", F.xxhash64(*names))
    sample = (
        hashed.groupBy(F.pmod("ticket", F.lit(sample_size)))
        .agg(*(F.min_by(name, "ticket").alias(name) for name in names))
        .select(*names)
    )
    return list(map(tuple, sample.collect()))


def slice_index(position: Column, split_points: list[tuple[int, ...]]) -> Column:
    """Count the split points at or before ``position`` using binary search."""
    bounds = F.from_json(F.lit(json.dumps(split_points)), "array<array<bigint>>")
    steps = F.lit([1 << bit for bit in reversed(range(len(split_points).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(bounds, index + step) <= position
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
