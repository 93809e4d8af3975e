"""Group arrivals into panes: an arrival sets a timer for its key unless one is pending.

Which arrival sets a timer depends on the previous timer, so each key must be scanned in order.
A regular key is scanned by one task. A hot key is split into time buckets: each bucket is first
summarized as a few entry points and their final timers, one scan of the summaries finds the timer
pending at each bucket boundary, and then the buckets are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from streamtally.functions.numbers import floor_div
from streamtally.functions.times import to_micros
from streamtally.operators.timer_tasks import fold_into_panes, shortcuts_through
from streamtally.operators.totals import broadcast_if_small, aggregate_by_key
from streamtally.session import pickle_by_value

# A key with more arrivals than this is treated as a hot key.
BUSY_ARRIVALS = 50_000
_DELAYS_PER_BUCKET = 12


def aggregate_into_panes(
    arrivals: DataFrame, keys: Sequence[str], max_delay: timedelta
) -> DataFrame:
    """Sum the ``score`` of the arrivals in each timer's pane.

    Besides its keys, each row has an arrival time ``at`` and a timer deadline ``due``, both in
    epoch microseconds; ``due`` must be non-decreasing in ``at``. In the result, rows with equal
    keys and ``due`` form one pane, and their earliest ``at`` is when its timer was set.
    ``arrivals`` is read several times, so it should be cached.
    """
    hot_keys = arrivals.groupBy(*keys).count().where(F.col("count") > BUSY_ARRIVALS)
    if hot_keys.isEmpty():
        return _fold_sorted_arrivals(arrivals, keys)
    tagged = arrivals.join(broadcast_if_small(hot_keys), list(keys), "left")
    is_hot_key = F.isnotnull("count")

    bucket_micros = _DELAYS_PER_BUCKET * to_micros(max_delay)
    # With one row per timestamp, a bucket's size is bounded by its duration, not by event volume.
    preaggregated = aggregate_by_key(
        tagged.where(is_hot_key), [*keys, "at", "due"], {"score": F.sum}
    )
    bucketed = preaggregated.withColumn(
        "_stretch", floor_div(F.col("at"), bucket_micros)
    )
    # Timestamps reach the task in the session time zone, but must be returned in UTC.
    summarize = pickle_by_value(shortcuts_through)
    arrow_schema = to_arrow_schema(bucketed.schema)
    summaries = bucketed.groupBy(*keys, "_stretch").applyInArrow(
        lambda bucket: summarize(bucket).cast(arrow_schema), bucketed.schema
    )
    bucket_end = (F.col("_stretch") + 1) * bucket_micros
    pending_timers = _fold_sorted_arrivals(summaries, keys).where(
        F.col("due") > bucket_end
    )
    carryover = pending_timers.withColumns(
        {"at": bucket_end - 1, "score": F.lit(0), "_stretch": F.col("_stretch") + 1}
    )
    regular_arrivals = (
        tagged.where(~is_hot_key).drop("count").withColumn("_stretch", F.lit(0))
    )
    combined = regular_arrivals.unionByName(bucketed).unionByName(carryover)
    return _fold_sorted_arrivals(combined, [*keys, "_stretch"]).drop("_stretch")


def _fold_sorted_arrivals(arrivals: DataFrame, keys: Sequence[str]) -> DataFrame:
    sorted_df = arrivals.repartition(*keys).sortWithinPartitions(*keys, "at")
    return sorted_df.mapInArrow(
        partial(pickle_by_value(fold_into_panes), keys), arrivals.schema
    )
