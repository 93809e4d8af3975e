"""Window totals refreshed by processing-time timers, even while the stream is idle."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from streamtally.functions.times import MILLISECOND
from streamtally.operators.totals import with_window_start
from streamtally.session import pickle_by_value
from streamtally.sources.archives import END_OF_TIME
from streamtally.streaming import wall_clock_tasks as tasks
from streamtally.streaming.clock import ARRIVED_AT, CLOCK, IS_ACCEPTED
from streamtally.streaming.firings import WindowTiming
from streamtally.streaming.windows import is_within_lateness, with_deadline

RECHECK_INTERVAL = timedelta(minutes=1)
# Passing even a tiny group to Python takes milliseconds, so windows share state buckets.
STATE_BUCKETS = 1024


def refreshed_totals(
    stream: DataFrame,
    key: str,
    timing: WindowTiming,
    recheck_interval: timedelta = RECHECK_INTERVAL,
    num_buckets: int = STATE_BUCKETS,
) -> DataFrame:
    """Emit a log of cumulative ``total_score`` per key and window, labelled by ``timing``.

    EARLY and LATE rows fire a processing-time delay after new data. The ON_TIME row and window
    expiry follow the source clock, which idle windows check every ``recheck_interval``. Open
    windows are hashed across ``num_buckets`` state rows, each with its own timers; the bucket
    count must not change for the lifetime of a checkpoint.
    """
    is_accepted = F.col(IS_ACCEPTED)
    is_on_time = is_within_lateness(ARRIVED_AT, timing.size)
    sum_inputs = (
        F.when(condition, value).otherwise(0).cast("bigint")
        for condition in (is_on_time, ~is_on_time)
        for value in (F.lit(1), F.col("score"))
    )
    events_df = with_window_start(stream, timing.size).select(
        F.when(is_accepted, F.col(key)).alias("key"),
        F.when(is_accepted, F.unix_millis("window_start")).otherwise(0).alias("start"),
        *(value.alias(name) for name, value in zip(tasks.SUM_COLUMNS, sum_inputs)),
        F.unix_millis(CLOCK).alias("clock"),
    )
    partials_df = events_df.mapInArrow(
        pickle_by_value(tasks.add_up), events_df.schema
    ).withColumn(CLOCK, F.timestamp_millis("clock"))
    watermarked_df = partials_df.withWatermark(CLOCK, "0 seconds")
    # Pass the clock to the tasks as an integer, since pandas timestamps overflow after 2262.
    partials_df = with_deadline(watermarked_df, "clock", F.unix_millis(CLOCK))
    durations = (
        timing.size,
        timing.lateness,
        timing.early_delay,
        timing.late_delay,
        recheck_interval,
    )
    processor = tasks.WindowStateProcessor(
        *(duration // MILLISECOND for duration in durations)
    )
    bucketed_df = partials_df.withColumn(
        "bucket", F.pmod(F.xxhash64("key", "start"), F.lit(num_buckets))
    )
    firings_df = bucketed_df.groupBy("bucket").applyInPandasWithState(
        processor.update,
        tasks.FIRING_SCHEMA,
        tasks.STATE_SCHEMA,
        "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return firings_df.select(
        F.col("key").alias(key),
        F.timestamp_millis("start").alias("window_start"),
        "pane_index",
        "timing",
        F.timestamp_millis("fired_at").alias("fired_at"),
        "total_score",
    )


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Stop a query once it is idle. If its stream has ended, also wait for all windows to close."""
    seen_batch_ids = set()
    while not query.awaitTermination(0.1):
        progress = query.lastProgress
        if progress is None:
            continue
        seen_batch_ids.add(progress.batchId)
        # Ignore the first batch: it may be an empty one that the previous run left unfinished.
        is_idle = len(seen_batch_ids) > 1 and not progress.numInputRows
        has_ended = progress.eventTime.get("watermark", "").startswith(
            str(END_OF_TIME.year)
        )
        has_open_windows = any(
            operator.numRowsTotal for operator in progress.stateOperators
        )
        if is_idle and not (has_ended and has_open_windows):
            query.stop()
