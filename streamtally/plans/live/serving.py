"""Serving tables with one current row per key, updated from the event stream."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import HOUR
from streamtally.operators.events import filter_complete_events
from streamtally.operators.totals import (
    broadcast_if_small,
    aggregate_by_key,
    sum_scores,
    count_and_sum_scores,
)
from streamtally.plans.live.messages import EVENT_PARSER
from streamtally.sinks.tables import KeyedTable, SnapshotTable
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS, USER_LABELS
from streamtally.streaming.clock import ARRIVED_AT
from streamtally.streaming.intake import Branch, start_branches
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.windows import (
    ALLOWED_LATENESS,
    window_expiry,
    watermark_deadline,
    assign_open_windows,
    is_within_lateness,
)
from streamtally.workspace import cached, working_scope

TOP_USERS = 100
USER_TOTAL_SCHEMA = "user_name string, total_score bigint"


def hourly_totals_table(output: LiveOutput) -> KeyedTable:
    schema = (
        "team_name string, window_start timestamp, total_score bigint, event_count bigint, "
        "late_events bigint"
    )
    return output.keyed_table("hourly_totals", schema, ["team_name", "window_start"])


def start_hourly_totals(
    events: Source,
    output: LiveOutput,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> list[StreamingQuery]:
    """Upsert team totals into ``hourly_totals``; events for expired windows go to ``dropped_events``."""
    table = hourly_totals_table(output)

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        totals_df = (
            assign_open_windows(stream_df, size, lateness)
            .groupBy("closes_at", "team_name", "window_start")
            .agg(
                F.sum("score").alias("total_score"),
                F.count("*").alias("event_count"),
                F.count_if(~is_within_lateness(ARRIVED_AT, size)).alias("late_events"),
            )
        )
        return output.each_batch(
            totals_df.drop("closes_at"), "hourly_totals", table.upsert, "update"
        )

    branch = Branch(
        "hourly_totals", start_query, watermark_deadline(window_expiry(size, lateness))
    )
    return start_branches(
        events, output, branch.name, EVENT_PARSER, [branch], too_late="dropped_events"
    )


def top_users_table(output: LiveOutput) -> SnapshotTable:
    return output.snapshot_table("top_users", f"place int, {USER_TOTAL_SCHEMA}")


def start_top_users(
    events: Source, output: LiveOutput, count: int = TOP_USERS
) -> list[StreamingQuery]:
    """Upsert totals into ``user_totals`` and overwrite the ``top_users`` snapshot after each batch.

    The ranking is updated incrementally from the previous snapshot and the changed totals. An
    unchanged user can enter it only if a ranked user's total decreases, so only that needs a full scan.
    """
    totals_table = output.keyed_table("user_totals", USER_TOTAL_SCHEMA, ["user_name"])
    ranking_table = top_users_table(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            totals_table.upsert(updates_df, batch_id)
            previous_top_df = ranking_table.read(before=batch_id).drop("place")
            # Safe to broadcast: the previous ranking has at most `count` rows.
            score_changes_df = updates_df.join(
                F.broadcast(previous_top_df.toDF("user_name", "was")), "user_name"
            )
            if score_changes_df.where(F.col("total_score") < F.col("was")).isEmpty():
                combined_df = previous_top_df.unionByName(
                    _get_top_users(updates_df, count)
                )
                candidates_df = aggregate_by_key(
                    combined_df, ["user_name"], {"total_score": F.max}
                )
            else:
                candidates_df = totals_table.read()
            ranking_table.replace(
                _with_rank(_get_top_users(candidates_df, count)), batch_id
            )

    totals_df = sum_scores(filter_complete_events(events.stream), "user_name")
    return [output.each_batch(totals_df, "top_users", process_batch, "update")]


def _get_top_users(totals_df: DataFrame, count: int) -> DataFrame:
    return totals_df.orderBy(F.desc("total_score"), "user_name").limit(count)


def _with_rank(top_users_df: DataFrame) -> DataFrame:
    entry = F.struct(
        F.bitwise_not("total_score").alias("behind"), "user_name", "total_score"
    )
    sorted_entries_df = top_users_df.agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return sorted_entries_df.select(
        F.posexplode("entries").alias("index", "entry")
    ).select(
        (F.col("index") + 1).alias("place"), "entry.user_name", "entry.total_score"
    )


def fair_totals_table(output: LiveOutput) -> KeyedTable:
    schema = "team_name string, total_score bigint, passed_events bigint, blocked_events bigint"
    return output.keyed_table("fair_totals", schema, ["team_name"])


def start_banned_user_filter(
    events: Source, output: LiveOutput, labels: Callable[[SparkSession], DataFrame]
) -> list[StreamingQuery]:
    """Maintain ``fair_totals`` excluding users labeled as bots, whose events go to ``blocked_events``.

    ``labels`` loads the user labels. It is called for each micro-batch, so new labels apply immediately.
    """
    totals_table = fair_totals_table(output)
    blocked_events_table = output.append_table("blocked_events", GAME_EVENTS.schema)
    is_blocked = F.col("is_robot").isNotNull()
    metric_exprs = {
        "total_score": F.when(is_blocked, 0).otherwise(F.col("total_score")),
        "passed_events": F.when(is_blocked, 0).otherwise(F.col("event_count")),
        "blocked_events": F.when(is_blocked, F.col("event_count")).otherwise(0),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with working_scope(batch_df.sparkSession), cached(batch_df):
            bot_labels_df = labels(batch_df.sparkSession).where("is_robot")
            bots_df = broadcast_if_small(bot_labels_df.select("user_name", "is_robot"))
            blocked_events_table.append(
                batch_df.join(bots_df, "user_name", "left_semi"), batch_id
            )
            labeled_df = count_and_sum_scores(batch_df, "team_name", "user_name").join(
                bots_df, "user_name", "left"
            )
            increments_df = labeled_df.groupBy("team_name").agg(
                *(F.sum(v).alias(n) for n, v in metric_exprs.items())
            )
            totals_table.accumulate(
                increments_df, dict.fromkeys(metric_exprs, F.sum), batch_id
            )

    return [
        output.each_batch(
            filter_complete_events(events.stream), "fair_totals", process_batch
        )
    ]


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current total per team and hour, with two hours of allowed lateness."""
    return hourly_totals_table(
        replay(spark, GAME_EVENTS, data_dir, start_hourly_totals)
    ).read()


def live_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the event stream and return the top 100 users by all-time score."""
    return top_users_table(replay(spark, GAME_EVENTS, data_dir, start_top_users)).read()


def banned_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-time team totals, excluding users that moderators have labeled as bots."""
    job = partial(
        start_banned_user_filter, labels=partial(USER_LABELS.read, data_dir=data_dir)
    )
    return fair_totals_table(replay(spark, GAME_EVENTS, data_dir, job)).read()
