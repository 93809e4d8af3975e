"""Emit a milestone when a team's running total crosses a multiple of a threshold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import to_micros
from streamtally.operators.milestones import MILESTONE_THRESHOLD, validate_threshold
from streamtally.operators.totals import with_window_start
from streamtally.plans.live.leaderboard import LEADERBOARD, with_processing_time
from streamtally.plans.live.messages import EVENT_PARSER, MESSAGE_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS, GAME_MESSAGES
from streamtally.streaming.intake import Branch, start_branch
from streamtally.streaming.milestones import MILESTONE_STATE_SCHEMA, advance_milestones
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.steps import MicroBatch, build_stateful_branch
from streamtally.streaming.windows import window_expiry

# Default tumbling window size and score interval for windowed milestones.
MILESTONE_WINDOW = timedelta(minutes=5)
WINDOW_MILESTONE_THRESHOLD = 100
LEADER_SCHEMA = (
    "team string, total_score bigint, processing_time string, message_id bigint"
)
WINDOWED_SCHEMA = (
    "event_id bigint, team_name string, window_start timestamp, total_score bigint"
)


def start_team_milestones(
    messages: Source,
    output: LiveOutput,
    prefix: str = LEADERBOARD,
    threshold: int = MILESTONE_THRESHOLD,
) -> list[StreamingQuery]:
    """Append the milestones of all-time team totals to ``<prefix>_team_leader``."""
    return start_branch(
        messages,
        output,
        MESSAGE_PARSER,
        build_team_milestone_branch(output, prefix, threshold),
    )


def build_team_milestone_branch(
    output: LiveOutput, prefix: str, threshold: int
) -> Branch:
    validate_threshold(threshold)
    name = f"{prefix}_team_leader"
    table = output.append_table(name, LEADER_SCHEMA)
    state_schema = f"team string, {MILESTONE_STATE_SCHEMA}"
    state_table = output.keyed_table(f"_state/{name}_totals", state_schema, ["team"])

    def process_batch(batch: MicroBatch) -> DataFrame:
        events_df = batch.rows.select(
            "team", "at", F.col("message_id").alias("sequence"), "score"
        )
        milestones_df, totals_df, pending_df = advance_milestones(
            batch, events_df, ["team"], threshold, state_table
        )
        output_df = milestones_df.select(
            "team", "total_score", F.col("sequence").alias("message_id")
        )
        table.append(with_processing_time(output_df), batch.batch_id)
        state_table.upsert(totals_df, batch.batch_id)
        return pending_df

    return build_stateful_branch(output, name, state_schema, process_batch)


def start_windowed_milestones(
    events: Source,
    output: LiveOutput,
    size: timedelta = MILESTONE_WINDOW,
    threshold: int = WINDOW_MILESTONE_THRESHOLD,
) -> list[StreamingQuery]:
    """Append the milestones of team totals per tumbling window to ``window_milestones``.

    Once a window ends, its state is evicted and further events for it go to a late-data side table.
    """
    validate_threshold(threshold)
    table = output.append_table("window_milestones", WINDOWED_SCHEMA)
    keys = ["team_name", "window_start"]
    window_end_micros = F.unix_micros("window_start") + to_micros(size)

    def process_batch(batch: MicroBatch) -> DataFrame:
        sequence = F.col("event_id").alias("sequence")
        on_time_df = with_window_start(batch.rows, size).select(
            *keys, "at", sequence, "score"
        )
        milestones_df, totals_df, pending_df = advance_milestones(
            batch, on_time_df, keys, threshold
        )
        output_df = milestones_df.select(
            F.col("sequence").alias("event_id"), *keys, "total_score"
        )
        table.append(output_df, batch.batch_id)
        return pending_df.unionByName(totals_df).where(window_end_micros > batch.clock)

    state_schema = f"team_name string, window_start timestamp, {MILESTONE_STATE_SCHEMA}"
    branch = build_stateful_branch(
        output, "window_milestones", state_schema, process_batch, window_expiry(size)
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def team_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages at which a team's total, summed in arrival order, crossed a multiple of 5000."""
    output = replay(spark, GAME_MESSAGES, data_dir, start_team_milestones)
    return output.read(f"{LEADERBOARD}_team_leader").select(
        "team", "message_id", "total_score"
    )


def windowed_team_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events at which a team's five-minute window total crossed a multiple of 100."""
    return replay(spark, GAME_EVENTS, data_dir, start_windowed_milestones).read(
        "window_milestones"
    )
