"""Streaming game statistics: team totals excluding suspected bots, and mean session length."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import HOUR, shift
from streamtally.operators.outliers import (
    OUTLIER_WEIGHT,
    sum_unflagged_team_scores,
    find_outliers_across_teams,
)
from streamtally.operators.sessions import SESSION_GAP, SESSION_REPORT_WINDOW
from streamtally.operators.totals import WINDOW_KEYS, sum_scores
from streamtally.plans.live.leaderboard import with_local_window, with_processing_time
from streamtally.plans.live.messages import MESSAGE_PARSER
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_MESSAGES
from streamtally.streaming.intake import Branch, build_append_branch, start_branches
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.sessions import closed_mean_lengths
from streamtally.streaming.windows import (
    window_expiry,
    assign_open_windows,
    with_watermark,
)
from streamtally.workspace import cached

log = logging.getLogger(__name__)

GAME_STATS = "game_stats"
TEAM_SCHEMA = (
    "team string, total_score bigint, window_start string, processing_time string, "
    "window_start_utc timestamp"
)
FLAGGED_SCHEMA = (
    "window_start timestamp, user string, total_score bigint, mean_user_total double"
)


def start_game_stats(
    messages: Source,
    output: LiveOutput,
    prefix: str = GAME_STATS,
    size: timedelta = HOUR,
    gap: timedelta = SESSION_GAP,
    session_window: timedelta = SESSION_REPORT_WINDOW,
    weight: float = OUTLIER_WEIGHT,
) -> list[StreamingQuery]:
    """Append each closed window once to ``<prefix>_team`` and ``<prefix>_sessions``.

    Team totals include messages published before their window ends, and sessions include those
    published within ``gap`` of their event time. Later messages go to ``<prefix>_too_late``,
    suspected bots to ``<prefix>_flagged`` and malformed messages to ``<prefix>_rejects``.
    """
    branches = [
        build_clean_totals_branch(output, prefix, size, weight),
        build_session_length_branch(output, prefix, gap, session_window),
    ]
    return start_branches(messages, output, prefix, MESSAGE_PARSER, branches)


def build_session_length_branch(
    output: LiveOutput, prefix: str, gap: timedelta, size: timedelta
) -> Branch:
    def compute_mean_lengths(stream_df: DataFrame) -> DataFrame:
        mean_lengths_df = closed_mean_lengths(
            with_watermark(stream_df), ["user"], gap, size, lateness=gap
        )
        return with_local_window(mean_lengths_df)

    return build_append_branch(
        output, f"{prefix}_sessions", compute_mean_lengths, shift("event_time", gap)
    )


def build_clean_totals_branch(
    output: LiveOutput, prefix: str, size: timedelta, weight: float
) -> Branch:
    """Build the branch that writes bot-filtered team totals and flagged users.

    Bot detection needs a window's final mean, so the stream only sums scores per user and team.
    All of a window's sums are emitted in the micro-batch that closes it, where detection runs.
    """
    team_table = output.append_table(f"{prefix}_team", TEAM_SCHEMA)
    flagged_table = output.append_table(f"{prefix}_flagged", FLAGGED_SCHEMA)

    def write_closed_windows(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as user_team_totals_df:
            if not user_team_totals_df.count():
                return
            flagged_table.append(
                find_outliers_across_teams(
                    user_team_totals_df, WINDOW_KEYS, "user", weight
                ),
                batch_id,
            )
            flagged_df = flagged_table.read_commit(batch_id)
            totals_df = with_local_window(
                sum_unflagged_team_scores(
                    user_team_totals_df, flagged_df, WINDOW_KEYS, "user", "team"
                )
            )
            team_table.append(with_processing_time(totals_df), batch_id)
        if flagged_count := flagged_df.count():
            log.info(
                "batch %d: %d flagged users went to %s",
                batch_id,
                flagged_count,
                flagged_table.path,
            )

    def start_query(stream_df: DataFrame) -> StreamingQuery:
        user_team_totals_df = sum_scores(
            assign_open_windows(stream_df, size),
            "closes_at",
            *WINDOW_KEYS,
            "user",
            "team",
        )
        return output.each_batch(
            user_team_totals_df.drop("closes_at"),
            f"{prefix}_team",
            write_closed_windows,
        )

    return Branch(f"{prefix}_team", start_query, window_expiry(size))


def read_game_stats(output: LiveOutput, prefix: str = GAME_STATS) -> DataFrame:
    """Union the team and session tables, with a ``kind`` column identifying each row's source."""
    window_start = F.col("window_start_utc").alias("window_start")
    team_totals_df = output.read(f"{prefix}_team").select(
        F.lit("team").alias("kind"), window_start, "team", "total_score"
    )
    mean_lengths_df = output.read(f"{prefix}_sessions").select(
        F.lit("sessions").alias("kind"), window_start, "mean_duration"
    )
    return team_totals_df.unionByName(mean_lengths_df, allowMissingColumns=True)


def game_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's bot-filtered hourly team totals and mean session minutes per half hour."""
    return read_game_stats(replay(spark, GAME_MESSAGES, data_dir, start_game_stats))
