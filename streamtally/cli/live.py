"""CLI subcommands for streaming jobs that read a directory, a replayed archive or a Kafka topic."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import dataclass, fields, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamtally.cli.options import add_command
from streamtally.plans.broker import consumers, scoring, topic_tables
from streamtally.plans.live import (
    closing_windows,
    corrections,
    cut_over,
    firing_logs,
    game_stats,
    leaderboard,
    ledger,
    messages,
    milestones,
    serving,
)
from streamtally.plans.robots import classifier
from streamtally.plans.text import live_words
from streamtally.sources import tables
from streamtally.sources.kafka import KafkaTopic
from streamtally.sources.streams import MAX_OUT_OF_ORDERNESS, Source, stream_folder
from streamtally.sources.tables import InputTable
from streamtally.streaming.firings import WindowTiming
from streamtally.streaming.output import LiveOutput, await_all, replay_into

_TIMING_FLAGS = "[--window] [--lateness] [--early-delay] [--late-delay]"
_KAFKA_FLAGS = "--servers --topic --group --offset-reset"

# Streaming jobs and their flags, grouped by input table.
STREAMING_JOBS = {
    tables.TEXT_MESSAGES: {
        "streaming-word-count": (
            live_words.start_streaming_word_count,
            "[--window] [--shards]",
        ),
        "trending-words": (live_words.start_trending_words, "[--window]"),
        "frequent-words": (live_words.start_frequent_words, ""),
    },
    tables.GAME_MESSAGES: {
        "ingest-messages": (messages.start_message_ingest, ""),
        "leaderboard": (
            leaderboard.start_leaderboard,
            f"[--prefix] {_TIMING_FLAGS} [--delay]",
        ),
        "game-stats": (
            game_stats.start_game_stats,
            "[--prefix] [--window] [--gap] [--session-window] [--weight]",
        ),
        "team-milestones": (
            milestones.start_team_milestones,
            "[--prefix] [--threshold]",
        ),
        "all-game-tables": (
            ledger.start_all_tables,
            f"[--prefix] [--stats-prefix] {_TIMING_FLAGS} [--delay] [--stats-window] [--gap] "
            "[--session-window] [--weight] [--threshold]",
        ),
        "cut-over": (cut_over.start_cut_over, "--input [--cut-over]"),
        "deduplicated-scores": (
            closing_windows.start_deduplicated_scores,
            "[--window] [--lateness]",
        ),
        "wall-clock-scores": (firing_logs.start_wall_clock_scores, _TIMING_FLAGS),
    },
    tables.GAME_EVENTS: {
        "team-firings": (firing_logs.start_team_firings, _TIMING_FLAGS),
        "user-firings": (firing_logs.start_user_firings, "[--delay]"),
        "windowed-milestones": (
            milestones.start_windowed_milestones,
            "[--window] [--threshold]",
        ),
        "hourly-totals": (serving.start_hourly_totals, "[--window] [--lateness]"),
        "top-users": (serving.start_top_users, "[--count]"),
        "banned-user-filter": (serving.start_banned_user_filter, "--labels"),
        "corrected-totals": (
            corrections.start_corrected_totals,
            "[--window] [--lateness] [--weight]",
        ),
        "sliding-scores": (
            closing_windows.start_sliding_scores,
            "[--window] [--slide]",
        ),
        "idle-alerts": (closing_windows.start_idle_alerts, "[--idle-after]"),
        "active-users": (closing_windows.start_active_users, "[--window] [--lateness]"),
        "robot-scores": (classifier.start_robot_scores, "--model [--window]"),
    },
    tables.KAFKA_RECORDS: {
        "kafka-tap": (consumers.start_tap, _KAFKA_FLAGS),
        "kafka-resume": (
            consumers.start_takeover,
            "--topic --group --offset-reset --commits",
        ),
        "kafka-latest": (topic_tables.start_latest_by_key, "--topic"),
        "kafka-json": (topic_tables.start_json_loader, "--topic"),
        "kafka-scores": (
            scoring.start_topic_scoring,
            "--topic [--window] [--lateness]",
        ),
        "kafka-word-count": (topic_tables.start_topic_word_count, "--topic"),
    },
}


@dataclass(frozen=True)
class SourceOptions:
    """Streaming source settings. ``replay`` and ``follow`` take precedence over Kafka."""

    replay: str | None = None
    follow: str | None = None
    servers: str = ""
    topic: str = ""
    group: str = ""
    offset_reset: str = ""
    disorder: timedelta = MAX_OUT_OF_ORDERNESS
    complete_until: datetime | None = None

    def open(
        self, spark: SparkSession, table: InputTable, commits: DataFrame | None
    ) -> Source:
        if self.follow:
            source = stream_folder(spark, table, self.follow, self.disorder)
            return replace(source, complete_until=self.complete_until)
        if not self.servers:
            raise ValueError(
                "give a source: --follow, --replay or, for topics, --servers"
            )
        topic = KafkaTopic(self.servers, self.topic, self.group, self.offset_reset)
        if table is not tables.KAFKA_RECORDS:
            source = topic.messages(spark, table, self.disorder)
            return replace(source, complete_until=self.complete_until)
        if commits is None:
            return topic.records(spark)
        return topic.records(
            spark, consumers.committed_offsets(commits, self.topic, self.group)
        )

    def retained(self, spark: SparkSession) -> DataFrame | None:
        """Batch-read the Kafka records currently in the file source, if one is configured."""
        if self.replay:
            return tables.KAFKA_RECORDS.read(spark, self.replay)
        return (
            tables.KAFKA_RECORDS.read_from(spark, self.follow) if self.follow else None
        )


def add_commands(commands: argparse._SubParsersAction) -> None:
    for table, jobs in STREAMING_JOBS.items():
        source_flags = ["--follow", "--replay", "--every"]
        source_flags += ["--disorder", "--complete-until"] if table.arrival_time else []
        source_flags += [] if table is tables.GAME_EVENTS else _KAFKA_FLAGS.split()
        source_usage = " ".join(f"[{flag}]" for flag in source_flags)
        for name, (job, usage) in jobs.items():
            run = partial(run_live, job, table)
            add_command(commands, name, run, job, f"--output {usage} {source_usage}")


def run_live(
    job: Callable,
    table: InputTable,
    spark: SparkSession,
    output: str,
    every: timedelta | None = None,
    **options,
) -> None:
    """Run a streaming job on the configured source, passing only the options it accepts."""
    source = SourceOptions(**_extract_dataclass_kwargs(SourceOptions, options))
    if source.replay and every:
        raise ValueError("a replay ends with its archive, so it takes no --every")
    params = inspect.signature(job).parameters
    if "timing" in params:
        options["timing"] = WindowTiming(
            **_extract_dataclass_kwargs(WindowTiming, options)
        )
    if "retained" in params:
        options["retained"] = source.retained(spark)
    if "commits" in options:
        options["commits"] = tables.OFFSET_COMMITS.read_from(spark, options["commits"])
    if "labels" in options:
        options["labels"] = partial(
            tables.USER_LABELS.read_from, path=options["labels"]
        )
    start_job = partial(
        job, **{name: value for name, value in options.items() if name in params}
    )
    sink = LiveOutput(spark, output, every)
    if source.replay:
        replay_into(sink, table, source.replay, start_job)
    else:
        await_all(start_job(source.open(spark, table, options.get("commits")), sink))


def _extract_dataclass_kwargs(cls: type, options: dict) -> dict:
    return {
        field.name: options[field.name]
        for field in fields(cls)
        if field.name in options
    }
