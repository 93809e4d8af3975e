"""Reconciliation of the log files against the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.functions.text import decode_utf8
from streamtally.functions.times import HOUR
from streamtally.operators.bags import bag_difference, require_no_difference
from streamtally.operators.events import (
    EVENT_FIELDS,
    accepted,
    parse_lines,
    parse_messages,
)
from streamtally.operators.totals import with_window_start, sum_scores
from streamtally.plans.events import read_log_events
from streamtally.plans.logs.scores import team_totals
from streamtally.sources.tables import GAME_MESSAGES
from streamtally.streaming.windows import ALLOWED_LATENESS, is_within_lateness


def bag_diff(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return events whose occurrence counts differ between the log files and the topic.

    With ``strict``, any mismatch raises ``BagMismatchError``.
    """
    parsed_messages = parse_lines(
        GAME_MESSAGES.read(spark, data_dir), decode_utf8("payload")
    )
    mismatches = bag_difference(
        read_log_events(spark, data_dir),
        accepted(parsed_messages).select(*EVENT_FIELDS),
        ("log_count", "message_count"),
    )
    if strict:
        require_no_difference(mismatches)
    return mismatches


def live_vs_batch_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly team totals that differ between the live leaderboard and the log files.

    The live job drops events published two hours or more after their window ends, and each source
    has its own missing or duplicate events. The total is null for a side with no events.
    """
    join_keys = ["window_start", "team"]
    batch_totals = team_totals(read_log_events(spark, data_dir)).toDF(
        *join_keys, "batch_total"
    )
    messages = with_window_start(
        accepted(parse_messages(GAME_MESSAGES.read(spark, data_dir)))
    )
    live_events = messages.where(
        is_within_lateness("publish_time", HOUR, ALLOWED_LATENESS)
    )
    live_totals = sum_scores(live_events, *join_keys).toDF(*join_keys, "live_total")
    return batch_totals.join(live_totals, join_keys, "full").where(
        ~F.equal_null("batch_total", "live_total")
    )
