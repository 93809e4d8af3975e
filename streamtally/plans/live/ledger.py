"""Write all five live game tables from one read of the topic, with an audit ledger of message outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import HOUR, window_start
from streamtally.operators.milestones import MILESTONE_THRESHOLD
from streamtally.operators.outliers import OUTLIER_WEIGHT
from streamtally.operators.sessions import SESSION_GAP, SESSION_REPORT_WINDOW
from streamtally.operators.totals import aggregate_by_key, count_and_sum_scores
from streamtally.plans.live.game_stats import (
    GAME_STATS,
    build_clean_totals_branch,
    build_session_length_branch,
)
from streamtally.plans.live.leaderboard import (
    LEADERBOARD,
    build_team_branch,
    build_user_branch,
)
from streamtally.plans.live.messages import MESSAGE_PARSER
from streamtally.plans.live.milestones import build_team_milestone_branch
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_MESSAGES
from streamtally.streaming.firings import REFRESH_DELAY, WindowTiming
from streamtally.streaming.intake import LATE_FOR, is_accepted_by, start_branches
from streamtally.streaming.output import LiveOutput, replay

LEDGER_KEY = ["branch", "publish_hour"]
COUNTS = ("deliveries", "malformed", "too_late", "accepted", "accepted_score")


def start_all_tables(
    messages: Source,
    output: LiveOutput,
    prefix: str = LEADERBOARD,
    stats_prefix: str = GAME_STATS,
    timing: WindowTiming = WindowTiming(),
    delay: timedelta = REFRESH_DELAY,
    stats_window: timedelta = HOUR,
    gap: timedelta = SESSION_GAP,
    session_window: timedelta = SESSION_REPORT_WINDOW,
    weight: float = OUTLIER_WEIGHT,
    threshold: int = MILESTONE_THRESHOLD,
) -> list[StreamingQuery]:
    """Start the leaderboard, game statistics and milestone queries from one read of the topic.

    Malformed and too-late messages go to ``messages_rejects`` and ``messages_too_late``. The ``ledger``
    table counts each branch's outcomes using the same columns that the branches filter on.
    """
    branches = [
        build_team_branch(output, prefix, timing),
        build_user_branch(output, prefix, delay),
        build_team_milestone_branch(output, prefix, threshold),
        build_clean_totals_branch(output, stats_prefix, stats_window, weight),
        build_session_length_branch(output, stats_prefix, gap, session_window),
    ]
    metrics_ddl = ", ".join(f"{name} bigint" for name in COUNTS)
    ledger_table = output.append_table(
        "ledger", f"branch string, publish_hour timestamp, {metrics_ddl}"
    )

    def record_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        ledger_table.append(
            _count_outcomes(batch_df, [branch.name for branch in branches]), batch_id
        )

    return start_branches(
        messages, output, "messages", MESSAGE_PARSER, branches, account=record_outcomes
    )


def _count_outcomes(df: DataFrame, branch_names: list[str]) -> DataFrame:
    publish_hour = window_start("publish_time", HOUR).alias("publish_hour")
    branch = F.col("branch")
    event_count = F.col("event_count")
    metric_exprs = (
        event_count,
        F.when(F.isnotnull("reject_reason"), event_count),
        F.when(F.array_contains(LATE_FOR, branch), event_count),
        F.when(is_accepted_by(branch), event_count),
        F.when(is_accepted_by(branch), F.col("total_score")),
    )
    return (
        count_and_sum_scores(df, publish_hour, "reject_reason", LATE_FOR)
        .withColumn("branch", F.explode(F.lit(branch_names)))
        .groupBy(*LEDGER_KEY)
        .agg(
            *(
                F.zeroifnull(F.sum(expr)).alias(name)
                for name, expr in zip(COUNTS, metric_exprs)
            )
        )
    )


def read_ledger(output: LiveOutput) -> DataFrame:
    """Return the ledger metrics summed across all micro-batches."""
    return aggregate_by_key(
        output.read("ledger"), LEDGER_KEY, dict.fromkeys(COUNTS, F.sum)
    )


def stream_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, too-late and accepted deliveries per live table and publish hour."""
    return read_ledger(replay(spark, GAME_MESSAGES, data_dir, start_all_tables))
