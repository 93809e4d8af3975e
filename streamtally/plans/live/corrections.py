"""Bot-filtered team totals, published at window end and corrected as late events arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import HOUR, to_micros
from streamtally.operators.outliers import (
    OUTLIER_WEIGHT,
    sum_unflagged_team_scores,
    find_outliers_across_teams,
)
from streamtally.operators.totals import (
    broadcast_if_small,
    aggregate_by_key,
    with_window_start,
)
from streamtally.plans.live.messages import EVENT_PARSER
from streamtally.sinks.tables import KeyedTable
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_EVENTS
from streamtally.streaming.intake import start_branch
from streamtally.streaming.output import LiveOutput, replay
from streamtally.streaming.steps import MicroBatch, build_stateful_branch
from streamtally.streaming.windows import ALLOWED_LATENESS, window_expiry

# Each window has two totals: events that arrived before its end, and all events accepted so far.
VIEWS = ("on_time_total", "final_total")
USER_TEAM_KEY = ["window_start", "user_name", "team_name"]
TOTALS_SCHEMA = (
    "window_start timestamp, team_name string, on_time_total bigint, final_total bigint"
)


def corrected_totals_table(output: LiveOutput) -> KeyedTable:
    return output.keyed_table(
        "corrected_totals", TOTALS_SCHEMA, ["window_start", "team_name"]
    )


def start_corrected_totals(
    events: Source,
    output: LiveOutput,
    size: timedelta = HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
    weight: float = OUTLIER_WEIGHT,
) -> list[StreamingQuery]:
    """Publish each window to ``corrected_totals`` at its end, and correct it until it expires.

    A single late event can shift the mean and change which other users are flagged as outliers.
    A window that has ended is therefore recomputed from its per-user totals whenever it receives
    an event, and the changed rows are upserted or deleted.
    """
    table = corrected_totals_table(output)
    window_end_micros = F.unix_micros("window_start") + to_micros(size)
    expiry_micros = F.unix_micros("window_start") + to_micros(size + lateness)

    def process_batch(batch: MicroBatch) -> DataFrame:
        value_cols = (
            F.when(F.col("at") < window_end_micros, F.col("score")),
            "score",
            F.lit(True),
        )
        new_scores_df = with_window_start(batch.rows, size).select(
            *USER_TEAM_KEY, *value_cols
        )
        combined_df = new_scores_df.toDF(*USER_TEAM_KEY, *VIEWS, "is_new").unionByName(
            batch.carried, True
        )
        aggregations = {**dict.fromkeys(VIEWS, F.sum), "is_new": F.max}
        user_team_totals_df = batch.cache(
            aggregate_by_key(combined_df, USER_TEAM_KEY, aggregations)
        )
        is_due = (window_end_micros <= batch.clock) & (
            F.col("is_new") | (window_end_micros > batch.previous_clock)
        )
        due_windows_df = batch.cache(
            user_team_totals_df.where(is_due).select("window_start").distinct()
        )
        if not due_windows_df.isEmpty():
            clean_totals_df = _compute_clean_totals(
                user_team_totals_df.join(
                    broadcast_if_small(due_windows_df), "window_start"
                ),
                weight,
            )
            table.replace(due_windows_df, clean_totals_df, batch.batch_id)
        return user_team_totals_df.where(expiry_micros > batch.clock).drop("is_new")

    state_schema = f"user_name string, {TOTALS_SCHEMA}"
    branch = build_stateful_branch(
        output,
        "corrected_totals",
        state_schema,
        process_batch,
        window_expiry(size, lateness),
    )
    return start_branch(events, output, EVENT_PARSER, branch)


def _compute_clean_totals(user_team_totals_df: DataFrame, weight: float) -> DataFrame:
    window_keys = ["window_start", "view"]
    unpivoted_df = user_team_totals_df.unpivot(
        USER_TEAM_KEY, list(VIEWS), "view", "total_score"
    ).dropna()
    flagged_df = find_outliers_across_teams(
        unpivoted_df, window_keys, "user_name", weight
    )
    return (
        sum_unflagged_team_scores(
            unpivoted_df, flagged_df, window_keys, "user_name", "team_name"
        )
        .groupBy("window_start", "team_name")
        .agg(
            *(
                F.max(F.when(F.col("view") == v, F.col("total_score"))).alias(v)
                for v in VIEWS
            )
        )
    )


def late_clean_team_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bot-filtered hourly team totals, both on time and as corrected two hours later."""
    output = replay(spark, GAME_EVENTS, data_dir, start_corrected_totals)
    return corrected_totals_table(output).read()
