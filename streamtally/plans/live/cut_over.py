"""All-time user totals, backfilled from log files and then updated from the topic.

Both sources contain the same events, so ``timestamp_ms`` determines which source counts: the files
before the cutover and the topic from the cutover onward, however late a message arrives.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import to_epoch_millis
from streamtally.operators.events import parse_lines, parse_messages
from streamtally.operators.totals import aggregate_by_key, count_and_sum_scores
from streamtally.sinks.tables import KeyedTable
from streamtally.sources.streams import Source
from streamtally.sources.tables import GAME_LOG_LINES, GAME_MESSAGES
from streamtally.sources.text_files import read_lines, unpacked_lines
from streamtally.streaming.output import LiveOutput, replay
from streamtally.workspace import cached

log = logging.getLogger(__name__)

CUT_OVER = datetime(2024, 11, 4, tzinfo=timezone.utc)
# The column that holds each source's score subtotal.
SCORE_COLUMN_BY_SOURCE = {"logs": "seeded_score", "stream": "streamed_score"}


def cutover_totals_table(output: LiveOutput) -> KeyedTable:
    schema = (
        "user string, seeded_score bigint, streamed_score bigint, total_score bigint"
    )
    return output.keyed_table("user_totals", schema, ["user"])


def start_cut_over(
    messages: Source, output: LiveOutput, input_path: str, cut_over: datetime = CUT_OVER
) -> list[StreamingQuery]:
    """Backfill ``user_totals`` once from the log files, then update it from the message stream.

    The ``outcomes`` table records how many rows from each source were counted, skipped (on the
    other side of the cutover) or malformed.
    """
    totals_table = cutover_totals_table(output)
    outcomes_table = output.append_table(
        "outcomes", "source string, outcome string, event_count bigint"
    )
    cut_over_ms = to_epoch_millis(cut_over)
    if totals_table.notes().get("cut_over", cut_over_ms) != cut_over_ms:
        raise ValueError(f"{totals_table.path} was seeded for another cut-over")

    def merge_scores(
        parsed_df: DataFrame, source: str, is_in_range: Column, commit_id: int
    ) -> None:
        outcome = F.when(F.isnotnull("reject_reason"), "malformed").when(
            is_in_range, "counted"
        )
        classified_df = parsed_df.withColumn("outcome", outcome.otherwise("skipped"))
        with cached(
            count_and_sum_scores(classified_df, "outcome", "user")
        ) as subtotals_df:
            outcome_counts_df = aggregate_by_key(
                subtotals_df, ["outcome"], {"event_count": F.sum}
            )
            outcomes_table.append(
                outcome_counts_df.withColumn("source", F.lit(source)), commit_id
            )
            score_cols = {
                name: F.col("total_score") * int(src == source)
                for src, name in SCORE_COLUMN_BY_SOURCE.items()
            }
            increments_df = subtotals_df.where(F.col("outcome") == "counted").drop(
                "outcome", "event_count"
            )
            aggregations = dict.fromkeys(totals_table.values, F.sum)
            totals_table.accumulate(
                increments_df.withColumns(score_cols),
                aggregations,
                commit_id,
                cut_over=cut_over_ms,
            )
        log.info(
            "%s: %s",
            source,
            dict(outcomes_table.read_commit(commit_id).drop("source").collect()),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_scores(
            parse_messages(batch_df),
            "stream",
            F.col("timestamp_ms") >= cut_over_ms,
            batch_id + 1,
        )

    if not totals_table.commits():
        parsed_logs_df = parse_lines(read_lines(output.spark, input_path))
        merge_scores(
            parsed_logs_df, "logs", F.col("timestamp_ms") < cut_over_ms, commit_id=0
        )
    return [output.each_batch(messages.stream, "user_totals", process_batch)]


def batch_to_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's total from the log files before the cutover and the topic after it."""
    with unpacked_lines(spark, GAME_LOG_LINES, data_dir) as logs_path:
        output = replay(
            spark,
            GAME_MESSAGES,
            data_dir,
            partial(start_cut_over, input_path=logs_path),
        )
    return cutover_totals_table(output).read()
