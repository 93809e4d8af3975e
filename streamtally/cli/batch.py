"""CLI subcommands for batch jobs."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from streamtally.cli.options import add_command, get_summary
from streamtally.operators.events import filter_complete_events
from streamtally.operators.learning import EvaluationResult
from streamtally.plans.catalog import all_queries
from streamtally.plans.loads import compaction, session_table, team_totals, user_totals
from streamtally.plans.logs import backfills, ingest, reconcile, scores
from streamtally.plans.players import forecast, returns, segments
from streamtally.plans.programs import calls
from streamtally.plans.robots import classifier
from streamtally.plans.text import topics, word_counts
from streamtally.sources import tables
from streamtally.sources.tables import InputTable

# Jobs called with (spark, input path, output path), and their additional flags.
FILE_JOBS = {
    "word-count": (word_counts.run_word_count, "[--shards]"),
    "windowed-word-count": (
        word_counts.run_windowed_word_count,
        "[--window] [--from-ms] [--until-ms] [--shards]",
    ),
    "user-scores": (scores.run_user_scores, "[--shards] [--rejects]"),
    "hourly-team-scores": (
        scores.run_hourly_team_scores,
        "[--window] [--start] [--stop] [--shards] [--rejects]",
    ),
    "clean-team-scores": (
        backfills.run_clean_team_scores,
        "[--window] [--weight] [--rejects]",
    ),
    "mean-session-length": (
        backfills.run_mean_session_length,
        "[--gap] [--window] [--rejects]",
    ),
    "merge-user-scores": (user_totals.run_merge_user_scores, ""),
}
# Jobs called with (DataFrame, output path), and the table that defines their input schema.
TABLE_JOBS = {
    "ingest-events": (ingest.run_ingest_events, tables.GAME_LOG_LINES, "--load"),
    "daily-totals": (team_totals.run_daily_totals, tables.GAME_EVENTS, "[--before]"),
    "restate": (team_totals.run_restatement, tables.GAME_EVENTS, "[--before]"),
    "merge-sessions": (
        session_table.run_merge_sessions,
        tables.GAME_EVENTS,
        "[--gap] [--before]",
    ),
    "compact-log": (compaction.run_compaction, tables.TEAM_SCORE_LOG, ""),
}
# Jobs that train a model on a DataFrame and save it.
MODEL_JOBS = {
    "classify-robots": (
        classifier.run_robot_classifier,
        tables.GAME_EVENTS,
        "--labels [--output]",
    ),
    "train-robot-scores": (
        classifier.train_window_model,
        tables.GAME_EVENTS,
        "--labels [--window]",
    ),
    "segment-players": (segments.run_segmentation, tables.GAME_EVENTS, "[--output]"),
    "predict-returns": (
        returns.run_return_prediction,
        tables.GAME_EVENTS,
        "--cut-off [--output]",
    ),
    "learn-topics": (
        topics.run_topic_model,
        tables.TEXT_LINES,
        "[--topics] [--output]",
    ),
}
# Queries that accept additional options.
REPORT_JOBS = {
    "bag-diff": (reconcile.bag_diff, "[--strict]"),
    "team-scores-in-range": (scores.team_scores_in_range, "[--start] [--stop]"),
    "forecast": (forecast.team_activity_forecast, "--day"),
}


def add_commands(commands: argparse._SubParsersAction) -> None:
    register = partial(add_command, commands)
    register("list", list_queries, list_queries, "")
    parser = register("query", run_query, run_query, "--data [--output]")
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the command list"
    )
    for name, (job, usage) in FILE_JOBS.items():
        register(name, partial(run_on_files, job), job, f"--input --output {usage}")
    for name, (job, table, usage) in TABLE_JOBS.items():
        register(
            name, partial(run_on_table, job, table), job, f"--input --output {usage}"
        )
    for name, (job, table, usage) in MODEL_JOBS.items():
        register(
            name, partial(run_with_model, job, table), job, f"--input --model {usage}"
        )
    for name, (report, usage) in REPORT_JOBS.items():
        register(
            name, partial(run_report, report), report, f"--data [--output] {usage}"
        )
    register(
        "filtered-word-count",
        filter_words,
        word_counts.run_filtered_word_count,
        "--input [--pattern] [--expect] [--output]",
    )
    register(
        "external-chain",
        chain_programs,
        calls.run_external_chain,
        "--output [--input] [--row] [--program-folder] [--programs] [--concurrency] [--timeout] "
        "[--strict]",
    )


def list_queries() -> None:
    """List the available queries with a summary of each."""
    for name, query in all_queries().items():
        print(f"{name}: {get_summary(query)}")


def run_query(spark: SparkSession, name: str, **options) -> None:
    """Run a query on the standard tables, and preview the result or write it as Parquet."""
    run_report(all_queries()[name], spark, **options)


def run_report(
    report: Callable,
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    **options,
) -> None:
    _write_or_show(report(spark, data_dir, **options), output)


def run_on_files(
    job: Callable, spark: SparkSession, input_path: str, output: str, **options
) -> None:
    _print_counters(job(spark, input_path, output, **options))


def run_on_table(
    job: Callable,
    table: InputTable,
    spark: SparkSession,
    input_path: str,
    output: str,
    **options,
) -> None:
    _print_counters(job(_read_valid_rows(spark, table, input_path), output, **options))


def run_with_model(
    job: Callable,
    table: InputTable,
    spark: SparkSession,
    input_path: str,
    output: str | None = None,
    **options,
) -> None:
    if "labels" in options:
        options["labels"] = tables.USER_LABELS.read_from(spark, options["labels"])
    result = job(_read_valid_rows(spark, table, input_path), **options)
    if result is not None:
        _write_or_show(
            result.rows if isinstance(result, EvaluationResult) else result, output
        )


def filter_words(
    spark: SparkSession,
    expect: list | None = None,
    output: str | None = None,
    **options,
) -> None:
    if expect is not None:
        counts = [(word, int(count)) for word, count in expect]
        options["expected"] = spark.createDataFrame(
            counts, "word string, word_count bigint"
        )
    _write_or_show(word_counts.run_filtered_word_count(spark, **options), output)


def chain_programs(
    spark: SparkSession,
    output: str,
    input_path: str | None = None,
    rows: list | None = None,
    **options,
) -> None:
    if (input_path is None) == (rows is None):
        raise ValueError("give either --input or --row")
    source = rows or tables.PROGRAM_INPUTS.read_from(spark, input_path)
    calls.run_external_chain(spark, source, output, **options).show(truncate=80)


def _read_valid_rows(spark: SparkSession, table: InputTable, path: str) -> DataFrame:
    df = table.read_from(spark, path)
    return filter_complete_events(df) if table is tables.GAME_EVENTS else df


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)


def _print_counters(result: object) -> None:
    if isinstance(result, dict):
        print(json.dumps(result))
