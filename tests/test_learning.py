"""Models perform well on holdout data, and that data does not leak into training."""

from __future__ import annotations
from datetime import datetime, time, timedelta, timezone
from itertools import accumulate
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from streamtally.plans.events import game_events
from streamtally.plans.players import forecast, returns, segments
from streamtally.plans.robots import classifier
from streamtally.sources.streams import BATCH_BYTES_KEY
from streamtally.sources.tables import TEXT_LINES, USER_LABELS
from tests.compare import assert_same_table, query_duckdb
from tests.rows import (
    make_event,
    collect_sorted_rows,
    settings,
    write_events,
    write_table,
)

DAY = 24 * 60
HOLDOUT_LABELS_SQL = (
    "SELECT user_name, is_robot FROM user_labels "
    "WHERE is_robot IS NOT NULL AND labelled_at >= TIMESTAMPTZ '2024-11-10 00:00:00+00'"
)


def compute_roc_auc(labeled_scores: list[tuple[bool, float]]) -> float:
    labels, scores = map(pd.Series, zip(*labeled_scores))
    assert scores.between(0, 1).all()
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_robot_classifier_meets_holdout_auc_threshold(spark, large_tables, tmp_path):
    events_df = game_events(spark, large_tables)
    labels_df = USER_LABELS.read(spark, large_tables)
    scored_df, reported_auc = classifier.run_robot_classifier(
        events_df, labels_df, f"{tmp_path}/model"
    )
    holdout_labels = dict(query_duckdb(large_tables, HOLDOUT_LABELS_SQL))
    holdout_scores = {
        user: prob
        for user, split, prob in collect_sorted_rows(scored_df)
        if split == "test"
    }
    auc = compute_roc_auc(
        [(holdout_labels[user], prob) for user, prob in holdout_scores.items()]
    )
    assert auc >= 0.85 and reported_auc == pytest.approx(auc, abs=0.01)
    assert scored_df.count() == events_df.select("user_name").distinct().count()


@pytest.fixture
def planted_robots(tmp_path) -> str:
    """Write events, at fixed intervals for even-numbered users, and hold out half the labels."""
    rng = Random(8)
    events = [
        make_event(None, "t", 1, 0),
        make_event("", "", -(2**31), 0),
        make_event("0", "t", 1, 0, received=900),
    ]
    for user in range(40):
        intervals = [rng.expovariate(1) if user % 2 else 0.1 for _ in range(30)]
        events += [
            make_event(str(user), "t", 9, minute) for minute in accumulate(intervals)
        ]
    holdout_start = classifier.HOLD_OUT_FROM
    labels = [
        (str(n), n % 2 == 0, holdout_start + timedelta(hours=n - 20)) for n in range(40)
    ]
    labels += [("", None, holdout_start), ("absent", True, holdout_start)]
    write_table(tmp_path, USER_LABELS, labels)
    return write_events(tmp_path, events)


def test_classifier_separates_synthetic_robots_from_humans(spark, planted_robots):
    empty_name_row, *user_rows = collect_sorted_rows(
        classifier.robot_classifier(spark, planted_robots)
    )
    assert empty_name_row[:2] == ("", "none") and len(user_rows) == 40
    for user, split, prob in user_rows:
        assert split == ("train" if int(user) < 20 else "test")
        assert (prob > 0.5) == (int(user) % 2 == 0)


def test_hourly_scores_separate_synthetic_robots_from_humans(spark, planted_robots):
    empty_name_row, *hourly_rows = collect_sorted_rows(
        classifier.live_robot_scores(spark, planted_robots)
    )
    assert empty_name_row[1:3] == ("", 1) and len(hourly_rows) == 40
    for _, user, event_count, prob in hourly_rows:
        assert (event_count, prob > 0.5) == (30, int(user) % 2 == 0)


def test_holdout_labels_do_not_affect_probabilities(spark, odd_tables, tmp_path):
    labels_df = USER_LABELS.read(spark, odd_tables)
    is_holdout = F.col("labelled_at") >= classifier.HOLD_OUT_FROM
    flipped_labels_df = labels_df.withColumn(
        "is_robot", F.col("is_robot") != is_holdout
    )
    events_df = game_events(spark, odd_tables)
    scored_df, _ = classifier.run_robot_classifier(
        events_df, flipped_labels_df, f"{tmp_path}/model"
    )
    assert_same_table(
        scored_df, classifier.robot_classifier(spark, odd_tables).toArrow()
    )


def test_single_class_labels_yield_constant_probability(spark, odd_tables, tmp_path):
    human_labels_df = USER_LABELS.read(spark, odd_tables).where("NOT is_robot")
    events_df = game_events(spark, odd_tables)
    scored_df, auc = classifier.run_robot_classifier(
        events_df, human_labels_df, f"{tmp_path}/model"
    )
    assert (set(collect_sorted_rows(scored_df, "robot_probability")), auc) == (
        {(0.5,)},
        None,
    )


def test_streaming_scores_meet_holdout_auc_threshold(spark, large_tables):
    scored_rows = collect_sorted_rows(classifier.live_robot_scores(spark, large_tables))
    hourly_counts = query_duckdb(
        large_tables,
        "SELECT window_start, user_name, count(*) FROM complete_events "
        "WHERE received_at < window_start + INTERVAL 1 HOUR GROUP BY ALL",
    )
    assert [row[:3] for row in scored_rows] == sorted(hourly_counts)
    holdout_labels = dict(query_duckdb(large_tables, HOLDOUT_LABELS_SQL))
    assert (
        compute_roc_auc(
            [
                (holdout_labels[u], p)
                for _, u, _, p in scored_rows
                if u in holdout_labels
            ]
        )
        >= 0.7
    )


def test_streaming_scores_are_independent_of_batch_size(spark, odd_tables):
    expected = classifier.live_robot_scores(spark, odd_tables).toArrow()
    with settings(spark, {BATCH_BYTES_KEY: 10_000}):
        assert_same_table(classifier.live_robot_scores(spark, odd_tables), expected)


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_segmentation_finds_compact_clusters_and_saves_model(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    user_rows = collect_sorted_rows(
        segments.run_segmentation(game_events(spark, data_dir), f"{tmp_path}/model")
    )
    expected_features = query_duckdb(
        data_dir,
        "SELECT count(*), avg(event_count), "
        "avg((epoch_us(session_end) - epoch_us(session_start)) // 60000000) "
        "FROM event_sessions GROUP BY user_name ORDER BY user_name",
    )
    assert np.allclose([row[1:4] for row in user_rows], expected_features)
    points = np.log(expected_features)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment_ids = np.array([row[4] for row in user_rows])
    centroids = np.array(
        [points[segment_ids == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segment_ids).mean() >= 0.98
    assert ((points - centroids[segment_ids]) ** 2).sum() <= 0.45 * (points**2).sum()
    assert len(PipelineModel.load(f"{tmp_path}/model").stages[-1].clusterCenters()) == 4


def test_users_with_identical_features_share_a_segment(spark, tmp_path):
    data_dir = write_events(tmp_path, [make_event(user, "t", 1, 0) for user in "abc"])
    assert set(
        collect_sorted_rows(segments.player_segments(spark, data_dir).drop("user_name"))
    ) == {(1, 1, 5, 0)}


def test_return_prediction_meets_auc_threshold(spark, large_tables):
    predictions = collect_sorted_rows(returns.return_prediction(spark, large_tables))
    actuals = query_duckdb(
        large_tables,
        "SELECT user_name, count(*) FILTER (received_at < '2024-11-04') AS past, "
        "max(received_at) FILTER (received_at < '2024-11-04'), "
        "bool_or(received_at >= '2024-11-04' AND received_at < '2024-11-06') "
        "FROM complete_events GROUP BY user_name HAVING past > 0 ORDER BY user_name",
    )
    assert [row[:3] for row in predictions] == [row[:3] for row in actuals]
    assert (
        compute_roc_auc(
            [(actual[3], row[3]) for actual, row in zip(actuals, predictions)]
        )
        >= 0.75
    )


def test_predicts_return_for_daily_players_but_not_lapsed_players(spark, tmp_path):
    events = [
        make_event(f"daily{n}", "t", 1, DAY * day + n)
        for n in range(9)
        for day in range(-4, 3)
    ]
    events += [make_event(f"lapsed{n}", "t", 1, -4 * DAY + n) for n in range(9)]
    events += [
        make_event("at the cut-off", "t", 1, 0, received=DAY),
        make_event("daily0", None, 1, 5),
    ]
    predictions_df = returns.return_prediction(spark, write_events(tmp_path, events))
    cohort_predictions = {
        (user[:-1], event_count, prob > 0.5)
        for user, event_count, _, prob in collect_sorted_rows(predictions_df)
    }
    assert cohort_predictions == {("daily", 5, True), ("lapsed", 1, False)}


def test_events_after_cutoff_do_not_affect_return_probabilities(
    spark, odd_tables, tmp_path
):
    history_df = game_events(spark, odd_tables).where(
        F.col("received_at") < returns.CUT_OFF
    )
    predictions_df, _ = returns.run_return_prediction(history_df, f"{tmp_path}/model")
    assert_same_table(
        predictions_df, returns.return_prediction(spark, odd_tables).toArrow()
    )


def test_forecast_beats_naive_baseline(spark, large_tables):
    forecast_df, metrics = forecast.build_forecast(game_events(spark, large_tables))
    actuals = query_duckdb(
        large_tables,
        "SELECT team_name, count(*) FILTER (received_at::DATE = '2024-11-04'), "
        "count(*) FILTER (received_at::DATE = '2024-11-05') FROM complete_events "
        "GROUP BY team_name HAVING min(received_at) < '2024-11-05' ORDER BY team_name",
    )
    predictions = collect_sorted_rows(forecast_df)
    assert [row[:2] for row in predictions] == [row[:2] for row in actuals]
    forecast_error = sum(
        abs(row[2] - actual[2]) for row, actual in zip(predictions, actuals)
    )
    baseline_error = sum(abs(previous - actual) for _, previous, actual in actuals)
    assert (
        forecast_error < 0.9 * baseline_error
        and min(row[2] for row in predictions) >= 0
    )
    assert metrics == pytest.approx(
        {"forecast_error": forecast_error, "repeat_last_day_error": baseline_error}
    )


def test_constant_activity_yields_constant_forecast(spark, tmp_path):
    days_by_team = {"steady": [*range(-3, 2)] * 7, "": [-9000], "too new": [2]}
    events = [
        make_event("u", team, 1, DAY * day)
        for team in days_by_team
        for day in days_by_team[team]
    ]
    forecast_df = forecast.team_activity_forecast(spark, write_events(tmp_path, events))
    assert collect_sorted_rows(forecast_df) == [
        ("", 0, pytest.approx(0)),
        ("steady", 7, pytest.approx(7)),
    ]


def test_forecast_day_events_do_not_leak_into_forecast(spark, small_tables):
    cutoff = datetime.combine(forecast.FORECAST_DAY, time(), timezone.utc)
    history_df = game_events(spark, small_tables).where(F.col("received_at") < cutoff)
    expected = forecast.team_activity_forecast(spark, small_tables).toArrow()
    assert_same_table(forecast.build_forecast(history_df)[0], expected)
