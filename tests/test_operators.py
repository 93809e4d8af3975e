"""Test batch operators against hand-written cases and brute-force reference results."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from streamtally.functions.times import MICROSECOND
from streamtally.operators import graphs, timers, totals
from streamtally.operators.bags import (
    BagMismatchError,
    bag_difference,
    require_no_difference,
)
from streamtally.operators.events import parse_lines
from streamtally.operators.milestones import find_threshold_crossings
from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.operators.outliers import find_outliers
from streamtally.operators.peeling import peel_outliers
from streamtally.operators.ranking import with_rank_stats
from streamtally.operators.sessions import (
    compute_mean_session_lengths,
    session_length,
    sessions,
)
from tests.rows import at, collect_sorted_rows, settings


def test_parse_lines_reports_first_error_per_line(spark):
    # The malformed lines are synthetic.
    cases = {
        "u,t,1,2": ("u", "t", 1, 2, None),
        '\t"u ,, +5 ,007,extra,more': ('"u', "", 5, 7, None),
        "": ("", None, None, None, "too_few_fields"),
        "u,t,x": ("u", "t", None, None, "too_few_fields"),
        "u,t,2147483648,x": ("u", "t", None, None, "bad_score"),
        "u,t,-5,1e3": ("u", "t", -5, None, "bad_time"),
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line_text string")
    assert {
        line: tuple(fields)
        for line, *fields in collect_sorted_rows(parse_lines(lines_df))
    } == cases


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_are_exact_across_slices(spark, keys):
    rng = Random(3)
    key_values = ["hot"] * 40 + [None] * 20 + [f"cold{n}" for n in range(40)]
    rows = [
        (
            rng.choice(key_values),
            rng.choice([0, 0, 0, -9, n]),
            n,
            rng.choice([None, -4, n]),
        )
        for n in range(3000)
    ]
    expected, values_by_key = [], defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:3]):
        preceding = values_by_key[row[0] if keys else None]
        non_null = [value for value in preceding if value is not None]
        expected.append(
            (
                row[2],
                sum(non_null),
                max(non_null, default=None),
                (preceding or [None])[-1],
            )
        )
        preceding.append(row[3])

    value = F.col("value")
    result_df = with_preceding_aggregates(
        spark.createDataFrame(rows, "key string, time bigint, id int, value int"),
        keys,
        [F.col("time"), F.col("id")],
        sums={"sum": value},
        maxima={"max": value},
        previous={"last": value},
    )
    assert collect_sorted_rows(result_df, "id", "sum", "max", "last") == sorted(
        expected
    )


def test_tied_scores_share_a_rank(spark):
    scores = [("a", 9), ("b", 9), ("c", 4), ("d", -(2**63))]
    ranked_df = with_rank_stats(
        spark.createDataFrame(scores, "name string, n bigint"), [], "name", "n"
    )
    assert collect_sorted_rows(ranked_df, "name", "ahead", "level", "next_better") == [
        ("a", 0, 2, None),
        ("b", 0, 2, None),
        ("c", 2, 1, 9),
        ("d", 3, 1, 4),
    ]


@pytest.mark.parametrize(
    ("scores", "expected"),
    [
        ([99, 1, 0, 100, 201], [100, 200, 401]),
        ([100, -1, 1], [100, 100]),
        ([-150, 60, 180, 10], [-90, 100]),
    ],
)
def test_threshold_crossings_report_running_total_once_per_event(
    spark, scores, expected
):
    events_df = spark.createDataFrame(list(enumerate(scores)), "n int, score int")
    crossings_df = find_threshold_crossings(
        events_df.withColumn("team", F.lit("red")), ["team"], [F.col("n")], 100
    )
    assert [
        total for _, total in collect_sorted_rows(crossings_df, "n", "total_score")
    ] == expected


def test_threshold_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        find_threshold_crossings(spark.range(1), [], [F.col("id")], 0)


def test_session_boundaries(spark):
    minutes_by_user = {"a": [0, 5], "b": [22, 25, 25], "c": [26]}
    rows = [
        (user, at(minute))
        for user in minutes_by_user
        for minute in minutes_by_user[user]
    ]
    sessions_df = sessions(
        spark.createDataFrame(rows, "user string, event_time timestamp"), ["user"]
    )
    assert collect_sorted_rows(
        sessions_df.select("user", session_length(), "event_count")
    ) == [
        ("a", 5, 1),
        ("a", 5, 1),
        ("b", 8, 3),
        ("c", 5, 1),
    ]
    assert collect_sorted_rows(compute_mean_session_lengths(sessions_df)) == [
        (at(0), 3, 6.0),
        (at(30), 1, 5.0),
    ]


def test_outlier_threshold_is_exclusive_and_mean_includes_outliers(spark):
    def get_outlier_scores(scores: list[int]) -> list[int]:
        users_df = spark.createDataFrame(
            list(enumerate(scores)), "user int, total_score bigint"
        )
        return [
            total
            for (total,) in collect_sorted_rows(
                find_outliers(users_df, [], "user"), "total_score"
            )
        ]

    assert get_outlier_scores([66, 116, 24, 7, 14, 15, 25, 8, 6, 13, 15, 11, 4]) == [
        66,
        116,
    ]
    assert get_outlier_scores([5, 1, 0]) == []
    assert get_outlier_scores([-1, -1]) == [-1, -1]


@pytest.mark.parametrize("reach", [2, 1000])
def test_iterative_outlier_removal_is_exact_regardless_of_totals_per_pass(spark, reach):
    scores_by_window = {
        0: [4**n for n in range(7)] + [1] * 20,
        60: [-90, -1, 0, 3],
        120: [5, 5],
    }
    rows, expected = [], []
    for minute, scores in scores_by_window.items():
        remaining = [(at(minute), user, score) for user, score in enumerate(scores)]
        rows += remaining
        for iteration in range(1, len(scores) + 1):
            mean = Fraction(sum(row[2] for row in remaining), len(remaining) or 1)
            expected += [
                (*row, iteration, float(mean))
                for row in remaining
                if 2 * row[2] > 5 * mean
            ]
            remaining = [row for row in remaining if 2 * row[2] <= 5 * mean]
    users_df = spark.createDataFrame(
        rows, "window_start timestamp, user int, total_score bigint"
    )
    assert collect_sorted_rows(peel_outliers(users_df, "user", reach=reach)) == sorted(
        expected
    )


@pytest.mark.parametrize("busy_above", [30, 10**6])
def test_panes_are_exact_with_and_without_hot_key_splitting(
    spark, monkeypatch, busy_above
):
    monkeypatch.setattr(timers, "BUSY_ARRIVALS", busy_above)
    rng, delay = Random(5), 10
    key_specs = {"dense": (2000, 400), "sparse": (300, 3000), "rare": (20, 100)}
    rows = [
        (key, time, time + delay, rng.randrange(-5, 20))
        for key, (count, span) in key_specs.items()
        for time in sorted(rng.randrange(-span, span) for _ in range(count))
    ]
    expected, open_panes = Counter(), {}
    for key, time, due, score in rows:
        if key not in open_panes or time >= open_panes[key][0]:
            open_panes[key] = due, time
        expected[key, *open_panes[key]] += score

    arrivals_df = spark.createDataFrame(
        rows, "key string, at bigint, due bigint, score bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        partial_panes_df = timers.aggregate_into_panes(
            arrivals_df, ["key"], delay * MICROSECOND
        )
        panes_df = totals.aggregate_by_key(
            partial_panes_df, ["key", "due"], {"at": F.min, "score": F.sum}
        )
        assert collect_sorted_rows(panes_df) == sorted(
            (*pane, score) for pane, score in expected.items()
        )


def test_connected_components_handle_long_chains_hubs_and_isolated_nodes(spark):
    chain = Random(2).sample(range(100, 220), 120)
    edges = [(node, f"link{n}") for n in range(119) for node in chain[n : n + 2]]
    edges += [(node, "hub") for node in range(300, 400)] + [(7, "loner")]
    components_df = graphs.find_connected_components(
        spark.createDataFrame(edges, "n int, m string"), "n", "m"
    )
    assert dict(collect_sorted_rows(components_df)) == {
        7: 7,
        **dict.fromkeys(chain, 100),
        **dict.fromkeys(range(300, 400), 300),
    }


def test_pagerank_is_unchanged_when_high_degree_nodes_are_split(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_PART", 1)
    rows = [
        ("a", "x", 3, 1.0),
        ("a", "y", 1, 1.0),
        ("b", "x", 1, 0.0),
        ("c", "z", 5, 0.0),
    ]
    edges_df = spark.createDataFrame(
        rows, "user string, team string, weight int, start double"
    )
    ranks_df = graphs.compute_bipartite_pagerank(
        edges_df, "user", "team", steps=1, damping=0.5
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(
        {"a": 29 / 32, "b": 3 / 32, "c": 0}
    )


def test_bag_difference_counts_duplicates_and_nulls(spark):
    left_df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "x string")
    right_df = spark.createDataFrame([("b",), ("a",), (None,), ("c",)], "x string")
    assert collect_sorted_rows(bag_difference(left_df, right_df)) == [
        ("a", 2, 1),
        ("c", 0, 1),
    ]
    require_no_difference(bag_difference(left_df, left_df))
    with pytest.raises(BagMismatchError, match="'c'"):
        require_no_difference(bag_difference(left_df, right_df))
