"""Tests that approximate and randomized results stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest

from streamtally.functions.times import HOUR, MINUTE
from streamtally.plans.basics.rows import spread_event_time
from streamtally.plans.live.closing_windows import approx_live_active_users
from streamtally.plans.live.tuning import approx_delay_quantiles
from streamtally.plans.players.sessions import approx_session_quantiles
from streamtally.plans.standings.summaries import approx_rolling_team_users
from streamtally.plans.text import live_words, reports, word_counts
from streamtally.sources.streams import BATCH_BYTES_KEY
from streamtally.sources.tables import TEXT_MESSAGES
from tests.compare import query_duckdb
from tests.feeds import StreamHarness
from tests.rows import at, collect_sorted_rows, settings


@pytest.fixture(params=["large_tables", "odd_tables"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(
    actual: list[tuple], exact: list[tuple], num_estimates: int
) -> None:
    """Assert rows match, allowing an error of 5% or 2 in the last ``num_estimates`` columns."""
    exact_by_key = {row[:-num_estimates]: row[-num_estimates:] for row in exact}
    assert Counter(row[:-num_estimates] for row in actual) == Counter(
        exact_by_key.keys()
    )
    for row in actual:
        assert row[-num_estimates:] == pytest.approx(
            exact_by_key[row[:-num_estimates]], rel=0.05, abs=2
        )


def assert_ranks_close(actual: list[tuple], exact: list[tuple]) -> None:
    groups = dict(exact)
    assert [row[:2] for row in actual] == sorted(product(groups, (50, 90, 99)))
    for group, percentile, count, estimate in actual:
        values = sorted(groups[group])
        target_rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert (
            estimate
            in values[
                max(math.ceil(target_rank - tolerance), 1)
                - 1 : int(target_rank + tolerance)
            ]
        )


def test_vocabulary(spark, data):
    exact = query_duckdb(
        data,
        "SELECT file_name, count(word), count(DISTINCT word) FROM text_lines "
        "LEFT JOIN line_words USING (file_name, line_id) GROUP BY ROLLUP (file_name)",
    )
    assert_distinct_counts_close(
        collect_sorted_rows(reports.approx_vocabulary(spark, data)), exact, 1
    )


def test_live_active_users(spark, data):
    exact = query_duckdb(
        data,
        "SELECT window_start, count(*), count(DISTINCT user_name) FROM complete_events "
        "WHERE received_at < window_start + INTERVAL 3 HOUR GROUP BY ALL",
    )
    with settings(spark, {BATCH_BYTES_KEY: 2_000_000}):
        assert_distinct_counts_close(
            collect_sorted_rows(approx_live_active_users(spark, data)), exact, 1
        )


def test_rolling_team_users(spark, data):
    exact = query_duckdb(
        data,
        "SELECT team_name, day, count(*) FILTER (event_time::DATE = day), "
        "count(DISTINCT user_name) FILTER (event_time::DATE = day), count(DISTINCT user_name) "
        "FROM (SELECT DISTINCT team_name, event_time::DATE AS day FROM complete_events) "
        "JOIN complete_events USING (team_name) "
        "WHERE event_time::DATE BETWEEN day - 6 AND day GROUP BY team_name, day",
    )
    assert_distinct_counts_close(
        collect_sorted_rows(approx_rolling_team_users(spark, data)), exact, 2
    )


def test_session_quantiles(spark, data):
    exact = query_duckdb(
        data,
        "SELECT session_start::DATE, "
        "list((epoch_us(session_end) - epoch_us(session_start)) // 1000000) "
        "FROM event_sessions GROUP BY ALL",
    )
    assert_ranks_close(
        collect_sorted_rows(approx_session_quantiles(spark, data)), exact
    )


def test_delay_quantiles(spark, data):
    exact = query_duckdb(
        data,
        "SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))), "
        "list(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000)::BIGINT) "
        "FROM game_events WHERE event_time IS NOT NULL GROUP BY ALL",
    )
    assert_ranks_close(collect_sorted_rows(approx_delay_quantiles(spark, data)), exact)


def assert_frequent_words_found(
    actual: list[tuple], counts: Counter, one_in: int
) -> None:
    total = counts.total()
    assert {word for word, n in counts.items() if n * one_in >= total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert abs(estimate - counts[word]) <= total / (2 * one_in) <= counts[word]


def test_frequent_words(spark, data):
    counts = Counter(
        word for (word,) in query_duckdb(data, "SELECT word FROM message_words")
    )
    with settings(spark, {BATCH_BYTES_KEY: 250_000}):
        actual = collect_sorted_rows(live_words.approx_frequent_words(spark, data))
    assert_frequent_words_found(actual, counts, 1000)


def test_word_summary_is_bounded_and_counts_replayed_batch_once(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        TEXT_MESSAGES,
        partial(live_words.start_frequent_words, one_in=10),
    )
    rng, counts = Random(4), Counter()
    for index, frequent_word in enumerate(["early", "early", "late"]):
        words = ["".join(rng.choices(ascii_lowercase, k=2)) for _ in range(600)]
        words += [frequent_word] * 300
        counts.update(words)
        harness.put([(index, at(index), " ".join(words).encode(), None)])
        harness.run()
        harness.forget_last_batch()
    actual = collect_sorted_rows(
        live_words.read_frequent_words(harness.output, one_in=10)
    )
    assert_frequent_words_found(actual, counts, 10)
    assert (
        spark.read.parquet(harness.output.path("word_summary/commit=2")).count() <= 40
    )


def test_windowed_word_counts_match_totals_and_are_evenly_distributed(spark, data):
    per_word, per_window = Counter(), Counter()
    for start, word, count, line in collect_sorted_rows(
        word_counts.windowed_word_count(spark, data)
    ):
        assert line == f"{word}: {count}"
        per_word[word] += count
        per_window[start] += count
    assert per_word == dict(
        query_duckdb(data, "SELECT word, count(*) FROM line_words GROUP BY ALL")
    )
    lengths = query_duckdb(data, "SELECT count(*) FROM line_words GROUP BY line_id")
    tolerance = 2 * math.sqrt(sum(length**2 for (length,) in lengths))
    uniform_counts = {
        word_counts.SPREAD_START + n * 10 * MINUTE: per_word.total() / 6
        for n in range(6)
    }
    assert dict(per_window) == pytest.approx(uniform_counts, abs=tolerance)


def test_random_timestamps_are_deterministic_and_in_range(spark, small_tables):
    first, second = (
        collect_sorted_rows(spread_event_time(spark, small_tables)) for _ in range(2)
    )
    assert first == second
    assert {(time - word_counts.SPREAD_START) * 12 // HOUR for _, time in first} == set(
        range(12)
    )
