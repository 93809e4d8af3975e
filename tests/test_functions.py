"""Tests comparing column expressions with plain Python. All corrupted text is synthetic."""

from __future__ import annotations

import re
from datetime import date, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamtally.functions import numbers, text, times
from tests.rows import at, collect_sorted_rows

FEW_EXAMPLES_SETTINGS = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def large_lists(elements: st.SearchStrategy) -> st.SearchStrategy:
    return st.lists(elements, min_size=100, max_size=200)


def evaluate(spark, expression, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame(list(enumerate(values)), f"n int, value {data_type}")
    return [
        result
        for _, result in collect_sorted_rows(df.select("n", expression(F.col("value"))))
    ]


def parse_strict_integer(value: str, bits: int) -> int | None:
    match = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*", value)
    return int(match[1]) if match and -(2**bits) <= int(match[1]) < 2**bits else None


def test_words_extracts_letter_sequences(spark):
    lines = ["It's Straße 42x", " a  b ", "", "e\u0301a", "\U0001d49cb😀漢"]
    expected = [
        ["It", "s", "Straße", "x"],
        ["a", "b"],
        [],
        ["e", "a"],
        ["\U0001d49cb", "漢"],
    ]
    assert evaluate(spark, text.words, lines) == expected


def test_is_full_match_rejects_partial_matches(spark):
    actual = evaluate(
        spark, lambda c: text.is_full_match(c, "ab|c"), ["ab", "abc", "c", "ab\n"]
    )
    assert actual == [True, False, True, False]


@FEW_EXAMPLES_SETTINGS
@given(
    large_lists(
        st.lists(st.sampled_from(b"A\x80\x90\xa0\xbf\xc0\xc2\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_decode_utf8_replaces_invalid_bytes_per_unicode_standard(spark, values):
    expected = [value.decode("utf-8", "replace") for value in values]
    assert evaluate(spark, text.decode_utf8, values, "binary") == expected


@FEW_EXAMPLES_SETTINGS
@given(large_lists(st.text("\x00\t\n !a\x7f é\U0001d49c", max_size=5)))
def test_trim_padding_is_blank_and_utf16_length_match_python(spark, values):
    trimmed = [value.strip("".join(map(chr, range(33)))) for value in values]
    assert evaluate(spark, text.trim_padding, values) == trimmed
    assert evaluate(spark, text.is_blank, values) == [not value for value in trimmed]
    utf16_lengths = [len(value.encode("utf-16-le")) // 2 for value in values]
    assert evaluate(spark, text.utf16_length, values) == utf16_lengths


@FEW_EXAMPLES_SETTINGS
@given(large_lists(st.text("\r\na\x0b", max_size=6)))
def test_lines_split_on_lf_cr_or_crlf(spark, values):
    expected = [
        [line.decode() for line in value.encode().splitlines()] for value in values
    ]
    assert evaluate(spark, text.lines_of, values) == expected


@FEW_EXAMPLES_SETTINGS
@given(large_lists(st.text("0019+-.eL \t\x7f٣", max_size=4)))
def test_parse_integer_accepts_only_optional_sign_and_ascii_digits(spark, values):
    actual = evaluate(spark, lambda c: numbers.parse_integer(c, "int"), values)
    assert actual == [parse_strict_integer(value, 31) for value in values]


@pytest.mark.parametrize(("kind", "bits"), [("int", 31), ("bigint", 63)])
def test_parse_integer_handles_type_limits_and_padding(spark, kind, bits):
    values = [str(sign * 2**bits + offset) for sign in (1, -1) for offset in (-1, 0, 1)]
    values += ["0" * 40 + "7", *(f"{chr(c)}7" for c in range(300))]
    values += [f"7{chr(c)}" for c in (*range(300), 0x2003, 0x3000, 0xFEFF)]
    actual = evaluate(spark, lambda c: numbers.parse_integer(c, kind), values)
    assert actual == [parse_strict_integer(value, bits) for value in values]


def test_truncating_and_floor_division_differ_for_negative_values(spark):
    values = [-7, -5, 0, 7, 2**62 + 1]
    truncated = evaluate(
        spark, lambda c: numbers.truncating_div(c, 5), values, "bigint"
    )
    assert truncated == [int(Fraction(value, 5)) for value in values]
    floored = evaluate(spark, lambda c: numbers.floor_div(c, 5), values, "bigint")
    assert floored == [value // 5 for value in values]


def test_exceeds_mean_is_exact_beyond_float_precision(spark):
    def exceeds_threshold(value):
        return numbers.exceeds_mean(value, F.lit(6 * 2**58), F.lit(3), 2.5)

    assert evaluate(
        spark, exceeds_threshold, [5 * 2**58, 5 * 2**58 + 1], "bigint"
    ) == [False, True]


def test_windows_are_half_open_and_epoch_aligned(spark):
    timestamps = [at(60, -1), at(60), times.EPOCH - times.MICROSECOND]
    starts = evaluate(
        spark, lambda c: times.window_start(c, times.HOUR), timestamps, "timestamp"
    )
    assert starts == [at(0), at(60), times.EPOCH - times.HOUR]
    starts_for_ends = evaluate(
        spark,
        lambda c: times.window_start_for_end(c, times.HOUR),
        timestamps,
        "timestamp",
    )
    assert starts_for_ends[:2] == [at(0), at(0)]


def test_local_times_across_dst_fall_back(spark):
    timestamps = [at(7 * 60, -1000), at(8 * 60), at(9 * 60)]
    assert evaluate(spark, times.format_time, timestamps, "timestamp") == [
        "2024-11-02 23:59:59.999",
        "2024-11-03 01:00:00.000",
        "2024-11-03 01:00:00.000",
    ]
    days = evaluate(spark, times.local_day, timestamps, "timestamp")
    assert days == [date(2024, 11, 2), date(2024, 11, 3), date(2024, 11, 3)]


def test_parse_local_minute_uses_game_time_zone():
    assert (
        times.to_epoch_millis(times.parse_local_minute("1970-01-01-00-00"))
        == 28_800_000
    )
    assert times.parse_local_minute("2024-11-03-01-30") == at(8 * 60 + 30)


@pytest.mark.parametrize(
    "minute",
    ["2024-11-03", "2024-11-3-1-30", "2024-13-01-00-00", "2024-03-10-02-30", ""],
)
def test_parse_local_minute_rejects_invalid_formats_and_dst_gaps(minute):
    with pytest.raises(ValueError):
        times.parse_local_minute(minute)


def test_window_durations_are_validated(spark):
    with pytest.raises(ValueError, match="positive"):
        times.window_start("time", timedelta(0))
    with pytest.raises(ValueError, match="multiple"):
        times.sliding_window_starts("time", times.HOUR, 7 * times.MINUTE)
