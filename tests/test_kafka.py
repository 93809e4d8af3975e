"""Tests for Kafka source options, schemas and job side tables. No broker is required."""

from __future__ import annotations

import json
from functools import partial

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from streamtally.cli import main
from streamtally.functions.json_fields import ALLOW_DUPLICATE_KEYS_CONF
from streamtally.plans.broker import consumers, scoring, topic_tables
from streamtally.sinks.tables import read_table
from streamtally.sources.kafka import KafkaTopic, as_messages, as_records
from streamtally.sources.streams import BATCH_BYTES_KEY
from streamtally.sources.tables import GAME_MESSAGES, KAFKA_RECORDS, OFFSET_COMMITS
from streamtally.streaming.output import replay
from tests.feeds import StreamHarness
from tests.rows import (
    event_to_message,
    at,
    make_event,
    collect_sorted_rows,
    settings,
    write_rows,
)

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)
TOPIC_ARGS = "--servers broker:9092 --topic chat --group tap"
VALID_SCORE_JSON = (
    '{"user": " \\u00e9", "team": "", "score": -0, "timestamp_ms": 9223372036854775807}'
)


def make_kafka_record(
    partition: int, offset: int, value: bytes | None = b"v", topic: str = "chat"
) -> tuple:
    return topic, partition, offset, at(0), None, value


def test_source_options():
    topic = KafkaTopic("broker:9092", "chat", "tap", "latest")
    assert topic.options().items() >= {
        ("kafka.bootstrap.servers", "broker:9092"),
        ("subscribe", "chat"),
        ("kafka.group.id", "tap"),
        ("startingOffsets", "latest"),
        ("kafka.session.timeout.ms", "30000"),
    }


@pytest.mark.parametrize("missing", range(4))
def test_all_four_settings_are_required(missing):
    values = ["broker:9092", "chat", "tap", "earliest"]
    values[missing] = ""
    with pytest.raises(ValueError):
        KafkaTopic(*values)


def test_connector_rows_convert_to_table_schemas(spark):
    headers = [("timestamp_ms", b"1"), ("other", None), ("timestamp_ms", b"2")]
    rows = [
        (None, b"v", "t", 3, 2**33, at(0), 0, headers),
        (b"k", None, "t", 4, 0, at(1), 0, None),
    ]
    raw_df = spark.createDataFrame(rows, CONNECTOR_SCHEMA)
    for convert, table in ((as_records, KAFKA_RECORDS), (as_messages, GAME_MESSAGES)):
        assert convert(raw_df).dtypes == spark.createDataFrame([], table.schema).dtypes
    attributes = [
        row.attributes for row in as_messages(raw_df).orderBy("message_id").collect()
    ]
    assert attributes == [None, {"timestamp_ms": "2", "other": None}]


@pytest.fixture
def broker(spark, tmp_path, monkeypatch) -> list[dict]:
    """Mock a topic with Parquet files in the connector schema and capture each stream's options."""
    payload = b"u,t,5000,0"
    headers = [("timestamp_ms", b"0")]
    rows = [(None, payload, "chat", n % 2, n, at(20 * n), 0, headers) for n in range(4)]
    topic_dir = f"{tmp_path}/topic"
    captured_options = []
    spark.createDataFrame(rows, CONNECTOR_SCHEMA).coalesce(2).write.parquet(topic_dir)

    def capture_options(reader, **options):
        captured_options.append(options)
        return reader

    monkeypatch.setattr(DataStreamReader, "options", capture_options)
    for reader_cls in (DataStreamReader, DataFrameReader):
        monkeypatch.setattr(
            reader_cls, "load", lambda r: r.schema(CONNECTOR_SCHEMA).parquet(topic_dir)
        )
    return captured_options


def test_message_job_runs_on_connector_rows(spark, tmp_path, broker):
    main(
        f"team-milestones {TOPIC_ARGS} --offset-reset earliest --output {tmp_path}/out".split()
    )
    milestones_df = read_table(spark, f"{tmp_path}/out/leaderboard_team_leader")
    # The slower partition has reached minute 40, so the stream clock is at minute 30.
    assert collect_sorted_rows(milestones_df, "total_score") == [(5000,), (10_000,)]
    assert [options["kafka.group.id"] for options in broker] == ["tap"]


def test_resume_prefers_committed_offset_over_reset_latest(spark, tmp_path, broker):
    write_rows(tmp_path / "commits", OFFSET_COMMITS, [(1, "tap", "chat", 0, 1, at(0))])
    options = (
        f"--offset-reset latest --commits {tmp_path}/commits --output {tmp_path}/out"
    )
    main(f"kafka-resume {TOPIC_ARGS} {options}".split())
    resumed_df = read_table(spark, f"{tmp_path}/out/records").where("partition_no = 0")
    assert collect_sorted_rows(resumed_df, "offset_no") == [(2,)]
    assert json.loads(broker[0]["startingOffsets"]) == {"chat": {"0": 1, "1": -1}}


def test_lagging_partition_holds_back_clock(spark, tmp_path, broker):
    def publish_and_run(partition: int, offset: int, minute: int) -> None:
        _, timestamp, payload, attributes = event_to_message(
            0, make_event("u", f"team {partition}", 1, minute)
        )
        headers = [(name, value.encode()) for name, value in attributes.items()]
        row = (None, payload, "chat", partition, offset, timestamp, 0, headers)
        spark.createDataFrame([row], CONNECTOR_SCHEMA).write.parquet(
            f"{tmp_path}/topic", "append"
        )
        main(
            f"game-stats {TOPIC_ARGS} --offset-reset earliest --output {tmp_path}/out".split()
        )

    publish_and_run(1, 10, minute=600)
    publish_and_run(0, 10, minute=45)
    publish_and_run(0, 11, minute=75)
    closed_windows_df = read_table(spark, f"{tmp_path}/out/game_stats_team")
    assert collect_sorted_rows(
        closed_windows_df, "team", "window_start_utc", "total_score"
    ) == [("team 0", at(0), 1)]


def test_replay_records_offsets_only_after_all_files_are_read(spark, tmp_path):
    archive = tmp_path / "kafka_records.parquet"
    archive.mkdir()
    for offset in (9, 5):
        write_rows(
            archive / f"{offset}.parquet", KAFKA_RECORDS, [make_kafka_record(0, offset)]
        )
    with settings(spark, {BATCH_BYTES_KEY: 1}):
        output = replay(spark, KAFKA_RECORDS, str(tmp_path), consumers.start_tap)
    assert output.append_table("records", consumers.CONSUMED_SCHEMA).commits() == [0, 1]
    assert collect_sorted_rows(output.read("positions")) == [("chat", 0, 10)]


def test_scoring_tracks_lateness_per_partition(spark, tmp_path):
    def make_score(
        partition: int, offset: int, minute: int, value: str = VALID_SCORE_JSON
    ) -> tuple:
        return (
            "scores",
            partition,
            offset,
            at(minute),
            None,
            value.replace("-0", "1").encode(),
        )

    harness = StreamHarness(spark, tmp_path, KAFKA_RECORDS, scoring.start_topic_scoring)
    far_future_minute = 10**8
    harness.put(
        [
            make_score(0, 0, 60),
            make_score(0, 1, far_future_minute),
            make_score(0, 2, 999, "{"),
            make_score(1, 0, 180),
        ]
    )
    harness.run()
    harness.put([make_score(0, 3, 0), make_score(1, 1, 59), make_score(2, 0, 1)])
    harness.run()
    totals = collect_sorted_rows(scoring.partition_totals_table(harness.output).read())
    assert totals[0] == (at(0), "", 2, 1, 1, 1)
    assert collect_sorted_rows(harness.output.read("set_aside")) == [
        (0, 2, "rejected"),
        (1, 1, "expired"),
    ]


def test_tap_logs_one_line_per_record_and_saves_offsets(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, KAFKA_RECORDS, consumers.start_tap)
    harness.put([make_kafka_record(0, 5, b"two\nlines"), make_kafka_record(0, 9, None)])
    harness.put([make_kafka_record(1, 0), make_kafka_record(1, 7, topic="other")])
    harness.run()
    harness.forget_last_batch()
    harness.run()
    assert collect_sorted_rows(spark.read.text(harness.output.path("log/batch-*"))) == [
        ("received null null",),
        ("received null two\\nlines",),
        ("received null v",),
    ]
    assert collect_sorted_rows(harness.output.read("positions")) == [
        ("chat", 0, 10),
        ("chat", 1, 1),
    ]


def test_resume_with_reset_latest_keeps_starting_offsets_across_restarts(
    spark, tmp_path
):
    commits = [(1, "tap", "chat", 0, 9, at(0)), (2, "tap", "chat", 0, 2, at(0))]

    def start_job(records, output):
        return consumers.start_takeover(
            records,
            output,
            spark.createDataFrame(commits, OFFSET_COMMITS.schema),
            KAFKA_RECORDS.read_from(spark, f"{tmp_path}/inbox"),
            offset_reset="latest",
        )

    harness = StreamHarness(spark, tmp_path, KAFKA_RECORDS, start_job)
    for records in (
        [make_kafka_record(0, 1), make_kafka_record(0, 3), make_kafka_record(1, 4)],
        [make_kafka_record(1, 5), make_kafka_record(2, 0)],
    ):
        harness.put(records)
        harness.run()
    consumed = collect_sorted_rows(
        harness.output.read("records"), "partition_no", "offset_no", "started_from"
    )
    assert consumed == [(0, 3, "commit"), (1, 5, "reset"), (2, 0, "reset")]
    assert collect_sorted_rows(harness.output.read("positions"), "next_offset") == [
        (1,),
        (4,),
        (6,),
    ]


def test_validation_requires_single_json_object_with_correct_types(spark):
    # All of these invalid payloads are synthetic.
    invalid_payloads = [
        VALID_SCORE_JSON + suffix for suffix in (" x", "{}", ",1", "]", ",0]")
    ]
    invalid_scores = ("1.0", "1e0", '"1"', "01", "+1", "NaN", "null")
    invalid_payloads += [
        VALID_SCORE_JSON.replace("-0", score) for score in invalid_scores
    ]
    invalid_payloads += [
        VALID_SCORE_JSON.replace("}", ",}"),
        VALID_SCORE_JSON.replace('"', "'"),
        f"[{VALID_SCORE_JSON}]",
        "",
    ]
    invalid_payloads += [
        VALID_SCORE_JSON.replace("807", "808"),
        VALID_SCORE_JSON.replace("team", "Team"),
    ]
    valid_payloads = [
        f"\n{VALID_SCORE_JSON} ",
        VALID_SCORE_JSON.replace("{", '{"x": {"score": "a"}, "x": 1e999, '),
    ]
    payloads_df = spark.createDataFrame(
        [(payload,) for payload in invalid_payloads + valid_payloads],
        "record_value string",
    )
    with settings(spark, ALLOW_DUPLICATE_KEYS_CONF):
        validated_df = topic_tables.validate_scores(payloads_df)
        assert dict(collect_sorted_rows(validated_df, "record_value", "status")) == {
            **dict.fromkeys(invalid_payloads, "rejected"),
            **dict.fromkeys(valid_payloads, "ok"),
        }
        fields = collect_sorted_rows(
            validated_df.where("status = 'ok'"), *topic_tables.SCORE_FIELDS
        )
    assert fields == [(" é", "", 0, 2**63 - 1)] * 2


def test_rejected_records_keep_their_raw_bytes(spark, tmp_path):
    start_job = partial(topic_tables.start_json_loader, topic="chat")
    harness = StreamHarness(spark, tmp_path, KAFKA_RECORDS, start_job)
    harness.put(
        [
            make_kafka_record(0, 0, VALID_SCORE_JSON.encode()),
            make_kafka_record(0, 1, b"\xff{"),
        ]
    )
    harness.run()
    assert collect_sorted_rows(harness.output.read("scores"), "offset_no") == [(0,)]
    assert collect_sorted_rows(
        harness.output.read("quarantine"), "offset_no", "raw_value"
    ) == [(1, b"\xff{")]
