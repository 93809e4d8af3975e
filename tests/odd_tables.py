"""Generate small versions of the standard tables with the edge cases their constraints allow.

All data is synthetic, including the corrupted lines and bytes. Rows are heavily skewed toward one
user, one team, one timestamp and one message. Timestamps fall on window boundaries or a
microsecond to either side, and scores include both 32-bit integer limits.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

from streamtally.functions.times import to_epoch_millis
from streamtally.sources import tables
from tests.rows import at, write_table

NAMES = [
    "",
    "a",
    "A",
    "a\xa0",
    "é",
    "\uff5e",
    "\U0001d49c",
    "x: 1",
    "50%/",
    '"q"',
    "null",
    "z\x85",
]
USERS = NAMES + [f"user{n}" for n in range(110)] + ["busy"] * 60
TEAMS = NAMES + ["open"] * 6
SCORES = [*range(20), 0, 0, -7, -60, 100, 2500, 5000, -5000, 12_000] * 12 + [
    2**31 - 1,
    -(2**31),
]
DELAYS = [0, 0, 0, 0, 0, 0, 1, 5, 10, 60, 120, 180, -30, 1500, 3000]
WORDS = ["the"] * 12 + [
    "The",
    "Flourish",
    "flourish",
    "stomach",
    "stomachs",
    "It's",
    "4x4",
]
WORDS += [
    "e\u0301a",
    "Straße",
    "\U0001d49c\uff21",
    "\uff21",
    "漢字",
    "😀",
    "--",
    "a\u2028b",
    "\\n",
]
BLANKS = ["", " ", "\t\f", "\x00", "\xa0", "\u3000", "..."]
EDGE_CASE_NUMBERS = [
    "+5",
    "007",
    "-0",
    " 3\t",
    "1.5",
    "1e3",
    "",
    "+",
    "٣",
    "5\x7f",
    "1 2",
    "2147483648",
]
EDGE_CASE_TIMESTAMPS = [
    "28800000",
    "28800001",
    "4102473599999",
    "4102473600000",
    "-1",
    "x",
    "",
]
EDGE_CASE_TIMESTAMPS += [
    "1730589000000",
    "1730679000000",
    str(2**63 - 1),
    str(2**63),
    str(-(2**63)),
]
EDGE_CASE_ATTRIBUTES = [None, {}, {"TIMESTAMP_MS": "1"}] + [
    {"timestamp_ms": text}
    for text in (None, "", "0", "-5", "1\n", " 1", "9" * 14, "1" * 15)
]
INVALID_UTF8_BYTES = [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"\xf0\x9f"]
EDGE_CASE_JSON = [None, b"", b"null", b"7", b"{}", b"{", b"a,b,1,2"]
ARGUMENTS = [
    None,
    "",
    " pad ",
    "a\nb",
    "a\r\nb\r",
    "\n\n",
    "-n",
    "$(x); `y` *",
    "%s \\n",
    "ÀB c",
]
ARGUMENTS += ["!no", "?maybe", "nul\0byte", "x" * 131_000, "x" * 131_073, "é" * 70_000]


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    random = Random(seed)
    for table, generate_rows in {
        tables.GAME_EVENTS: _generate_events,
        tables.GAME_LOG_LINES: _generate_log_lines,
        tables.GAME_MESSAGES: _generate_game_messages,
        tables.TEAM_SCORE_LOG: _generate_score_log,
        tables.USER_LABELS: _generate_labels,
        tables.TEXT_LINES: _generate_text_lines,
        tables.TEXT_MESSAGES: _generate_text_messages,
        tables.DOCUMENTS: _generate_documents,
        tables.KAFKA_RECORDS: _records,
        tables.OFFSET_COMMITS: _generate_commits,
        tables.PROGRAM_INPUTS: _generate_program_inputs,
    }.items():
        rows = list(generate_rows(random))
        random.shuffle(rows)
        write_table(folder, table, rows)


def _random_timestamp(random: Random, span: int = 240) -> datetime:
    """Return a random timestamp near the DST fall-back transition."""
    if random.random() < 0.2:
        return at(530)
    minute = 420 + random.randrange(0, span, random.choice([1, 5, 5, 30]))
    return at(minute, random.choice([0, 0, 0, 0, 1, -1, 999, -1000]))


def _random_event(random: Random) -> tuple:
    event_time = _random_timestamp(random) + timedelta(
        days=random.choice([0] * 12 + [-3, -1, 1, 2])
    )
    received_at = event_time + timedelta(minutes=random.choice(DELAYS))
    return (
        random.choice(USERS),
        random.choice(TEAMS),
        random.choice(SCORES),
        event_time,
        received_at,
    )


def _generate_events(random: Random):
    ids = random.sample(range(-(2**40), 2**40), 1300)
    for _ in range(1200):
        fields = list(_random_event(random))
        if random.random() < 0.05:
            fields[random.randrange(4)] = None
        yield ids.pop(), *fields
    for year in (1969, 2001, 2300):
        event_time = datetime(year, 12, 31, 23, 58, 0, 1, timezone.utc)
        yield ids.pop(), "adrift", "alone", -3, event_time, at(500)
    for edge in range(40):
        yield ids.pop(), f"link{edge // 2}", f"chain{(edge + 1) // 2 * 8 % 21}", 1, at(
            1
        ), at(1)


def _random_log_line(random: Random, event: tuple) -> str:
    user, team, score, event_time, _ = event
    fields = [user, team, str(score), str(to_epoch_millis(event_time)), "a, b"]
    if random.random() < 0.1:
        fields[2] = random.choice(EDGE_CASE_NUMBERS)
    if random.random() < 0.1:
        fields[3] = random.choice(EDGE_CASE_TIMESTAMPS)
    if random.random() < 0.1:
        fields = [f"\x01 {field}\t" for field in fields[: random.randrange(6)]]
    return ",".join(fields)


def _generate_log_lines(random: Random):
    shared_rng = Random(0)
    for line_id in range(700):
        rng = shared_rng if line_id < 400 else random
        yield 3 * line_id, random.choice(["a.csv"] * 3 + NAMES), _random_log_line(
            rng, _random_event(rng)
        )


def _generate_game_messages(random: Random):
    shared_rng = Random(0)
    for index, message_id in enumerate(random.sample(range(10**6), 700)):
        rng = shared_rng if index < 400 else random
        event = _random_event(rng)
        payload = _random_log_line(rng, event).encode()
        if random.random() < 0.05:
            payload = random.choice(
                [None, *(prefix + payload for prefix in INVALID_UTF8_BYTES)]
            )
        attributes = {"timestamp_ms": str(to_epoch_millis(event[3]))}
        if random.random() < 0.1:
            attributes = random.choice(EDGE_CASE_ATTRIBUTES)
        yield from [(message_id, event[4], payload, attributes)] * random.choice(
            [1] * 9 + [3]
        )
    timestamp_ms = str(to_epoch_millis(at(500)))
    yield from [
        (
            -1,
            at(500),
            f"busy,open,900,{timestamp_ms}".encode(),
            {"timestamp_ms": timestamp_ms},
        )
    ] * 300
    yield -2, at(20_000), None, None


def _generate_score_log(random: Random):
    for _ in range(200):
        hour = random.randrange(3)
        minute = random.randrange(3)
        timestamps = f"2024-10-07 0{hour}:00:00.000", f"2024-10-07 03:0{minute}:00.000"
        timing = random.choice(["EARLY", "ON_TIME", "LATE", "late", ""])
        yield random.choice(TEAMS), random.randrange(-2, 3), *timestamps, timing


def _generate_labels(random: Random):
    for user in [*NAMES, "busy", "absent", *(f"user{n}" for n in range(40))]:
        labelled_at = datetime(2024, 11, random.choice([8, 9, 10]), tzinfo=timezone.utc)
        yield user, random.choice([True, False, False, None]), labelled_at


def _random_text(random: Random) -> str:
    if random.random() < 0.2:
        return random.choice(BLANKS)
    return " ".join(random.choices(WORDS, k=random.choice([1, 2, 9, 30])))


def _random_payload(random: Random) -> bytes | None:
    if random.random() < 0.05:
        return None
    separator = random.choice([b" ", b"\n", b"\r\n", *INVALID_UTF8_BYTES])
    return separator.join(
        _random_text(random).encode() for _ in range(random.randrange(3))
    )


def _generate_text_lines(random: Random):
    for line_id in random.sample(range(-(2**60), 2**60), 400):
        yield line_id, random.choice(["long.txt"] * 12 + NAMES), _random_text(random)
    yield 2**62, "wordless.txt", "1, 2, 3"


def _generate_text_messages(random: Random):
    for message_id in range(300):
        message = (
            message_id,
            _random_timestamp(random, span=60),
            _random_payload(random),
            None,
        )
        yield from [message] * random.choice([1] * 9 + [4])


def _generate_documents(random: Random):
    for doc_id in range(80):
        rare_words = " ".join(
            "".join(random.choices("abcdefghijkl", k=2)) for _ in range(20)
        )
        text = random.choice(
            [
                None,
                _random_text(random),
                f"{_random_text(random)}\n{rare_words}",
                rare_words,
            ]
        )
        yield doc_id, text, random.choice([None, "", "en", "en", "EN"])


def _json(random: Random) -> bytes | None:
    user, team, score, event_time, _ = _random_event(random)
    fields = {
        "user": user,
        "team": team,
        "score": score,
        "timestamp_ms": to_epoch_millis(event_time),
    }
    if random.random() < 0.3:
        name = random.choice([*fields, "Score", "extra"])
        fields[name] = random.choice(
            [None, "7", 7.0, 1e30, True, 2**31, 2**63, [1], {"score": 1}]
        )
    text = json.dumps(
        fields, ensure_ascii=random.random() < 0.5, indent=random.choice([None, 1])
    )
    if random.random() < 0.15:
        text = random.choice(
            [f"[{text}]", f"{text} x", f"{text},1", f"{text}]", f" {text}\n"]
        )
    return random.choice(EDGE_CASE_JSON) if random.random() < 0.2 else text.encode()


def _records(random: Random):
    keys = [
        None,
        b"",
        b"\xff",
        b"\xfe",
        *(name.encode() for name in NAMES),
        *[b"busy"] * 8,
    ]
    for topic, generate_value in (
        ("chat", _random_payload),
        ("scores", _json),
        ("Chat", _random_payload),
    ):
        for partition, count in ((0, 200), (1, 30), (2**33, 1), (3, 10)):
            offset, record = 2**32 - 50, None
            for _ in range(count):
                offset += random.choice([1, 1, 1, 2, 9])
                if record is None or random.random() < 0.9:
                    record = (
                        _random_timestamp(random),
                        random.choice(keys),
                        generate_value(random),
                    )
                yield topic, partition, offset, *record


def _generate_commits(random: Random):
    for commit_id in random.sample(range(1000), 80):
        group = random.choice(["tap", "Tap", ""])
        topic = random.choice(["chat", "scores", "gone"])
        offset = 2**32 + random.choice([-100, -49, 0, 0, 7, 100, 10_000])
        yield commit_id, group, topic, random.choice(
            [0, 1, 2**33, 9]
        ), offset, _random_timestamp(random)


def _generate_program_inputs(random: Random):
    for input_id, value in enumerate([*ARGUMENTS, "twice", "twice"]):
        yield input_id, random.choice([None, "shared", str(input_id)]), value
