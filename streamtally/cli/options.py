"""The options that commands share. An option left out keeps the job's own default."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta, timezone

from streamtally.functions.times import EPOCH, MILLISECOND
from streamtally.sources.kafka import OFFSET_RESETS


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def epoch_ms(text: str) -> datetime:
    return EPOCH + int(text) * MILLISECOND


def utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.replace(tzinfo=moment.tzinfo or timezone.utc)


def pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_option(dest: str, kind: Callable, metavar: str, text: str, **more) -> dict:
    return {"dest": dest, "type": kind, "metavar": metavar, "help": text, **more}


OPTIONS = {
    "--input": _build_option("input_path", str, "PATH", "input file, folder or glob"),
    "--output": _build_option("output", str, "FOLDER", "where to write"),
    "--data": _build_option("data_dir", str, "FOLDER", "folder of the standard tables"),
    "--shards": _build_option("shards", int, "N", "files per output or window"),
    "--rejects": _build_option(
        "rejects", str, "FOLDER", "table for the malformed lines"
    ),
    "--pattern": _build_option(
        "pattern", str, "REGEX", "what a whole word has to match"
    ),
    "--expect": _build_option(
        "expect", pair, "WORD=COUNT", "fail on any other result", nargs="*"
    ),
    "--window": _build_option("size", minutes, "MINUTES", "window length"),
    "--slide": _build_option("slide", minutes, "MINUTES", "time between window starts"),
    "--from-ms": _build_option(
        "start", epoch_ms, "EPOCH_MS", "start of the random times"
    ),
    "--until-ms": _build_option(
        "stop", epoch_ms, "EPOCH_MS", "end of the random times"
    ),
    "--start": _build_option(
        "start", str, "yyyy-MM-dd-HH-mm", "use events after this Los Angeles time"
    ),
    "--stop": _build_option(
        "stop", str, "yyyy-MM-dd-HH-mm", "use events before this Los Angeles time"
    ),
    "--lateness": _build_option(
        "lateness", minutes, "MINUTES", "how long a window takes late events"
    ),
    "--early-delay": _build_option(
        "early_delay", minutes, "MINUTES", "wait before an early total"
    ),
    "--late-delay": _build_option(
        "late_delay", minutes, "MINUTES", "wait before a late total"
    ),
    "--delay": _build_option(
        "delay", minutes, "MINUTES", "wait before a total is emitted"
    ),
    "--gap": _build_option("gap", minutes, "MINUTES", "pause that ends a session"),
    "--idle-after": _build_option(
        "idle_after", minutes, "MINUTES", "pause that raises an alert"
    ),
    "--session-window": _build_option(
        "session_window", minutes, "MINUTES", "window of session means"
    ),
    "--weight": _build_option(
        "weight", float, "FACTOR", "multiple of the mean that flags a user"
    ),
    "--threshold": _build_option(
        "threshold", int, "SCORE", "distance between milestones"
    ),
    "--count": _build_option("count", int, "N", "length of the list"),
    "--prefix": _build_option("prefix", str, "NAME", "start of the table names"),
    "--stats-prefix": _build_option(
        "stats_prefix", str, "NAME", "start of the statistics' table names"
    ),
    "--stats-window": _build_option(
        "stats_window", minutes, "MINUTES", "window of robot-free totals"
    ),
    "--load": _build_option("load", int, "N", "number of this load"),
    "--labels": _build_option(
        "labels", str, "PATH", "table of the moderators' verdicts"
    ),
    "--commits": _build_option("commits", str, "PATH", "table of committed offsets"),
    "--model": _build_option("model_path", str, "FOLDER", "where the model is saved"),
    "--cut-off": _build_option(
        "cut_off", utc_time, "ISO_TIME", "predict from this UTC time on"
    ),
    "--cut-over": _build_option(
        "cut_over", utc_time, "ISO_TIME", "use the stream from this UTC time on"
    ),
    "--day": _build_option(
        "day", date.fromisoformat, "YYYY-MM-DD", "the UTC day to forecast"
    ),
    "--before": _build_option(
        "before", date.fromisoformat, "YYYY-MM-DD", "load only earlier UTC days"
    ),
    "--topics": _build_option("topics", int, "N", "number of themes"),
    "--row": _build_option(
        "rows", pair, "KEY=VALUE", "a literal input row", action="append"
    ),
    "--program-folder": _build_option(
        "program_folder", str, "FOLDER", "where the programs lie"
    ),
    "--programs": _build_option(
        "programs", str, "NAME", "the programs, in order", nargs="+"
    ),
    "--concurrency": _build_option(
        "concurrency", int, "N", "calls at a time in each task"
    ),
    "--timeout": _build_option("timeout", seconds, "SECONDS", "limit for one call"),
    "--strict": {"action": "store_true", "help": "fail the job instead of reporting"},
    "--follow": _build_option(
        "follow", str, "FOLDER", "read the Parquet files that arrive here"
    ),
    "--replay": _build_option(
        "replay", str, "FOLDER", "replay the archive among these tables"
    ),
    "--servers": _build_option(
        "servers", str, "HOST:PORT,...", "Kafka bootstrap servers"
    ),
    "--topic": _build_option("topic", str, "NAME", "Kafka topic"),
    "--group": _build_option("group", str, "NAME", "Kafka consumer group"),
    "--offset-reset": {
        "choices": OFFSET_RESETS,
        "help": "where to start without a position",
    },
    "--every": _build_option(
        "every", seconds, "SECONDS", "keep running; otherwise catch up and stop"
    ),
    "--disorder": _build_option(
        "disorder", minutes, "MINUTES", "how far out of order deliveries come"
    ),
    "--complete-until": _build_option(
        "complete_until",
        utc_time,
        "ISO_TIME",
        "after catching up, close windows up to this time",
    ),
}


def get_summary(function: Callable) -> str:
    return _get_description(function).splitlines()[0]


def _get_description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def add_command(
    commands: argparse._SubParsersAction,
    name: str,
    run: Callable,
    job: Callable,
    usage: str,
) -> argparse.ArgumentParser:
    """Add a command that is described by ``job``, and calls ``run`` with a session and options.

    ``usage`` lists the flags, the optional ones in brackets.
    """
    parser = commands.add_parser(
        name,
        help=get_summary(job),
        description=_get_description(job),
        argument_default=argparse.SUPPRESS,
    )
    parser.set_defaults(command=run)
    defaults = _get_job_defaults(job)
    for flag in dict.fromkeys(word.strip("[]") for word in usage.split()):
        option = parser.add_argument(
            flag, required=flag in usage.split(), **OPTIONS[flag]
        )
        if option.dest in defaults and not option.required:
            default = defaults[option.dest]
            shown = (
                f"{default / option.type(1):g}"
                if isinstance(default, timedelta)
                else default
            )
            option.help += f" (default: {shown})"
    return parser


def _get_job_defaults(job: Callable) -> dict:
    """The job's plain default values, including those inside a default of several settings."""
    defaults = {}
    for name, parameter in inspect.signature(job).parameters.items():
        value = parameter.default
        defaults.update(vars(value) if is_dataclass(value) else {name: value})
    return {
        n: v for n, v in defaults.items() if type(v) in (str, int, float, timedelta)
    }
