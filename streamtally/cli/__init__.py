"""Command-line interface with one subcommand per job, plus ``query`` for reports."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from streamtally.cli import batch, live
from streamtally.operators.bags import BagMismatchError
from streamtally.operators.external import ProgramFailedError
from streamtally.session import build_session
from streamtally.workspace import working_scope


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="streamtally",
        description="Batch and streaming analytics for text and scored events.",
    )
    commands = parser.add_subparsers(title="commands", metavar="COMMAND", required=True)
    batch.add_commands(commands)
    live.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, exiting with a short error message on invalid options or input."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is batch.list_queries:
        command()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("streamtally").setLevel(logging.INFO)
    spark = build_session()
    try:
        with working_scope(spark):
            command(spark, **options)
    except (
        ValueError,
        OSError,
        AnalysisException,
        BagMismatchError,
        ProgramFailedError,
    ) as error:
        raise SystemExit(f"streamtally: {error}") from error
