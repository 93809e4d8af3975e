"""Test harness that runs a streaming job one micro-batch at a time, restarting it for each."""

from __future__ import annotations

import shutil
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamtally.sources.streams import stream_folder
from streamtally.sources.tables import GAME_EVENTS, InputTable
from streamtally.streaming.output import LiveJob, LiveOutput, await_all
from tests.rows import event_to_message, write_rows


class StreamHarness:
    """A file stream source and the job that reads it. Each ``deliver`` call restarts the job."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table: InputTable,
        job: LiveJob,
        disorder: timedelta = timedelta(0),
    ):
        self.output = LiveOutput(spark, str(folder / "output"))
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self.source = stream_folder(spark, table, str(self._inbox), disorder)
        self._table = table
        self._job = job
        self._numbers = count()

    def put(self, rows: Iterable[tuple]) -> None:
        staging_path = self._inbox / "_arriving"
        write_rows(staging_path, self._table, rows)
        staging_path.rename(self._inbox / f"{next(self._numbers)}.parquet")

    def run(self, clock: datetime | None = None) -> list[StreamingQuery]:
        """Process all available input, then mark the source as complete up to ``clock``."""
        queries = list(
            self._job(replace(self.source, complete_until=clock), self.output)
        )
        await_all(queries)
        return queries

    def rows_for(self, *events: tuple) -> list[tuple]:
        if self._table is GAME_EVENTS:
            return [(next(self._numbers), *event) for event in events]
        return [event_to_message(next(self._numbers), event) for event in events]

    def deliver(
        self, *events: tuple, clock: datetime | None = None
    ) -> list[StreamingQuery]:
        if events:
            self.put(self.rows_for(*events))
        return self.run(clock)

    def forget_last_batch(self) -> None:
        """Simulate a crash right after the last batch's output by deleting its commit and state."""
        for commit_log in Path(self.output.folder).glob("_checkpoints/*/commits"):
            last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commit_log / name).unlink(missing_ok=True)
            state_dir = Path(
                self.output.path(
                    f"_state/{commit_log.parent.name}/commit={last_batch_id}"
                )
            )
            if state_dir.exists():
                shutil.rmtree(state_dir)

    def carried_rows(self, name: str) -> int:
        versions = Path(self.output.path(f"_state/{name}")).glob("commit=*")
        latest = max(versions, key=lambda path: int(path.name.partition("=")[2]))
        return self.output.spark.read.parquet(str(latest)).count()


def count_state_rows(query: StreamingQuery) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
