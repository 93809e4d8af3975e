"""Ingestion stage that reads a source once and fans it out to all branches of a streaming job.

Each record is parsed once and written to a journal of typed rows, along with its effective arrival
time and the branches whose deadline it missed. Branches stream from the journal, and the side
tables are written from the same rows, so every record is either accepted or sent to a side table.

Arrival times earlier than the source clock are clamped to it. The clock is only published after
the rows it has passed, so Spark's watermark never treats an accepted row as late.
"""

from __future__ import annotations

import io
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamtally.functions.times import (
    EPOCH,
    MICROSECOND,
    MILLISECOND,
    to_micros,
    shift,
)
from streamtally.operators.events import rejected
from streamtally.session import get_parallelism
from streamtally.sinks.tables import AppendTable
from streamtally.sources.archives import Archive
from streamtally.sources.streams import Source, file_reader
from streamtally.storage import Location, draft_beside, write_once
from streamtally.streaming.clock import (
    ARRIVED_AT,
    CLOCK,
    MIN_CLOCK_TIME,
    IS_ACCEPTED,
    Clock,
)
from streamtally.streaming.output import LiveOutput, await_all

log = logging.getLogger(__name__)

# Journal column listing the branches whose deadline the row missed.
LATE_FOR = "late_for"


@dataclass(frozen=True)
class Parser:
    """``parse`` returns typed rows with ``reject_reason``; only rejects keep ``raw`` columns."""

    parse: Callable[[DataFrame], DataFrame]
    raw: Sequence[str] = ()


@dataclass(frozen=True)
class Branch:
    """One streaming query of a job. It accepts valid rows that arrive before their ``deadline``."""

    name: str
    start: Callable[[DataFrame], StreamingQuery]
    deadline: Column | None = None


def is_accepted_by(name: Column | str) -> Column:
    """Return whether the named branch accepts a journal row."""
    return F.isnull("reject_reason") & F.coalesce(
        ~F.array_contains(LATE_FOR, name), F.lit(False)
    )


def start_branches(
    source: Source,
    output: LiveOutput,
    name: str,
    parser: Parser,
    branches: Sequence[Branch],
    too_late: str | None = None,
    account: Callable[[DataFrame, int], None] | None = None,
) -> list[StreamingQuery]:
    """Start the branches on a single read of ``source``; branch queries come first in the result.

    Malformed rows go to the table ``<name>_rejects``, and rows that miss a deadline go to
    ``too_late`` (default ``<name>_too_late``). ``account`` is called with each journal batch.
    """
    journal = _Journal(source, output, name, parser, branches, too_late, account)
    ingest_queries = journal.fill()
    journal_df = journal.stream()
    queries = []
    try:
        for branch in branches:
            queries.append(
                branch.start(
                    journal_df.withColumn(IS_ACCEPTED, is_accepted_by(branch.name))
                )
            )
        if isinstance(source, Archive):
            journal.settle_archive()
    except BaseException:
        for query in (*queries, *ingest_queries):
            query.stop()
        raise
    return [*queries, *ingest_queries]


def start_branch(
    source: Source, output: LiveOutput, parser: Parser, branch: Branch
) -> list[StreamingQuery]:
    """Start a single-branch job, naming the side tables after the branch."""
    return start_branches(source, output, branch.name, parser, [branch])


def build_append_branch(
    output: LiveOutput,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    deadline: Column,
) -> Branch:
    """Build a branch that applies ``transform`` and appends the result to the table ``name``."""
    return Branch(name, lambda stream: output.append(transform(stream), name), deadline)


def in_offset_order(
    source: Source,
    output: LiveOutput,
    name: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to a source and stream the result in offset order per partition.

    Only archives need sorting; a live source already delivers records in this order.
    """
    stream = transform(source.stream)
    if not isinstance(source, Archive):
        return stream
    journal_dir = Location(output.spark, output.path(f"_journal/{name}"))
    source.sort_into(journal_dir / "batch-0", transform)
    reader = file_reader(output.spark, files=get_parallelism(output.spark))
    return reader.schema(stream.schema).parquet(f"{journal_dir}/batch-*/*.parquet")


class _Journal:
    """Log of parsed rows. Each batch directory gets its data, then a single-row clock file."""

    def __init__(
        self,
        source: Source,
        output: LiveOutput,
        name: str,
        parser: Parser,
        branches: Sequence[Branch],
        too_late: str | None,
        account: Callable[[DataFrame, int], None] | None,
    ):
        if source.complete_until and output.every:
            raise ValueError(
                "a job that keeps running cannot know its source to be complete"
            )
        self._source = source
        self._output = output
        self._name = name
        self._parser = parser
        self._branches = branches
        self._account = account
        self._folder = Location(output.spark, output.path(f"_journal/{name}"))
        self._arrival = F.col(source.table.arrival_time)
        template_df = self._in_order(source.stream)
        self._schema = template_df.schema
        self._rejects, self._too_late = (
            AppendTable(
                output.spark,
                output.path(table),
                template_df.drop(CLOCK, *unused_cols).schema,
            )
            for table, unused_cols in (
                (f"{name}_rejects", [ARRIVED_AT, LATE_FOR]),
                (too_late or f"{name}_too_late", ["reject_reason", *parser.raw]),
            )
        )
        self._clock = self._last_clock()

    def fill(self) -> list[StreamingQuery]:
        """Ingest all available data, or start the ingestion query for a long-running job."""
        source = self._source
        if isinstance(source, Archive):
            source.sort_into(self._batch(0), self._in_order)
        else:
            query = self._output.each_batch(
                source.stream, f"{self._name}_intake", self._take_in
            )
            if self._output.every:
                return [query]
            await_all([query])
        if source.complete_until:
            self._clock.reach((source.complete_until - EPOCH) // MICROSECOND)
            self._publish_clock(max(self._numbers(), default=-1))
        return []

    def settle_archive(self) -> None:
        """Write an archive's side tables, unless an earlier run completed the replay."""
        if self._batch(0).exists():
            self._settle(0)

    def stream(self) -> DataFrame:
        spark = self._output.spark
        # Allow one extra file so that an archive's last batch can include the clock file.
        max_files = (
            get_parallelism(spark) + 1 if isinstance(self._source, Archive) else None
        )
        reader = file_reader(spark, max_files).schema(self._schema)
        return reader.parquet(f"{self._folder}/batch-*/*.parquet")

    def _in_order(self, raw_df: DataFrame) -> DataFrame:
        """Build journal rows for fully ordered input, using each arrival time as the clock."""
        return self._judged(raw_df, self._arrival, self._arrival)

    def _judged(
        self, raw_df: DataFrame, arrived_at: Column, clock: Column
    ) -> DataFrame:
        is_valid = F.isnull("reject_reason")
        missed_branches = (
            F.when(is_valid & (F.col(ARRIVED_AT) >= branch.deadline), branch.name)
            for branch in self._branches
            if branch.deadline is not None
        )
        raw_cols = {name: F.when(~is_valid, F.col(name)) for name in self._parser.raw}
        parsed_df = self._parser.parse(raw_df).withColumns(
            {**raw_cols, ARRIVED_AT: arrived_at, CLOCK: clock}
        )
        return parsed_df.withColumn(
            LATE_FOR, F.array_compact(F.array(*missed_branches).cast("array<string>"))
        )

    def _take_in(self, raw_df: DataFrame, batch_id: int) -> None:
        batch_dir = self._batch(batch_id)
        if not batch_dir.exists():
            clock = F.timestamp_micros(F.lit(self._clock.time))
            arrived_at = F.greatest(
                F.least(self._arrival, F.lit(datetime.now(timezone.utc))), clock
            )
            with draft_beside(batch_dir) as staging_dir:
                self._judged(raw_df, arrived_at, clock).write.parquet(str(staging_dir))
                staging_dir.rename(batch_dir)
        self._settle(batch_id)
        self._publish_clock(batch_id)

    def _settle(self, batch_id: int) -> None:
        """Append a batch's rejected and late rows to the side tables, then advance the clock."""
        source, spark = self._source, self._output.spark
        batch_df = spark.read.schema(self._schema).parquet(str(self._batch(batch_id)))
        batch_df = batch_df.where(F.isnotnull(ARRIVED_AT))
        is_valid = F.isnull("reject_reason")
        is_late = F.size(LATE_FOR) > 0
        # A future-dated row has an effective arrival time earlier than its own timestamp.
        can_advance_clock = is_valid & (
            self._arrival <= shift(ARRIVED_AT, source.disorder)
        )
        is_behind_clock = is_valid & (self._arrival < F.col(ARRIVED_AT))
        partition_stats = (
            batch_df.groupBy(
                (F.lit(0) if source.lane is None else source.lane).cast("string")
            )
            .agg(
                F.max(
                    F.when(
                        can_advance_clock,
                        F.unix_micros(F.least(self._arrival, ARRIVED_AT)),
                    )
                ),
                F.max(F.when(is_behind_clock, F.unix_micros(ARRIVED_AT))).alias(
                    "behind"
                ),
                F.count("reject_reason").alias("rejects"),
                F.count_if(is_late).alias("late"),
            )
            .collect()
        )
        for table, side_df, count, reason in (
            (
                self._rejects,
                rejected(batch_df),
                sum(stats.rejects for stats in partition_stats),
                "malformed",
            ),
            (
                self._too_late,
                batch_df.where(is_late),
                sum(stats.late for stats in partition_stats),
                "too late",
            ),
        ):
            if count:
                table.append(side_df.select(*table.schema.names), batch_id)
                log.warning(
                    "batch %d: %d rows were %s, see %s",
                    batch_id,
                    count,
                    reason,
                    table.path,
                )
        if self._account:
            self._account(batch_df, batch_id)

        latest_arrivals = {
            partition: arrival
            for partition, arrival, *_ in partition_stats
            if arrival is not None
        }
        self._clock.follow(latest_arrivals, source.disorder, source.patience)
        # Advance the clock just past any rows clamped to it, so that they can be processed.
        for stats in partition_stats:
            self._clock.reach(
                MIN_CLOCK_TIME
                if stats.behind is None
                else stats.behind + to_micros(MILLISECOND)
            )

    def _publish_clock(self, batch_id: int) -> None:
        clock_array = pa.array([self._clock.time], pa.timestamp("us", "UTC"))
        buffer = io.BytesIO()
        metadata = {"state": json.dumps(asdict(self._clock))}
        pq.write_table(pa.table({CLOCK: clock_array}, metadata=metadata), buffer)
        filename = f"clock-{self._clock.time - MIN_CLOCK_TIME:020d}.parquet"
        write_once(self._batch(batch_id) / filename, buffer.getvalue())

    def _last_clock(self) -> Clock:
        for batch_dir in map(self._batch, sorted(self._numbers(), reverse=True)):
            if clock_files := [
                name for name in batch_dir.names() if name.startswith("clock-")
            ]:
                buffer = io.BytesIO((batch_dir / clock_files[-1]).read_bytes())
                return Clock(**json.loads(pq.read_schema(buffer).metadata[b"state"]))
        return Clock()

    def _numbers(self) -> list[int]:
        name_parts = (name.partition("-") for name in self._folder.names())
        return [
            int(batch_id) for prefix, _, batch_id in name_parts if prefix == "batch"
        ]

    def _batch(self, batch_id: int) -> Location:
        return self._folder / f"batch-{batch_id}"
