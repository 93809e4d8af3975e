"""Streaming query startup and the output directory for a job's tables and checkpoints."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamtally.functions.times import MILLISECOND
from streamtally.session import (
    SHUFFLE_PARTITIONS_KEY,
    PARQUET_TIMESTAMP_CONF,
    get_parallelism,
)
from streamtally.sinks.tables import (
    AppendTable,
    KeyedTable,
    SnapshotTable,
    declare_table,
    read_table,
)
from streamtally.sources.archives import open_archive
from streamtally.sources.streams import Source
from streamtally.sources.tables import InputTable
from streamtally.workspace import new_folder

# Applied to each query unless already set on the session.
_DEFAULT_STREAM_CONF = {
    # State grows with the number of users and words, so keep it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge a hot key's events into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Data cached by a micro-batch is too short-lived to be worth compressing.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    **PARQUET_TIMESTAMP_CONF,
}
# A window closes in the batch after the clock advances, so that batch must run even without data.
_REQUIRED_STREAM_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveOutput:
    """Output location and trigger interval of a streaming job.

    Tables and checkpoints share ``folder``, because a table's commit numbers are the micro-batch
    IDs of its checkpoint. Restarting a job on the same directory resumes it. Without ``every``,
    the job processes all available data and stops.
    """

    spark: SparkSession
    folder: str
    every: timedelta | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append_table(self, name: str, schema: str) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema)

    def keyed_table(
        self, name: str, schema: str, key_cols: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key_cols)

    def snapshot_table(self, name: str, schema: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), schema)

    def read(self, name: str) -> DataFrame:
        """Read one of the job's append-only tables."""
        return read_table(self.spark, self.path(name))

    def append(self, stream: DataFrame, name: str) -> StreamingQuery:
        """Append ``stream`` to the table ``name`` with exactly-once semantics."""
        declare_table(self.spark, self.path(name), stream.schema)
        writer = stream.writeStream.format("parquet").option("path", self.path(name))
        return self._start(writer, name, {})

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Call ``handler`` for each micro-batch; the last batch is replayed after a failure."""
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler)
        return self._start(writer, name, settings or {})

    def _start(
        self, writer: DataStreamWriter, name: str, settings: Mapping[str, str]
    ) -> StreamingQuery:
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every // MILLISECOND} milliseconds"
            )
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_parallelism(self.spark))}
        with _override_session_conf(
            self.spark,
            _DEFAULT_STREAM_CONF,
            {**_REQUIRED_STREAM_CONF, **shuffle_conf, **settings},
        ):
            return writer.option(
                "checkpointLocation", self.path(f"_checkpoints/{name}")
            ).start()


LiveJob = Callable[[Source, LiveOutput], Sequence[StreamingQuery]]


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def replay_into(
    output: LiveOutput, table: InputTable, data_dir: str, job: LiveJob
) -> LiveOutput:
    """Run a streaming job over an entire archived stream, resuming any earlier run."""
    with open_archive(output.spark, table, data_dir, output.path("_replay")) as archive:
        await_all(job(archive, output))
    return output


def replay(
    spark: SparkSession, table: InputTable, data_dir: str, job: LiveJob
) -> LiveOutput:
    """Run ``replay_into`` with a new working directory as the output."""
    return replay_into(
        LiveOutput(spark, new_folder(spark, "replay")), table, data_dir, job
    )


@contextmanager
def _override_session_conf(
    spark: SparkSession, defaults: Mapping[str, str], needs: Mapping[str, str]
) -> Iterator[None]:
    """Override the session config while a query starts; the query keeps its own copy."""
    with _QUERY_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in (*defaults, *needs)}
        overrides = {
            **{key: value for key, value in defaults.items() if not original_conf[key]},
            **needs,
        }
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if original_conf[key]:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)
