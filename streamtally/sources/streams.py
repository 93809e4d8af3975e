"""Streaming source definition and file stream readers."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from streamtally.session import get_parallelism
from streamtally.sources.tables import InputTable

# Assumed upper bound on how far out of arrival order a streaming source delivers rows.
MAX_OUT_OF_ORDERNESS = timedelta(minutes=10)
# How long a source partition can be idle before it stops holding back the watermark.
IDLE_TIMEOUT = timedelta(minutes=10)
# Spark config key for the input size of a micro-batch, in bytes.
BATCH_BYTES_KEY = "spark.streamtally.batchBytes"
_BYTES_PER_TASK = 32 * 1024 * 1024
# By default, the file source skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Source:
    """A streaming DataFrame with the schema of ``table``, and its ordering guarantees.

    ``lane`` identifies a source partition, such as a Kafka partition. Within a partition, rows are
    at most ``disorder`` out of arrival order; lag between partitions is unbounded.
    ``complete_until`` guarantees that all rows that arrived before that time are available.
    """

    stream: DataFrame
    table: InputTable
    disorder: timedelta = MAX_OUT_OF_ORDERNESS
    lane: Column | None = None
    patience: timedelta = IDLE_TIMEOUT
    complete_until: datetime | None = None

    def __post_init__(self) -> None:
        if self.disorder < timedelta(0):
            raise ValueError("the tolerated disorder cannot be negative")


def batch_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BATCH_BYTES_KEY, None)
        or _BYTES_PER_TASK * get_parallelism(spark)
    )


def file_reader(spark: SparkSession, files: int | None = None) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch by bytes, or to ``files`` files if set."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files:
        return reader.option("maxFilesPerTrigger", files)
    return reader.option("maxBytesPerTrigger", batch_bytes(spark))


def stream_folder(
    spark: SparkSession,
    table: InputTable,
    folder: str,
    max_out_of_orderness: timedelta = MAX_OUT_OF_ORDERNESS,
) -> Source:
    """Stream Parquet files as they arrive in ``folder``, using the table's declared schema."""
    return Source(
        file_reader(spark).schema(table.schema).parquet(folder),
        table,
        max_out_of_orderness,
    )
