"""Read UTF-8 text files as rows of ``line_text``."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.operators.ordered import with_preceding_aggregates
from streamtally.sources.streams import file_reader
from streamtally.sources.tables import InputTable
from streamtally.workspace import scratch_folder

_BYTE_ORDER_MARK = "\ufeff"
# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_LINES_PER_CHUNK = 1_000_000


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the file, directory or glob at ``path`` as one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files as they arrive at ``path``, including each line's ``file_path``."""
    lines_df = file_reader(spark).text(path)
    return lines_df.select("_metadata.file_path", lines_df["value"].alias("line_text"))


@contextmanager
def unpacked_lines(
    spark: SparkSession, table: InputTable, data_dir: str
) -> Iterator[str]:
    """Export a table of archived lines to text files for jobs that require file input.

    Yields a temporary directory that is deleted when the context exits.
    """
    lines_df = table.read(spark, data_dir).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    with scratch_folder(spark, table.name) as temp_dir:
        lines_df.select(
            _escape_leading_bom(F.col("_row").bitwiseAND(_ROW_INDEX_MASK) == 0)
        ).write.text(temp_dir)
        yield temp_dir


@contextmanager
def unpacked_files(
    spark: SparkSession, table: InputTable, data_dir: str
) -> Iterator[str]:
    """Like ``unpacked_lines``, but preserve file boundaries and line order.

    Each archived file becomes a ``file=<MD5 of its name>`` partition. It is split into chunks
    whose paths sort in line order, so large files can be written in parallel.
    """
    line_index = F.col("before")
    lines_df = with_preceding_aggregates(
        table.read(spark, data_dir),
        ["file_name"],
        [F.col("line_id")],
        sums={"before": F.lit(1)},
    ).select(
        F.md5("file_name").alias("file"),
        F.format_string("%012d", F.floor(line_index / _LINES_PER_CHUNK)).alias("piece"),
        _escape_leading_bom(line_index % _LINES_PER_CHUNK == 0),
        line_index,
    )
    chunks_df = lines_df.repartition("file", "piece").sortWithinPartitions(
        "file", "piece", line_index
    )
    with scratch_folder(spark, table.name) as temp_dir:
        chunks_df.drop("before").write.partitionBy("file", "piece").text(temp_dir)
        yield temp_dir


def _escape_leading_bom(is_first_line: Column) -> Column:
    """Duplicate a U+FEFF at the start of a file, since readers strip it as a byte order mark."""
    line = F.col("line_text")
    needs_escape = is_first_line & line.startswith(_BYTE_ORDER_MARK)
    return (
        F.when(needs_escape, F.concat(F.lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
