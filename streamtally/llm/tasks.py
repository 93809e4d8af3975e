"""Helpers for running this package's code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from streamtally.llm.ragged import lengths_to_offsets
from streamtally.storage import Location
from streamtally.workspace import shared_folder

BATCH_BYTES = 4 * 1024 * 1024
# Added to each row's size so that empty texts also count toward the batch limit.
ROW_OVERHEAD_BYTES = 64
_ARCHIVE_NAME = "streamtally-code"

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this package in case executors lack it."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_batches_with_passthrough(
    docs: DataFrame, func: Callable[[Batches], Batches], **added_columns: str
) -> DataFrame:
    """Run ``map_batches`` with a function that reads ``text``, keeps all columns and may add more.

    Other columns get temporary positional names because Arrow tasks cannot handle arbitrary ones.
    """
    renamed_df = docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )
    schema = ", ".join(
        [renamed_df.schema.toDDL(), *map(" ".join, added_columns.items())]
    )
    return map_batches(renamed_df, func, schema).toDF(*docs.columns, *added_columns)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    target_size: int = BATCH_BYTES,
    column: str = "text",
) -> Batches:
    """Rebatch rows, ending each batch with the row that brings ``column`` up to ``target_size``.

    Batch boundaries depend only on the rows, not on how the input was batched.
    """
    buffer, remaining = [], target_size
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        offsets = lengths_to_offsets(
            length_func(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
        )
        start = 0
        while (stop := np.searchsorted(offsets, offsets[start] + remaining)) <= len(
            batch
        ):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer, remaining, start = [], target_size, stop
        if start < len(batch):
            buffer.append(batch[start:])
            remaining -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch so no key is split. Batches must be non-empty and sorted by the numeric ``key``."""
    buffer = []
    for batch in batches:
        batch = pa.concat_batches([*buffer, batch])
        keys = batch[key].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        buffer = [batch[last_key_start:]]
        if last_key_start:
            yield batch[:last_key_start]
    yield from buffer


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip archive.

    Unlike pickled code, imported modules keep their tokenizers cached across tasks.
    """
    sc = spark.sparkContext
    if any(_ARCHIVE_NAME in name for name in sc.listFiles):
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in sorted(package.rglob("*.py")):
            archive.writestr(
                file.relative_to(package.parent).as_posix(), file.read_bytes()
            )
    target = (
        Location(spark, shared_folder(spark))
        / f"{_ARCHIVE_NAME}-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(buffer.getvalue())
    sc.addPyFile(str(target))
