"""Temporary storage for intermediate results, in the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from streamtally.session import is_single_machine
from streamtally.storage import TempLocation, Location

_SCOPE_FOLDER_KEY = "spark.streamtally.scopeFolder"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="streamtally-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique temporary path for results that must outlive the call."""
    return str(_new_temp_location(spark, label))


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it on exit."""
    temp_location = _new_temp_location(spark, label)
    try:
        yield str(temp_location)
    finally:
        temp_location.discard()


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all temporary data that the session created inside the block.

    Results are read lazily from temporary data, so consume or save them inside the block.
    """
    outer_scope_dir = spark.conf.get(_SCOPE_FOLDER_KEY, None) or ""
    with scratch_folder(spark, "scope") as scope_dir:
        spark.conf.set(_SCOPE_FOLDER_KEY, scope_dir)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_FOLDER_KEY, outer_scope_dir)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual size of the result.
    """
    spark = rows.sparkSession
    path = path or new_folder(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_temp_location(spark: SparkSession, label: str) -> TempLocation:
    parent_dir = spark.conf.get(_SCOPE_FOLDER_KEY, None) or shared_folder(spark)
    return TempLocation(Location(spark, parent_dir), label)
