"""Parquet tables with a declared schema, written as numbered commits.

Each commit is a ``commit=<number>`` directory published by an atomic rename. The writer chooses
the number (such as a micro-batch ID or a day), so retrying a failed write is idempotent. Each
table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from streamtally.operators.totals import Measures, aggregate_by_key
from streamtally.storage import TempLocation, Location, draft_beside, write_once
from streamtally.workspace import cached

COMMIT = "commit"
DELETED = "deleted"
_BUCKET = "bucket"
_NUM_BUCKETS = 1 << 20
# Skip the bucket filter above this limit, since the lookup would scan most of the table anyway.
_MAX_FILTER_BUCKETS = 1024
_SCHEMA_FILE = "_schema.json"
_METADATA_FILE = "_notes.json"


class SchemaMismatchError(ValueError):
    """Raised when column names or types do not match the table's declared schema."""


def declare_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> StructType:
    """Create the table at ``path``, or validate its schema if it already exists."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    requested_schema = StructType(
        [StructField(field.name, field.dataType) for field in fields]
    )
    schema_file = Location(spark, f"{path}/{_SCHEMA_FILE}")
    if schema_file.exists():
        _require_same_columns(
            path, requested_schema, _read_declared_schema(spark, path)
        )
    else:
        write_once(schema_file, requested_schema.json().encode())
    return requested_schema


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of an append-only table using its declared schema."""
    schema = _read_declared_schema(spark, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _read_declared_schema(spark: SparkSession, path: str) -> StructType:
    return StructType.fromJson(
        json.loads(Location(spark, f"{path}/{_SCHEMA_FILE}").read_bytes())
    )


def _require_same_columns(path: str, actual: StructType, expected: StructType) -> None:
    if sorted(f.simpleString() for f in actual) != sorted(
        f.simpleString() for f in expected
    ):
        raise SchemaMismatchError(
            f"{path} is {expected.simpleString()}, not {actual.simpleString()}"
        )


class _CommitFolder:
    """Base class that handles table creation, schema validation and commit numbering."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark = spark
        self.path = path
        self.schema = declare_table(spark, path, schema)
        self._folder = Location(spark, path)

    def commits(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == COMMIT
        )

    def has(self, commit: int) -> bool:
        return self._location(commit).exists()

    def latest(self, before: int | None = None) -> int | None:
        return max(
            (n for n in self.commits() if before is None or n < before), default=None
        )

    def _size(self, commits: Sequence[int]) -> int:
        return sum(self._location(commit).size() for commit in commits)

    def _following(self) -> int:
        return max(self.commits(), default=-1) + 1

    def _location(self, commit: int) -> Location:
        return self._folder / f"{COMMIT}={commit}"

    def _write(
        self, rows: DataFrame, commit: int, metadata: Mapping | None = None
    ) -> TempLocation | None:
        """Write a commit and return its directory, or ``None`` if the commit already exists."""
        _require_same_columns(self.path, rows.schema, self.schema)
        if self.has(commit):
            # A retried micro-batch must still be evaluated so that Spark saves its state.
            rows.write.format("noop").mode("append").save()
            return None
        with draft_beside(self._location(commit)) as staging_dir:
            rows.select(*self.schema.names).write.parquet(str(staging_dir))
            if metadata:
                (staging_dir / _METADATA_FILE).write_bytes(
                    json.dumps(metadata).encode()
                )
            staging_dir.rename(self._location(commit))
        return staging_dir

    def _scan(self, commits: Sequence[int] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the commit number column."""
        schema = StructType([*self.schema, StructField(COMMIT, LongType())])
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        if commits is None:
            return reader.parquet(self.path)
        if not commits:
            return reader.parquet(self.path).limit(0)
        return reader.parquet(*(f"{self.path}/{COMMIT}={commit}" for commit in commits))


class AppendTable(_CommitFolder):
    """An append-only table that any Parquet reader can load as a partitioned dataset."""

    def append(self, rows: DataFrame, commit: int | None = None) -> None:
        """Append ``rows`` as ``commit`` (the next number by default), unless it already exists."""
        self._write(rows, self._following() if commit is None else commit)

    def read(self) -> DataFrame:
        return self.read_with_commits().drop(COMMIT)

    def read_with_commits(self) -> DataFrame:
        return self._scan()

    def read_commit(self, commit: int) -> DataFrame:
        return self._scan([commit]).drop(COMMIT)


class _PrunableCommitFolder(_CommitFolder):
    """Base class for tables that prune old commits. An instance deletes only commits it wrote."""

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        super().__init__(spark, path, schema)
        self._written: dict[int, TempLocation] = {}

    def notes(self) -> dict:
        """Return the metadata stored with the latest commit."""
        latest_commit = self.latest()
        if (
            latest_commit is None
            or not (file := self._location(latest_commit) / _METADATA_FILE).exists()
        ):
            return {}
        return json.loads(file.read_bytes())

    def _store(self, rows: DataFrame, commit: int | None, metadata: Mapping) -> None:
        next_commit = self._following()
        commit = next_commit if commit is None else commit
        if commit < next_commit and not self.has(commit):
            raise ValueError(f"{self.path}: commit {commit} is older than the table")
        if commit_dir := self._write(rows, commit, metadata):
            self._written[commit] = commit_dir

    def _drop_before(self, commit: int) -> None:
        for old_commit in [number for number in self._written if number < commit]:
            self._written.pop(old_commit).discard()


class SnapshotTable(_PrunableCommitFolder):
    """A table where each commit is a full snapshot, so readers always see a single version."""

    def replace(self, rows: DataFrame, commit: int | None = None, **metadata) -> None:
        """Overwrite the table with ``rows``, retaining the previous snapshot for active readers."""
        previous_commit = self.latest(before=commit)
        self._store(rows, commit, metadata)
        if previous_commit is not None:
            self._drop_before(previous_commit)

    def read(self, before: int | None = None) -> DataFrame:
        latest_commit = self.latest(before)
        return self._scan([] if latest_commit is None else [latest_commit]).drop(COMMIT)


def save_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``rows`` and read it back."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


# Maps each storage layer to the commits to read from it.
_Layers = dict[_CommitFolder, list[int]]


class KeyedTable(_PrunableCommitFolder):
    """A merge-on-read table with one row per key, supporting upserts and deletes.

    Each commit stores only changed rows, and reads select the latest row per key. Changes are
    compacted every ``compact_every`` commits, but the base is rewritten only once they reach a
    quarter of its size. Files are sorted by a hash of the first key column so that lookups can
    skip data using Parquet statistics. Write and lookup costs therefore scale with the size of
    the change rather than the table. Commit numbers must increase, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        super().__init__(
            spark, f"{path}/changes", f"{schema}, {DELETED} boolean, {_BUCKET} bigint"
        )
        self._base = SnapshotTable(spark, f"{path}/base", self.schema)
        self._merged = SnapshotTable(spark, f"{path}/merged", self.schema)
        self._compact_every = compact_every
        self.key = list(key)
        self.values = [
            name for name in self.schema.names if name not in (*key, DELETED, _BUCKET)
        ]
        self._bucket = F.pmod(F.xxhash64(key[0]), F.lit(_NUM_BUCKETS))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to ``matching`` on leading key columns."""
        latest_df = self._newest(self._layers(), matching)
        return latest_df.where(~F.col(DELETED)).drop(DELETED, _BUCKET)

    def upsert(self, rows: DataFrame, commit: int | None = None, **metadata) -> None:
        """Upsert one row per key, deleting keys whose optional ``deleted`` column is true."""
        changes_df = (
            rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(False))
        )
        bucketed_df = changes_df.withColumn(_BUCKET, self._bucket)
        self._store(bucketed_df.sortWithinPartitions(_BUCKET), commit, metadata)
        layers = self._layers()
        if len(layers[self]) >= self._compact_every:
            self._compact(layers)

    def accumulate(
        self, rows: DataFrame, measures: Measures, commit: int, **metadata
    ) -> None:
        """Merge one row per key into the stored aggregates, e.g. to update running counts."""
        with cached(rows):
            existing_df = self.read(matching=rows.select(*self.key))
            self.upsert(
                aggregate_by_key(existing_df.unionByName(rows), self.key, measures),
                commit,
                **metadata,
            )

    def replace(
        self, scope: DataFrame, rows: DataFrame, commit: int | None = None
    ) -> None:
        """Overwrite the rows matching ``scope`` (e.g. a set of recomputed hours) with ``rows``.

        Only the differences are written.
        """
        old_df, new_df = (
            df.select(*self.key, F.struct(*self.values).alias(name))
            for df, name in ((self.read(matching=scope), "old"), (rows, "new"))
        )
        changes_df = old_df.join(new_df, self.key, "full").where(
            ~F.equal_null("old", "new")
        )
        self.upsert(
            changes_df.select(*self.key, "new.*", F.isnull("new").alias(DELETED)),
            commit,
        )

    def _layers(self) -> _Layers:
        """Return the active commits per layer: base, compacted changes and subsequent changes."""
        layers, max_commit = {}, -1
        for layer in (self._base, self._merged, self):
            newer_commits = [
                number for number in layer.commits() if number > max_commit
            ]
            layers[layer] = newer_commits if layer is self else newer_commits[-1:]
            max_commit = max(newer_commits, default=max_commit)
        return layers

    def _newest(self, layers: _Layers, matching: DataFrame | None = None) -> DataFrame:
        df = self._scan(layers[self])
        for layer in (self._merged, self._base):
            if layers[layer]:
                df = df.unionByName(layer._scan(layers[layer]))
        num_commits = sum(map(len, layers.values()))
        if matching is not None and num_commits:
            buckets = (
                matching.select(self._bucket).distinct().take(_MAX_FILTER_BUCKETS + 1)
            )
            if len(buckets) <= _MAX_FILTER_BUCKETS:
                bucket_literals = (
                    ", ".join(f"{bucket}L" for (bucket,) in buckets) or "NULL"
                )
                df = df.where(f"{_BUCKET} IN ({bucket_literals})")
            df = df.join(matching, matching.columns, "left_semi")
        if num_commits > 1:
            non_key_cols = [*self.values, DELETED, _BUCKET]
            df = df.groupBy(*self.key).agg(
                *(F.max_by(c, COMMIT).alias(c) for c in non_key_cols)
            )
        return df.select(*self.schema.names)

    def _compact(self, layers: _Layers) -> None:
        base_size, *change_sizes = (
            layer._size(commits) for layer, commits in layers.items()
        )
        if 4 * sum(change_sizes) >= base_size:
            compacted_df = self._newest(layers).where(~F.col(DELETED))
            target = self._base
        else:
            compacted_df = self._newest(layers | {self._base: []})
            target = self._merged
        sorted_df = compacted_df.repartitionByRange(_BUCKET).sortWithinPartitions(
            _BUCKET
        )
        target.replace(sorted_df, layers[self][-1])
        self._drop_before(layers[self][0])
