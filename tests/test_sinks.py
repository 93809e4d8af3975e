"""Test that sink writes are atomic and idempotent."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from streamtally import workspace
from streamtally.functions.times import HOUR
from streamtally.sinks.tables import (
    AppendTable,
    KeyedTable,
    SchemaMismatchError,
    SnapshotTable,
)
from streamtally.sinks.text import (
    read_output_lines,
    read_window_lines,
    write_lines,
    write_window_lines,
)
from tests.rows import at, collect_sorted_rows

SCHEMA = "name string, total bigint"


@pytest.fixture
def totals(spark):
    def create_totals_df(**totals_by_name):
        return spark.createDataFrame(list(totals_by_name.items()), SCHEMA)

    return create_totals_df


def list_file_names(folder: Path, pattern: str = "[!.]*") -> list[str]:
    return sorted(path.name for path in folder.glob(pattern))


def create_numbered_lines_df(spark, count: int):
    return spark.range(count).select(F.col("id").cast("string").alias("output_line"))


def count_scanned_rows(df) -> int:
    """Return the number of rows output by the Parquet scans of an executed query."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        children = [node.children().apply(n) for n in range(node.children().size())]
        nodes += [node.plan()] if "QueryStage" in node.nodeName() else children
    assert total
    return total


def inject_failure(df, column: str):
    """Return a DataFrame that raises an error when a non-null value of `column` is evaluated."""
    error = F.raise_error("planned failure")
    return df.withColumn(
        column, F.when(F.isnull(column), F.col(column)).otherwise(error)
    )


def test_text_overwrite_replaces_output_and_keeps_backup(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_lines(create_numbered_lines_df(spark, 50), str(output_dir), shards=3)
    assert len(list_file_names(output_dir, "part-*")) == 3
    write_lines(create_numbered_lines_df(spark, 2), str(output_dir))
    assert collect_sorted_rows(read_output_lines(spark, str(output_dir))) == [
        ("0",),
        ("1",),
    ]
    assert len(list_file_names(tmp_path, "_out.replaced-*/part-*")) == 3


def test_failed_text_write_leaves_only_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    write_lines(create_numbered_lines_df(spark, 1), output_dir)
    with pytest.raises(Exception, match="planned failure"):
        write_lines(
            inject_failure(create_numbered_lines_df(spark, 9), "output_line"),
            output_dir,
        )
    assert collect_sorted_rows(read_output_lines(spark, output_dir)) == [("0",)]
    assert list_file_names(tmp_path, "[!._]*") == ["out"]


def test_text_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_lines(create_numbered_lines_df(spark, 1), str(tmp_path))
    assert list_file_names(tmp_path) == ["notes.txt"]


def test_window_partition_directories_are_unique_across_days(spark, tmp_path):
    rows = [(at(minute), str(n)) for minute in (0, 1440) for n in range(40)]
    lines_df = spark.createDataFrame(rows, "window_start timestamp, output_line string")
    output_dir = tmp_path / "out"
    write_window_lines(lines_df, str(output_dir), HOUR, shards=3)
    partition_dirs = list_file_names(output_dir, "window=*")
    assert partition_dirs == [
        "window=20241103T000000Z-20241103T010000Z",
        "window=20241104T000000Z-20241104T010000Z",
    ]
    assert all(
        len(list_file_names(output_dir / dir_name, "part-*")) <= 3
        for dir_name in partition_dirs
    )
    assert collect_sorted_rows(read_window_lines(spark, str(output_dir))) == sorted(
        rows
    )


def test_append_is_atomic_and_idempotent_per_commit(spark, tmp_path, totals):
    table = AppendTable(spark, str(tmp_path / "t"), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    table.append(totals(a=1), 7)
    table.append(totals(a=999), 7)
    table.append(totals(b=2).select("total", "name"))
    with pytest.raises(Exception, match="planned failure"):
        table.append(inject_failure(totals(c=3), "total"))
    assert table.commits() == [7, 8]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_schema_mismatch_is_rejected_before_writing(spark, tmp_path, totals):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    valid_df = totals(a=1)
    wrong_type_df = valid_df.withColumn("total", F.lit(1.7))
    for invalid_df in (
        wrong_type_df,
        valid_df.toDF("name", "sum"),
        valid_df.drop("name"),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(invalid_df)
    with pytest.raises(SchemaMismatchError):
        AppendTable(spark, str(tmp_path), "name string, total int")
    assert list_file_names(tmp_path) == ["_schema.json"]


def test_snapshot_table_removes_only_versions_it_wrote(spark, tmp_path, totals):
    SnapshotTable(spark, str(tmp_path), SCHEMA).replace(totals(a=0))
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    for version in range(1, 5):
        table.replace(totals(a=version), clock=version)
    assert table.commits() == [0, 3, 4]
    assert (collect_sorted_rows(table.read()), table.notes()) == (
        [("a", 4)],
        {"clock": 4},
    )
    assert collect_sorted_rows(table.read(before=4)) == [("a", 3)]
    with pytest.raises(ValueError, match="older"):
        table.replace(totals(a=9), 2)


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_every=2)
    batches = [
        {"a": 1, "b": 2},
        {"a": "erase"},
        {"c": None},
        {"a": 5},
        {"b": "erase", "z": "erase"},
    ]
    expected = {}
    for commit, changes in enumerate(batches):
        rows = [
            (k, None, True) if v == "erase" else (k, v, False)
            for k, v in changes.items()
        ]
        table.upsert(spark.createDataFrame(rows, f"{SCHEMA}, deleted boolean"), commit)
        expected = {k: v for k, v in {**expected, **changes}.items() if v != "erase"}
        assert dict(collect_sorted_rows(table.read())) == expected
    assert table.commits() == [2, 3, 4]


def test_single_key_update_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], compact_every=2)
    initial_df = spark.range(400_000).selectExpr(
        "CAST(id AS STRING) AS name", "id AS total"
    )
    table.upsert(initial_df, 0)
    for commit in (1, 2):
        table.accumulate(initial_df.where("total = 7"), {"total": F.sum}, commit)
    table.upsert(initial_df.where("total = 8").withColumn("deleted", F.lit(True)), 3)
    assert list_file_names(tmp_path, "base/commit=*") == ["commit=1"]
    assert spark.read.parquet(f"{tmp_path}/merged").count() == 2

    matched_df = table.read(
        matching=spark.createDataFrame([("7",), ("8",)], "name string")
    )
    assert [tuple(row) for row in matched_df.collect()] == [("7", 21)]
    assert count_scanned_rows(matched_df) < 100_000


def test_accumulate_is_idempotent_per_commit(spark, tmp_path, totals):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"])
    for commit in (0, 1, 1):
        table.accumulate(totals(a=1, b=commit), {"total": F.sum}, commit)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1)]


def test_materialize_writes_to_configured_shared_directory(spark):
    shared_dir = workspace.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )
    with workspace.scratch_folder(spark, "test") as scratch_dir:
        workspace.materialize(spark.range(3), scratch_dir)
    assert not Path(scratch_dir.removeprefix("file:")).exists()


def test_working_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.working_scope(spark):
        scoped_df = workspace.materialize(spark.range(3))
        assert scoped_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_df.inputFiles()
    )
    assert unscoped_df.count() == workspace.materialize(spark.range(3)).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert workspace.shared_folder(configured_session) == "hdfs:///work"
