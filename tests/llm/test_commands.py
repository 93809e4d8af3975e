"""Tests for the operator CLI, run in the shared test Spark session."""

from __future__ import annotations

import pytest

from streamtally.llm.__main__ import main
from tests.llm.corpora import documents, get_token_ids
from tests.rows import collect_sorted_rows


def test_commands_can_be_chained(spark, tmp_path):
    def run_command(command: str, source: str, options: str = ""):
        output_path = f"{tmp_path}/{command}"
        main(
            f"{command} --input {tmp_path}/{source} --output {output_path} {options}".split()
        )
        return spark.read.parquet(output_path)

    documents(spark, [(1, "one two")]).write.parquet(f"{tmp_path}/docs")
    edit_exprs = (
        "1 AS doc_id",
        "1 AS edit_no",
        "0 AS position",
        "3 AS deleted",
        "'a b' AS inserted",
    )
    spark.range(1).selectExpr(*edit_exprs).write.parquet(f"{tmp_path}/edits")
    run_command("count", "docs")
    edited_df = run_command("edit", "count", f"--edits {tmp_path}/edits")
    assert collect_sorted_rows(edited_df, "text", "n_tokens") == [
        ("a b two", len(get_token_ids("a b two")))
    ]
    assert collect_sorted_rows(
        run_command("pack", "edit", "--length 3"), "n_tokens"
    ) == [(1,), (3,)]
    with pytest.raises(SystemExit):
        run_command("toxicity", "docs")
