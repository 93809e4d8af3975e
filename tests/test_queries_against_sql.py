"""Test that each query with reference SQL matches the result of running that SQL in DuckDB."""

from __future__ import annotations

from itertools import product

import pyarrow as pa
import pytest

from streamtally.plans.catalog import all_queries
from streamtally.plans.sql import equivalent_sql
from tests.ahead import run_ahead
from tests.compare import assert_same_table, connect

QUERIES = all_queries()
SQL_STATEMENTS = equivalent_sql()
# Queries that return rows, compute counts or iterate even on empty input.
EMPTY_INPUT_SENSITIVE_QUERIES = [
    "clean_team_scores",
    "hourly_team_scores",
    "iterated_outliers",
    "lateness_tradeoff",
    "leaderboard_job",
    "line_profile",
    "merge_user_sessions",
    "outlier_users_overall",
    "outlier_weight_sweep",
    "score_rollup",
    "session_gap_sweep",
    "streaming_word_count",
    "team_networks",
    "user_standings",
    "word_count",
]


@pytest.fixture(scope="module")
def folders(small_tables, odd_tables, empty_tables) -> dict[str, str]:
    return {"standard": small_tables, "odd": odd_tables, "empty": empty_tables}


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    return connect(data_dir).sql(SQL_STATEMENTS[name]).to_arrow_table()


@pytest.fixture(scope="module")
def query_results(request, spark, folders):
    def run_query(name: str, tables: str) -> pa.Table:
        return QUERIES[name](spark, folders[tables]).toArrow()

    with run_ahead(request, run_query) as futures:
        yield futures


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *product(SQL_STATEMENTS, ["standard", "odd"]),
        *product(EMPTY_INPUT_SENSITIVE_QUERIES, ["empty"]),
    ],
)
def test_query_matches_reference_sql(request, query_results, folders, name, tables):
    expected = run_reference_sql(name, folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_same_table(query_results[request.node.nodeid].result(), expected)


@pytest.mark.parametrize(
    "name", ["ingest_events", "kafka_json_to_table", "team_top_scorers"]
)
def test_query_matches_reference_sql_with_ansi_mode_disabled(spark, odd_tables, name):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", False)
    assert_same_table(
        QUERIES[name](non_ansi_session, odd_tables), run_reference_sql(name, odd_tables)
    )
