"""Test that each query matches its SQL definition on realistic, dirty and empty tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tallyhouse.cli import get_named_queries
from tallyhouse.plans import sql
from tallyhouse.plans.checks import check_typed_tables
from tests.support import assert_same_rows, create_duckdb_connection

# Queries with columns that SQL cannot express, mapped to (SQL definition, excluded columns).
PARTLY_DEFINED = {
    "check_suite": ("check_results", ["description"]),
    "check_findings": ("findings", ["description"]),
    "csv_file_validation": ("file_verdicts", ["reason"]),
    "csv_text_scan": ("delivered_reviews", ["_loaded_at"]),
    "profile_report": ("report_figures", ["line"]),
    "profile_run": (
        "cell_counts",
        ["run_id", "status", "table_count", "failed_check_count"],
    ),
}
QUERIES = sorted(
    {path.stem for path in sql.SQL_DIR.glob("*.sql")} - {"check_typed_tables"}
    | set(PARTLY_DEFINED)
)


@pytest.fixture(
    scope="module",
    params=[
        ("spark", "data_dir"),
        ("unusual_spark", "dirty_dir"),
        ("spark", "empty_dir"),
    ],
    ids=["realistic", "dirty", "empty"],
)
def both_results(request) -> Iterator[Callable[[str], tuple[pa.Table, pa.Table]]]:
    """Yield a function that returns the actual and expected results for a query.

    The queries are small, so the selected ones run concurrently and are awaited individually.
    """
    spark, input_dir = map(request.getfixturevalue, request.param)
    connection = create_duckdb_connection(input_dir)
    queries = get_named_queries()
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def run_query(name: str) -> pa.Table:
        return queries[name](spark, input_dir).toArrow()

    def get_results(name: str) -> tuple[pa.Table, pa.Table]:
        definition_name, excluded_columns = PARTLY_DEFINED.get(name, (name, []))
        expected = connection.sql(sql.render_sql(definition_name)).to_arrow_table()
        return futures[name].result().drop_columns(excluded_columns), expected

    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_query, name) for name in sorted(selected_names)}
    yield get_results
    pool.shutdown(cancel_futures=True)


def test_check_typed_tables_matches_sql_definition(spark, data_dir):
    expected = (
        create_duckdb_connection(data_dir)
        .sql(sql.render_sql("check_typed_tables"))
        .to_arrow_table()
    )
    assert_same_rows(check_typed_tables(spark, data_dir), expected)
