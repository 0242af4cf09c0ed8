"""Tests for profiling runs, run history and reports, using synthetic dirty data."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.cli import main
from tallyhouse.functions.markdown import change_sql, percent_sql, table_row_sql
from tallyhouse.jobs.history import METRIC_SCHEMAS, History, UnknownRunError
from tallyhouse.jobs.profile import NoRawTablesError, profile_warehouse
from tallyhouse.operators.profiling import NotTextError, profile_tables
from tallyhouse.plans import audit
from tallyhouse.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows, create_string_df


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    warehouse = Warehouse.at(spark, tmp_path_factory.mktemp("warehouse"))
    with warehouse.raw.publishing() as draft:
        draft.write(
            "customers",
            create_string_df(
                spark,
                customer_id=["c1", "c1", ""],
                customer_unique_id=["p1", "p1", "p2"],
            ),
        )
        draft.write(
            "orders",
            create_string_df(
                spark,
                order_id=["o1", "o2"],
                customer_id=["c1", "nobody"],
                order_purchase_timestamp=["2024-05-06 08:00:00", "2024-05-07 08:00:00"],
                order_approved_at=["2024-05-06 09:30:00", "tomorrow"],
            ),
        )
    return History(warehouse), profile_warehouse(warehouse)


def test_failed_checks_do_not_fail_the_run(first_run):
    history, result = first_run
    assert (result.table_count, result.failed_check_count) == (2, 3)
    run = history.run_summary(result.run_id).first()
    assert (run.status, run.error_message) == ("completed", None)
    assert run.started_at < run.completed_at


def test_run_stores_all_profile_types(first_run):
    history, _ = first_run

    def read_column_metrics(table: str, *columns: str):
        return collect_sorted_rows(
            history.read(table).filter("column_name = 'order_approved_at'"), *columns
        )

    table_sizes = collect_sorted_rows(
        history.read("table_profiles"), "table_name", "row_count", "column_count"
    )
    assert table_sizes == [("customers", 3, 2), ("orders", 2, 4)]
    assert read_column_metrics(
        "column_profiles", "row_count", "null_count", "empty_count"
    ) == [(2, 0, 0)]
    assert read_column_metrics(
        "column_profiles", "data_type", "approximate_distinct_count"
    ) == [("VARCHAR", 2)]
    assert read_column_metrics("value_profiles", "value_count", "value_rate") == [
        (1, 0.5),
        (1, 0.5),
    ]
    assert read_column_metrics(
        "type_profiles", "populated_count", "valid_count", "invalid_count"
    ) == [(2, 1, 1)]


def test_checks_are_classified_by_status(first_run):
    history, result = first_run
    counts = dict(collect_sorted_rows(history.status_counts(), "status", "check_count"))
    assert counts == {"failed": 3, "observed": 1, "passed": 3, "skipped": 29}
    findings_df = history.findings(result.run_id)
    assert collect_sorted_rows(
        findings_df, "position", "check_name", "status", "affected_rows", "total_rows"
    ) == [
        (1, "customers_with_repeated_unique_ids", "observed", 1, 3),
        (2, "customers_customer_id_not_null", "failed", 1, 3),
        (3, "orders_customer_id_references_customers", "failed", 1, 2),
        (4, "customers_customer_id_unique", "failed", 1, 3),
    ]


def test_report_contains_all_sections_in_order(first_run):
    _, result = first_run
    report = Path(result.report_path).read_text(encoding="utf-8")
    expected_fragments = [
        f"Run `{result.run_id}` has status **completed**",
        "Tables: 2. Checks: 3 failed, 1 observed, 29 skipped.",
        "| `orders` | 2 | 4 | — | — |",
        "| `orders_customer_id_references_customers` | integrity | 1 | 50.00% |",
        "| `customers_with_repeated_unique_ids` | cardinality | 1 | 33.33% |",
        "| 2 | 1 | 50.00% | 2024-05-06 09:30:00 to 2024-05-06 09:30:00 |",
        "| `customers.customer_id` | 0 | 1 | 33.33% |",
        "Observations are not failures.",
    ]
    assert sorted(expected_fragments, key=report.index) == expected_fragments


def test_no_run_is_logged_without_raw_tables(warehouse):
    with pytest.raises(NoRawTablesError):
        profile_warehouse(warehouse)
    assert History(warehouse).runs().isEmpty()


def test_failed_run_is_logged_without_metrics_or_report(spark, warehouse, tmp_path):
    with pytest.raises(NotTextError):
        profile_warehouse(
            warehouse, tmp_path / "report.md", tables={"numbers": spark.range(1)}
        )
    history = History(warehouse)
    run = history.runs().first()
    assert (
        run.status == "failed"
        and "numbers.id" in run.error_message
        and run.completed_at
    )
    assert all(history.read(table).isEmpty() for table in METRIC_SCHEMAS)
    assert not (tmp_path / "report.md").exists()


def test_run_fails_if_report_cannot_be_written(spark, warehouse, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="file"):
        tables = {"t": create_string_df(spark, a=["x"])}
        profile_warehouse(warehouse, tmp_path / "file" / "report.md", tables=tables)
    assert collect_sorted_rows(
        History(warehouse).overview(), "status", "profiled_rows"
    ) == [("failed", 0)]


def test_drift_skips_failed_and_interrupted_runs(spark, warehouse, tmp_path):
    history = History(warehouse)
    report_path = tmp_path / "report.md"

    def create_tables(**row_counts: int):
        return {
            name: create_string_df(spark, id=["x"] * count)
            for name, count in row_counts.items()
        }

    profile_warehouse(
        warehouse, report_path, tables=create_tables(kept=1, dropped=1, filled=0)
    )
    for exception_type in (RuntimeError, KeyboardInterrupt):
        with pytest.raises(exception_type), history.recording() as run:
            run.store("table_profiles", profile_tables(create_tables(kept=50)))
            raise exception_type
    result = profile_warehouse(
        warehouse, report_path, tables=create_tables(kept=1235, new=1, filled=2)
    )

    runs_df = history.overview()
    assert collect_sorted_rows(
        runs_df, "run_number", "status", "profiled_rows", "stored_checks"
    ) == [
        (1, "completed", 2, 36),
        (2, "failed", 0, 0),
        (3, "running", 0, 0),
        (4, "completed", 1238, 36),
    ]
    assert collect_sorted_rows(history.row_count_drift(result.run_id)) == [
        ("filled", 2, 1, 0, 2),
        ("kept", 1235, 1, 1, 1234),
        ("new", 1, 1, None, None),
    ]
    report = report_path.read_text(encoding="utf-8")
    assert "| `kept` | 1,235 | 1 | 1 | +1,234 |" in report and "dropped" not in report
    assert "| No check failed |" in report and "| Nothing is missing |" in report


def test_run_rejects_storing_same_table_twice(spark, warehouse):
    with pytest.raises(AnalysisException), History(warehouse).recording() as run:
        for _ in range(2):
            run.store("table_profiles", profile_tables({"t": spark.range(1)}))


def test_markdown_cells_are_formatted_and_escaped(spark):
    cells = [
        change_sql("-1200"),
        change_sql("0"),
        percent_sql("1D / 800"),
        r"'a|b\r\nc'",
        "NULL",
    ]
    line = spark.range(1).selectExpr(table_row_sql(*cells)).first()[0]
    assert line == r"| -1,200 | +0 | 0.12% | a\|b c | — |"


def test_drift_skips_runs_without_table_profiles(spark, warehouse, empty_dir):
    history = History(warehouse)

    def record_table_profile(*values: str) -> str:
        with history.recording() as run:
            run.store(
                "table_profiles",
                profile_tables({"t": create_string_df(spark, a=values)}),
            )
        return run.run_id

    record_table_profile("1")
    audit.check_findings(spark, empty_dir, warehouse.root)
    latest_run_id = record_table_profile("1", "2", "3")
    assert collect_sorted_rows(
        history.row_count_drift(latest_run_id), "previous_row_count", "row_change"
    ) == [(1, 2)]
    (input_file,) = history.read("table_profiles", latest_run_id).inputFiles()
    assert latest_run_id in input_file


def test_reads_stored_run_without_raw_tables_or_new_run(
    spark, first_run, tmp_path, capsys
):
    history, result = first_run
    root = str(Path(history.root).parent)
    report_path = tmp_path / "again.md"
    run_kwargs = {
        "data_dir": str(tmp_path / "gone"),
        "warehouse_dir": root,
        "run_id": result.run_id,
    }

    assert collect_sorted_rows(audit.run_summary(spark, **run_kwargs), "status") == [
        ("completed",)
    ]
    assert (
        audit.check_findings(spark, **run_kwargs).filter("status = 'failed'").count()
        == 3
    )
    report_df = audit.profile_report(spark, report_path=str(report_path), **run_kwargs)
    assert report_df.filter("section = 'inventory'").count() == 2
    assert report_path.read_text() == Path(result.report_path).read_text()
    assert main(["report", root, result.run_id, str(report_path)], spark) == 0
    assert "failed customers_customer_id_unique: 1" in capsys.readouterr().out
    assert list(history.statuses()) == [result.run_id]

    with pytest.raises(UnknownRunError):
        audit.profile_report(spark, "", root, str(tmp_path / "none.md"), "unknown")
    assert not (tmp_path / "none.md").exists()
