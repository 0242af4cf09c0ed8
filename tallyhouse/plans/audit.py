"""Record and query runs in the audit history.

Queries that compare two runs first backfill a baseline run from the tables as of `baseline_end`.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, computed
from tallyhouse.jobs.history import History
from tallyhouse.jobs.profile import default_report_path, profile_warehouse
from tallyhouse.jobs.report import report_lines, write_report
from tallyhouse.marketplace.checks import RAW_CHECKS
from tallyhouse.marketplace.schema import BASELINE_END, KEYS
from tallyhouse.operators import profiling
from tallyhouse.operators.checks import run_checks
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse, as_of, read_raw


def profile_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Run the full profiling job and return a per-table summary of the stored results."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    result = profile_warehouse(warehouse, report_path, tables=read_raw(spark, data_dir))
    history = History(warehouse)
    return history.cell_counts(result.run_id).select(
        F.lit(result.run_id).alias("run_id"),
        F.lit(history.statuses()[result.run_id]).alias("status"),
        F.lit(result.table_count).alias("table_count"),
        F.lit(result.failed_check_count).alias("failed_check_count"),
        "*",
    )


def profile_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    report_path: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the Markdown report for `run_id` (a new run by default) and return its data lines."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    if run_id:
        write_report(
            History(warehouse), run_id, report_path or default_report_path(warehouse)
        )
    else:
        run_id = profile_warehouse(
            warehouse, report_path, tables=read_raw(spark, data_dir)
        ).run_id
    return report_lines(History(warehouse), run_id)


def run_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the start time, end time and status of a profiling run (a new run by default)."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    run_id = (
        run_id or profile_warehouse(warehouse, tables=read_raw(spark, data_dir)).run_id
    )
    return History(warehouse).run_summary(run_id).drop("metrics")


def check_findings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Return the failed and observed checks of a stored run, in report order.

    Without `run_id`, the standard checks are run and stored first.
    """
    history = History(Warehouse.at(spark, warehouse_dir))
    if not run_id:
        with history.recording() as run:
            run.store(
                "check_results", _run_raw_checks(read_raw(spark, data_dir, *KEYS))
            )
        run_id = run.run_id
    return history.findings(run_id).drop("total_rows", "run_number", "run_id")


def check_status_counts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_end: datetime = BASELINE_END,
) -> DataFrame:
    """Count checks by status for the baseline and current runs."""
    history = History(Warehouse.at(spark, warehouse_dir))
    tables = read_raw(spark, data_dir, *KEYS)
    run_ids = _record_baseline_and_current(
        history, "check_results", _run_raw_checks, tables, baseline_end
    )
    return history.status_counts(*run_ids)


def check_regressions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_end: datetime = BASELINE_END,
) -> DataFrame:
    """Report which checks have regressed or improved since the baseline."""
    history = History(Warehouse.at(spark, warehouse_dir))
    tables = read_raw(spark, data_dir, *KEYS)
    run_ids = _record_baseline_and_current(
        history, "check_results", _run_raw_checks, tables, baseline_end
    )
    return history.check_trends(*run_ids)


def audit_append(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_end: datetime = BASELINE_END,
) -> DataFrame:
    """Append baseline and current profiles, and return each column's missing rate across runs."""
    history = History(Warehouse.at(spark, warehouse_dir))
    tables = read_raw(spark, data_dir)
    _record_baseline_and_current(
        history, "column_profiles", _build_audit_profile, tables, baseline_end
    )
    return profiling.with_missing_rate(history.read("column_profiles")).selectExpr(
        "run_number",
        "table_name",
        "column_name",
        *profiling.MISSING_METRICS,
        "missing_rate",
        "lag(missing_rate) OVER (PARTITION BY table_name, column_name ORDER BY run_number) "
        "AS previous_missing_rate",
    )


def _run_raw_checks(tables: Tables) -> DataFrame:
    return run_checks(tables, RAW_CHECKS)


def _build_audit_profile(tables: Tables) -> DataFrame:
    return profiling.profile_columns(tables, profiling.AUDIT_METRICS)


def _record_baseline_and_current(
    history: History,
    history_table: str,
    compute_metrics: Callable[[Tables], DataFrame],
    tables: Tables,
    baseline_end: datetime,
) -> tuple[str, str]:
    """Store metrics for the baseline and current snapshots, and return both run IDs."""
    baseline_df, current_df = run_concurrently(
        history.spark,
        lambda snapshot: computed(compute_metrics(snapshot)),
        [as_of(tables, baseline_end), tables],
    )
    with history.recording() as baseline_run:
        baseline_run.store(history_table, baseline_df)
    with history.recording() as current_run:
        current_run.store(history_table, current_df)
    return baseline_run.run_id, current_run.run_id
