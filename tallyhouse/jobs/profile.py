"""Profile all raw tables, run data quality checks and write a report in one audited run."""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from tallyhouse.frames import Tables, computed
from tallyhouse.jobs.history import History, Run
from tallyhouse.jobs.report import write_report
from tallyhouse.marketplace.checks import RAW_CHECKS
from tallyhouse.marketplace.schema import TYPED_COLUMNS
from tallyhouse.operators import profiling
from tallyhouse.operators.checks import Check, run_checks
from tallyhouse.session import run_concurrently, default_setting
from tallyhouse.sources.warehouse import Warehouse

# The JVM does not JIT-compile methods over 8000 bytes. Setting this limit makes Spark split the
# generated code for wide tables.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit", "8000"


class NoRawTablesError(LookupError):
    """Raised when there are no raw tables to profile."""


@dataclass(frozen=True)
class ProfileResult:
    """The result of a completed profiling run."""

    run_id: str
    report_path: str
    table_count: int
    failed_check_count: int


def default_report_path(warehouse: Warehouse) -> str:
    """Return the default output path for the profile report."""
    return f"{warehouse.root}/reports/raw_profile.md"


def profile_warehouse(
    warehouse: Warehouse,
    report_path: str | None = None,
    *,
    tables: Tables | None = None,
    load_id: str | None = None,
    candidates: profiling.Candidates = TYPED_COLUMNS,
    checks: Sequence[Check] = RAW_CHECKS,
) -> ProfileResult:
    """Store table, column, value, type and check results under a new run ID, and write the report.

    `tables` defaults to the warehouse's current load. Failed checks do not fail the run. Any
    exception marks the run as failed and is re-raised. If there are no tables, no run is logged.
    """
    if tables is None and (snapshot := warehouse.raw.latest()):
        tables, load_id = snapshot.read_all(), snapshot.properties.get("load_id")
    if not tables:
        raise NoRawTablesError(
            f"{warehouse.root} has no raw tables; load the sources first"
        )
    report_path = str(report_path or default_report_path(warehouse))
    history = History(warehouse)
    with history.recording(load_id) as run:
        profiling.require_string_columns(tables)
        steps = [
            lambda: _store_profiles(run, tables, candidates),
            lambda: run.store("check_results", run_checks(tables, checks)),
        ]
        run_concurrently(warehouse.spark, call, steps)
        run.mark("completed")
        summary = write_report(history, run.run_id, report_path)
    return ProfileResult(
        run.run_id, report_path, summary.table_count, summary.failed_check_count
    )


def _store_profiles(run: Run, tables: Tables, candidates: profiling.Candidates) -> None:
    with default_setting(run.history.spark, *_HUGE_METHOD_LIMIT_CONF):
        profile_df = computed(profiling.build_full_profile(tables, candidates))
    metric_dfs = {
        "table_profiles": profiling.extract_table_profile(profile_df),
        "column_profiles": profile_df,
        "type_profiles": profiling.extract_type_profile(profile_df),
        "value_profiles": profiling.profile_values(tables, profile_df),
    }
    run_concurrently(
        run.history.spark, lambda name: run.store(name, metric_dfs[name]), metric_dfs
    )
