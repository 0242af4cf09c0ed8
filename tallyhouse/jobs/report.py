"""Render a stored profiling run as a Markdown report.

The report has one line per table, check and candidate type, so it does not grow with data volume.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.frames import union_all
from tallyhouse.functions.markdown import (
    NO_VALUE,
    change_sql,
    code_sql,
    count_sql,
    percent_sql,
    table_row_sql,
)
from tallyhouse.jobs.history import History
from tallyhouse.operators.groups import add_row_numbers
from tallyhouse.operators.profiling import rank_missingness, rank_type_risks
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import write_text


@dataclass(frozen=True)
class _Section:
    title: str
    headings: tuple[str, ...]
    when_empty: str | None = None


_CHECK_HEADINGS = ("Check", "Category", "Affected rows", "Share", "Rule")
_SECTIONS = {
    "inventory": _Section(
        "Table inventory", ("Table", "Rows", "Columns", "Previous rows", "Change")
    ),
    "failed": _Section("Failed checks", _CHECK_HEADINGS, "No check failed"),
    "observed": _Section("Observations", _CHECK_HEADINGS, "Nothing was observed"),
    "types": _Section(
        "Fit to proposed types",
        ("Column", "Type", "Populated", "Invalid", "Valid share", "Range"),
    ),
    "missingness": _Section(
        "Most incomplete columns",
        ("Column", "Nulls", "Blanks", "Share"),
        "Nothing is missing",
    ),
}
_CLOSING_NOTE = (
    "Observations are not failures. They describe how the sources behave, so that whoever joins "
    "or aggregates these tables can decide how to treat them."
)
_QUALIFIED_COLUMN_SQL = "table_name || '.' || column_name"


@dataclass(frozen=True)
class ReportSummary:
    """The table and check counts shown in the report header."""

    table_count: int
    failed_check_count: int
    observed_check_count: int
    skipped_check_count: int


def report_lines(history: History, run_id: str) -> DataFrame:
    """Build the data rows of the report's tables.

    The columns are `section`, `position`, the Markdown `line`, and that line's `subject`,
    `count_text` and `rate_text`.
    """
    section_builders = [
        _build_inventory_lines,
        _build_check_lines,
        _build_type_lines,
        _build_missingness_lines,
    ]
    return union_all(
        run_concurrently(
            history.spark, lambda builder: builder(history, run_id), section_builders
        )
    )


def write_report(history: History, run_id: str, path: str) -> ReportSummary:
    """Write the report for a stored run as a single UTF-8 file, overwriting any existing file.

    Reads only the audit history. An unknown run raises `UnknownRunError`, and nothing is written.
    """
    run_rows, count_rows, line_rows = run_concurrently(
        history.spark,
        lambda query: query(history, run_id).collect(),
        [_get_run_times, History.status_counts, report_lines],
    )
    lines_by_section = defaultdict(list)
    for row in sorted(line_rows, key=lambda row: row.position):
        lines_by_section[row.section].append(row.line)
    check_counts = defaultdict(int, {row.status: row.check_count for row in count_rows})
    summary = ReportSummary(
        len(lines_by_section["inventory"]),
        check_counts["failed"],
        check_counts["observed"],
        check_counts["skipped"],
    )
    blocks = [
        _format_header(run_rows[0], summary),
        *(
            _table(section, lines_by_section[name])
            for name, section in _SECTIONS.items()
        ),
        _CLOSING_NOTE,
    ]
    write_text(history.spark, path, "\n\n".join(blocks) + "\n", replace=True)
    return summary


def _get_run_times(history: History, run_id: str) -> DataFrame:
    utc_exprs = [
        f"STRING(convert_timezone('UTC', {name})) || ' UTC' AS {name}"
        for name in ("started_at", "completed_at")
    ]
    return history.run_summary(run_id).selectExpr("run_id", "status", *utc_exprs)


def _format_header(run: Row, summary: ReportSummary) -> str:
    return (
        "# Raw data profile\n\n"
        f"Run `{run.run_id}` has status **{run.status}**. "
        f"Start: {run.started_at}. End: {run.completed_at or NO_VALUE}.\n\n"
        f"Tables: {summary.table_count}. Checks: {summary.failed_check_count} failed, "
        f"{summary.observed_check_count} observed, {summary.skipped_check_count} skipped."
    )


def _table(section: _Section, lines: list[str]) -> str:
    column_count = len(section.headings)
    static_rows = [section.headings, ["---"] * column_count]
    if not lines and section.when_empty:
        static_rows.append([section.when_empty] + [NO_VALUE] * (column_count - 1))
    static_lines = [f"| {' | '.join(row)} |" for row in static_rows]
    return "\n".join([f"## {section.title}", "", *static_lines, *lines])


def _build_report_lines(
    df: DataFrame,
    section_expr: str,
    subject_expr: str,
    count_expr: str,
    rate_expr: str,
    cell_exprs: list[str],
) -> DataFrame:
    return df.selectExpr(
        f"{section_expr} AS section",
        "position",
        f"{subject_expr} AS subject",
        f"{count_sql(count_expr)} AS count_text",
        f"{percent_sql(rate_expr)} AS rate_text",
        f"{table_row_sql(code_sql(subject_expr), *cell_exprs)} AS line",
    )


def _build_inventory_lines(history: History, run_id: str) -> DataFrame:
    drift_df = add_row_numbers(history.row_count_drift(run_id), "table_name")
    count_exprs = map(count_sql, ["row_count", "column_count", "previous_row_count"])
    cell_exprs = [*count_exprs, change_sql("row_change")]
    return _build_report_lines(
        drift_df, "'inventory'", "table_name", "row_count", "DOUBLE(NULL)", cell_exprs
    )


def _build_check_lines(history: History, run_id: str) -> DataFrame:
    checks_df = history.findings(run_id).withColumn(
        "position", F.expr("row_number() OVER (PARTITION BY status ORDER BY position)")
    )
    cell_exprs = [
        "category",
        count_sql("affected_rows"),
        percent_sql("affected_rate"),
        "description",
    ]
    return _build_report_lines(
        checks_df, "status", "check_name", "affected_rows", "affected_rate", cell_exprs
    )


def _build_type_lines(history: History, run_id: str) -> DataFrame:
    type_risks_df = rank_type_risks(history.read("type_profiles", run_id))
    cell_exprs = [
        code_sql("target_type"),
        count_sql("populated_count"),
        count_sql("invalid_count"),
        percent_sql("valid_rate"),
        "minimum_value || ' to ' || maximum_value",
    ]
    return _build_report_lines(
        type_risks_df,
        "'types'",
        _QUALIFIED_COLUMN_SQL,
        "invalid_count",
        "valid_rate",
        cell_exprs,
    )


def _build_missingness_lines(history: History, run_id: str) -> DataFrame:
    missingness_df = rank_missingness(history.read("column_profiles", run_id))
    cell_exprs = [
        count_sql("null_count"),
        count_sql("empty_count"),
        percent_sql("missing_rate"),
    ]
    return _build_report_lines(
        missingness_df,
        "'missingness'",
        _QUALIFIED_COLUMN_SQL,
        "null_count",
        "missing_rate",
        cell_exprs,
    )
