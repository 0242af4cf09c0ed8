"""Audit history of profiling runs and their stored metrics.

Metrics are Parquet tables partitioned by run. Each status change adds one small file to the run
log, and readers only see metrics from runs whose latest status is `completed`. Failed or
interrupted runs therefore expose no partial results and need no cleanup.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.frames import union_all
from tallyhouse.functions.text import literal
from tallyhouse.operators.checks import RESULT_SCHEMA
from tallyhouse.operators.groups import add_row_numbers
from tallyhouse.operators.profiling import TYPE_PROFILE_SCHEMA, VALUE_PROFILE_SCHEMA
from tallyhouse.session import summarize_error
from tallyhouse.sources import filesystem
from tallyhouse.sources.warehouse import Warehouse

RUN_LOG = "profile_runs"
RUN_LOG_SCHEMA = (
    "run_id STRING, run_number INT, started_at TIMESTAMP_LTZ, completed_at TIMESTAMP_LTZ, "
    "status STRING, source_schema STRING, load_id STRING, error_message STRING, "
    "metrics ARRAY<STRING>"
)
# Each table also has the partition columns `run_id` and `run_number`.
METRIC_SCHEMAS = {
    "table_profiles": "table_name STRING, row_count BIGINT, column_count INT",
    "column_profiles": (
        "table_name STRING, column_name STRING, data_type STRING, row_count BIGINT, "
        "null_count BIGINT, empty_count BIGINT, approximate_distinct_count BIGINT, "
        "minimum_value STRING, maximum_value STRING, minimum_length BIGINT, maximum_length BIGINT"
    ),
    "value_profiles": VALUE_PROFILE_SCHEMA,
    "type_profiles": TYPE_PROFILE_SCHEMA,
    "check_results": RESULT_SCHEMA,
}

# Later statuses take precedence: a completed run is still marked failed if its report fails.
_STATUSES = ("running", "completed", "failed")


class UnknownRunError(LookupError):
    """Raised when a run ID is not found in the history."""


@dataclass
class Run:
    """A profiling run that records its metrics and status in the history."""

    history: "History"
    run_id: str
    run_number: int
    started_at: datetime
    load_id: str | None
    status: str | None = None
    metrics: list[str] = field(default_factory=list)

    def store(self, table_name: str, metrics_df: DataFrame) -> None:
        """Write this run's partition of a metrics table. Can only be called once per table."""
        conformed_df = metrics_df.to(StructType.fromDDL(METRIC_SCHEMAS[table_name]))
        conformed_df.coalesce(1).write.parquet(
            self.history.folder(table_name, self.run_number, self.run_id)
        )
        self.metrics.append(table_name)

    def mark(self, status: str, error_message: str | None = None) -> None:
        """Log a status change. `completed` atomically makes all of the run's metrics visible."""
        if status == self.status:
            return
        ended_at = max(datetime.now(UTC), self.started_at)
        entry = {
            "run_id": self.run_id,
            "run_number": self.run_number,
            "started_at": self.started_at.isoformat(),
            "completed_at": None if status == "running" else ended_at.isoformat(),
            "status": status,
            "source_schema": "raw",
            "load_id": self.load_id,
            "error_message": error_message,
            "metrics": sorted(self.metrics) if status == "completed" else [],
        }
        path = self.history.log_entry(self.run_id, status)
        filesystem.write_text(self.history.spark, path, json.dumps(entry))
        self.status = status


class History:
    """The audit history of a warehouse."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.root = f"{warehouse.root}/audit"

    @contextmanager
    def recording(self, load_id: str | None = None) -> Iterator[Run]:
        """Yield a new run, marking it completed on exit or failed if the block raises."""
        existing_tables = filesystem.list_names(self.spark, self.root)
        for table_name in {RUN_LOG, *METRIC_SCHEMAS}.difference(existing_tables):
            filesystem.ensure_folder(self.spark, f"{self.root}/{table_name}")
        run = Run(
            self, str(uuid4()), len(self.statuses()) + 1, datetime.now(UTC), load_id
        )
        run.mark("running")
        try:
            yield run
        except Exception as error:
            run.mark("failed", summarize_error(error))
            raise
        run.mark("completed")

    def log_entry(self, run_id: str, status: str) -> str:
        """Return the log file path for the given run and status."""
        return f"{self.root}/{RUN_LOG}/{run_id}.{status}.json"

    def folder(self, table_name: str, run_number: int, run_id: str) -> str:
        """Return the path of a run's partition in a metrics table."""
        return f"{self.root}/{table_name}/run_number={run_number}/run_id={run_id}"

    def entry(self, run_id: str) -> dict[str, Any]:
        """Return a run's latest log entry, or raise `UnknownRunError` if it has none."""
        for status in reversed(_STATUSES):
            if filesystem.exists(self.spark, path := self.log_entry(run_id, status)):
                return json.loads(filesystem.read_text(self.spark, path))
        raise UnknownRunError(f"The history has no run {run_id}")

    def statuses(self) -> dict[str, str]:
        """Return the current status of every run, keyed by run ID."""
        file_names = filesystem.list_names(self.spark, f"{self.root}/{RUN_LOG}")
        entries = [name.removesuffix(".json").split(".") for name in file_names]
        return dict(sorted(entries, key=lambda entry: _STATUSES.index(entry[1])))

    def runs(self) -> DataFrame:
        """Return one row per run, regardless of status, with schema `RUN_LOG_SCHEMA`."""
        log_paths = [self.log_entry(*entry) for entry in self.statuses().items()]
        return self.spark.read.json(
            list(map(filesystem.escape_glob, log_paths)), RUN_LOG_SCHEMA
        )

    def run_summary(self, run_id: str) -> DataFrame:
        """Return a run's log row, including its start time, end time and current status."""
        path = self.log_entry(run_id, self.entry(run_id)["status"])
        return self.spark.read.json(filesystem.escape_glob(path), RUN_LOG_SCHEMA)

    def read(self, table_name: str, *run_ids: str) -> DataFrame:
        """Read the metrics of completed runs. With `run_ids`, scan only those runs' partitions."""
        table_path = f"{self.root}/{table_name}"
        reader = self.spark.read.schema(
            f"{METRIC_SCHEMAS[table_name]}, run_number INT, run_id STRING"
        )
        if not run_ids:
            completed_ids = [
                run_id
                for run_id, status in self.statuses().items()
                if status == "completed"
            ]
            paths = [filesystem.escape_glob(table_path)] if completed_ids else []
            return reader.parquet(*paths).filter(F.col("run_id").isin(completed_ids))
        partition_paths = [
            self.folder(table_name, entry["run_number"], entry["run_id"])
            for entry in map(self.entry, set(run_ids))
            if entry["status"] == "completed"
        ]
        existing_paths = [
            path for path in partition_paths if filesystem.exists(self.spark, path)
        ]
        return reader.option("basePath", table_path).parquet(
            *map(filesystem.escape_glob, existing_paths)
        )

    def overview(self) -> DataFrame:
        """Return every run with its row, column and check counts, all zero unless it completed."""
        row_counts_df = self.read("table_profiles").selectExpr("run_id", "row_count")
        columns_df = self.read("column_profiles").selectExpr("run_id", "column_name")
        checks_df = self.read("check_results").selectExpr("run_id", "status")
        totals_df = (
            union_all([row_counts_df, columns_df, checks_df], allow_missing=True)
            .groupBy("run_id")
            .agg(
                F.sum("row_count").alias("profiled_rows"),
                F.count("column_name").alias("profiled_columns"),
                F.count("status").alias("stored_checks"),
                F.expr("count_if(status = 'failed') AS failed_checks"),
            )
        )
        log_columns = [
            "run_number",
            "run_id",
            "started_at",
            "completed_at",
            "status",
            "error_message",
        ]
        runs_df = self.runs().join(totals_df, "run_id", "left")
        return runs_df.select(*log_columns, *totals_df.columns[1:]).fillna(0)

    def latest_completed(self, condition: str = "true") -> str | None:
        """Return the ID of the most recently completed run matching a SQL condition, if any."""
        completed_df = self.runs().filter(f"status = 'completed' AND ({condition})")
        latest_run = completed_df.orderBy(
            F.desc("completed_at"), F.desc("run_number")
        ).first()
        return latest_run.run_id if latest_run else None

    def row_count_drift(self, run_id: str) -> DataFrame:
        """Return a run's table sizes with `previous_row_count` and `row_change`.

        The baseline is the most recently completed other run that stored table profiles. Both
        columns are null for tables missing from the baseline.
        """
        has_table_profiles = "array_contains(metrics, 'table_profiles') IS NOT FALSE"
        previous_run_id = self.latest_completed(
            f"run_id <> {literal(run_id)} AND {has_table_profiles}"
        )
        is_current = f"run_id = {literal(run_id)}"
        return (
            self.read("table_profiles", run_id, previous_run_id or run_id)
            .groupBy("table_name")
            .agg(
                F.expr(f"max(row_count) FILTER (WHERE {is_current}) AS row_count"),
                F.expr(
                    f"max(column_count) FILTER (WHERE {is_current}) AS column_count"
                ),
                F.expr(
                    f"max(row_count) FILTER (WHERE NOT {is_current}) AS previous_row_count"
                ),
            )
            .filter("row_count IS NOT NULL")
            .selectExpr("*", "row_count - previous_row_count AS row_change")
        )

    def cell_counts(self, run_id: str) -> DataFrame:
        """Return each table's size, `null_cells`, `blank_cells` and `invalid_cells` for a run."""
        profile_dfs = [
            self.read(name, run_id) for name in ("column_profiles", "type_profiles")
        ]
        return (
            union_all(profile_dfs, allow_missing=True)
            .groupBy("table_name")
            .agg(
                F.max("row_count").alias("row_count"),
                F.expr("INT(count(row_count)) AS column_count"),
                F.sum("null_count").alias("null_cells"),
                F.sum("empty_count").alias("blank_cells"),
                F.expr("coalesce(sum(invalid_count), 0) AS invalid_cells"),
            )
        )

    def run_figures(self, run_id: str) -> DataFrame:
        """Return a run's status and check counts with per-table size, quality and drift metrics.

        A run with no visible tables, such as a failed run, returns one row with null table metrics.
        """
        check_counts = dict(
            self.status_counts(run_id).select("status", "check_count").collect()
        )
        drift_df = (
            self.row_count_drift(run_id)
            .drop("row_count")
            .withColumn("run_id", F.lit(run_id))
        )
        table_metrics_df = self.cell_counts(run_id).join(drift_df, "table_name")
        run_df = self.run_summary(run_id).select("run_number", "run_id", "status")
        return run_df.join(table_metrics_df, "run_id", "left").selectExpr(
            *run_df.columns,
            f"{check_counts.get('failed', 0)}L AS failed_checks",
            f"{check_counts.get('observed', 0)}L AS observed_checks",
            "table_name",
            "row_count",
            "null_cells + blank_cells AS missing_cells",
            "invalid_cells",
            "previous_row_count",
            "row_change",
        )

    def findings(self, run_id: str) -> DataFrame:
        """Return a run's failed and observed checks, numbered in category and name order."""
        results_df = self.read("check_results", run_id).filter(
            "status IN ('failed', 'observed')"
        )
        return add_row_numbers(results_df, "category", "check_name")

    def status_counts(self, *run_ids: str) -> DataFrame:
        """Return the `check_count` for each status that occurs in each completed run."""
        results_df = self.read("check_results", *run_ids)
        return results_df.groupBy("run_number", "status").agg(
            F.count("*").alias("check_count")
        )

    def check_trends(self, previous_run_id: str, run_id: str) -> DataFrame:
        """Compare a run's check results with a previous run's and add a `trend` column.

        The trend is `worse`, `better` or `same`, or null if the check did not run both times.
        Affected rates are compared by cross-multiplying, so rounding cannot hide a change.
        """
        result_columns = ["status", "affected_rows", "total_rows"]
        previous_df = self.read("check_results", previous_run_id).selectExpr(
            "check_name", *(f"{name} AS previous_{name}" for name in result_columns)
        )
        current_df = self.read("check_results", run_id).select(
            "check_name", *result_columns
        )
        trend_sql = """CASE sign(CAST(affected_rows AS DECIMAL(19)) * greatest(previous_total_rows, 1)
                - CAST(previous_affected_rows AS DECIMAL(19)) * greatest(total_rows, 1))
            WHEN 1 THEN 'worse' WHEN -1 THEN 'better' WHEN 0 THEN 'same' END"""
        return previous_df.join(current_df, "check_name", "right").selectExpr(
            "*", f"{trend_sql} AS trend"
        )
