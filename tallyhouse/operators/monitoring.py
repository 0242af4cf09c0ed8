"""Watch loads over time: their volume, their delay and the drift of their content.

Each operator first reduces the rows to counts per day, month or value. Windows run only over those
counts, whose number depends on the calendar and not on the size of the data.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, literal_rows, session_of, union_all
from tallyhouse.functions.lineage import (
    LOADED_AT,
    SOURCE_FILE,
    load_date,
    load_month,
    loaded_before,
    source_columns,
)
from tallyhouse.functions.parsing import TIMESTAMP
from tallyhouse.functions.text import literal, populated_sql, quoted
from tallyhouse.operators.cells import Cells, ColumnRef
from tallyhouse.operators.groups import least_text_sql
from tallyhouse.operators.measures import scan
from tallyhouse.operators.profiling import COLUMN_FIGURES, Candidates, column_measure

BASELINE_DAYS = 28
ON_TIME_DAYS = 2

# How each figure of a column profile combines across months or batches.
_MERGEABLE_FIGURES = {
    "row_count": "sum",
    "null_count": "sum",
    "empty_count": "sum",
    "minimum_value": "min",
    "maximum_value": "max",
    "maximum_length": "max",
}


def judge_daily_volumes(
    tables: Tables, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Each table's `row_count` on every UTC day from its first load to its last, with a `verdict`.

    The `baseline` is the median of the preceding days. The verdict is `unknown` without a positive
    baseline, else `missing`, `low` (under half), `high` (over double) or `normal`.
    """
    by_day = Window.partitionBy("table_name").orderBy("load_date")
    preceding = by_day.rowsBetween(-baseline_days, -1)
    loads = union_all(
        table.selectExpr(f"{literal(name)} AS table_name", LOADED_AT)
        for name, table in tables.items()
    )
    verdict = """CASE WHEN baseline IS NULL OR baseline = 0 THEN 'unknown'
        WHEN row_count = 0 THEN 'missing'
        WHEN row_count < baseline / 2 THEN 'low'
        WHEN row_count > baseline * 2 THEN 'high'
        ELSE 'normal' END"""
    return (
        loads.groupBy("table_name", load_date().alias("load_date"))
        .count()
        .withColumn("next_load", F.lead("load_date").over(by_day))
        .selectExpr(
            "*", "explode(sequence(load_date, nvl(next_load - 1, load_date))) AS day"
        )
        .selectExpr(
            "table_name",
            "day AS load_date",
            "IF(day = load_date, count, 0) AS row_count",
        )
        .withColumn(
            "baseline",
            F.when(
                F.count("*").over(preceding) == baseline_days,
                F.percentile("row_count", 0.5).over(preceding),
            ),
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )


def measure_lateness(
    tables: Tables,
    event_times: Mapping[str, Sequence[str]],
    on_time_days: int = ON_TIME_DAYS,
) -> DataFrame:
    """Per table and load month, how many days after their event the rows were loaded.

    A row's event is the latest of its table's `event_times` that parses. The median and the 99th
    percentile are exact, and are read off a histogram of the lags.
    """

    def events(name: str) -> DataFrame:
        times = ", ".join(TIMESTAMP.sql(quoted(column)) for column in event_times[name])
        return tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            f"DATE(greatest({times}, NULL)) AS event_date",
            LOADED_AT,
        )

    month = Window.partitionBy("table_name", "load_month")
    histogram = (
        union_all(map(events, event_times))
        .groupBy(
            "table_name",
            load_month().alias("load_month"),
            F.datediff(load_date(), "event_date").alias("lag"),
        )
        .agg(F.count("*").alias("row_count"), F.count("event_date").alias("dated"))
        .withColumns(
            {
                "up_to": F.sum("dated").over(month.orderBy("lag")),
                "in_month": F.sum("dated").over(month),
            }
        )
    )
    return histogram.groupBy("table_name", "load_month").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("dated").alias("dated_rows"),
        F.expr(f"sum(IF(lag > {on_time_days}, dated, 0)) AS late_rows"),
        F.expr("min(lag) FILTER (WHERE up_to * 100 >= in_month * 50) AS median_lag"),
        F.expr("min(lag) FILTER (WHERE up_to * 100 >= in_month * 99) AS p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def measure_drift(
    tables: Tables, columns: Sequence[ColumnRef], cutoff: datetime
) -> DataFrame:
    """How each column's mix of values differs between the loads before `cutoff` and the rest.

    `distance` is the total variation distance, from 0 (same mix) to 1 (no value in common), and is
    null if either side has no rows. Null counts as a value.
    """
    cells = Cells(tables, columns, carried=[LOADED_AT])
    sided = cells.frame.withColumn("is_earlier", loaded_before(cutoff))
    sides = [
        F.count_if("is_earlier").alias("earlier"),
        F.expr("count_if(NOT is_earlier) AS later"),
    ]
    # One row per column, so it can be broadcast; a window would put all its values in one task.
    totals = (
        sided.groupBy("column_id")
        .agg(*sides)
        .toDF("column_id", "earlier_rows", "later_rows")
    )
    gap = "abs(try_divide(earlier, earlier_rows) - try_divide(later, later_rows))"
    drift = (
        sided.groupBy("column_id", "value")
        .agg(*sides)
        .join(F.broadcast(totals), "column_id")
        .groupBy("column_id", "earlier_rows", "later_rows")
        .agg(
            F.expr("count_if(earlier = 0) AS new_values"),
            F.expr("count_if(later = 0) AS lost_values"),
            F.expr(f"IF(sum({gap}) > 2, 1, sum({gap}) / 2) AS distance"),
        )
    )
    listed = literal_rows(
        session_of(tables), cells.columns, "table_name STRING, column_name STRING"
    )
    return listed.join(cells.named(drift), listed.columns, "left").fillna(
        0, ["earlier_rows", "later_rows", "new_values", "lost_values"]
    )


def trace_origins(tables: Tables) -> DataFrame:
    """Per table and `source_folder`: how many rows came from it, and in how many loads."""
    lineage = union_all(
        table.selectExpr(f"{literal(name)} AS table_name", SOURCE_FILE, LOADED_AT)
        for name, table in tables.items()
    )
    folder = F.regexp_replace(SOURCE_FILE, r"/?[^/]*\z", "").alias("source_folder")
    return (
        lineage.groupBy(lineage.columns)
        .count()
        .groupBy("table_name", folder)
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct(LOADED_AT).alias("load_count"),
        )
    )


def trace_defects(
    tables: Tables, keys: Mapping[str, Sequence[str]], candidates: Candidates
) -> DataFrame:
    """Per keyed table and source file, the rows that lack a key or hold unparseable text."""

    def flags(name: str) -> DataFrame:
        invalid = [
            f"{populated_sql(quoted(column))} AND {target.sql(quoted(column), trim=True)} IS NULL"
            for (table, column), target in candidates.items()
            if table == name
        ]
        return tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            SOURCE_FILE,
            LOADED_AT,
            f"NOT {populated_sql(*map(quoted, keys[name]))} AS missing_key",
            f"{' OR '.join(invalid) or 'false'} AS invalid",
        )

    return (
        union_all(flags(name) for name in tables if keys.get(name))
        .groupBy("table_name", SOURCE_FILE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("missing_key").alias("missing_key_rows"),
            F.count_if("invalid").alias("invalid_rows"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )


def profile_months(tables: Tables) -> DataFrame:
    """A mergeable profile per column and `load_month`, in one pass per table."""
    figures = {name: COLUMN_FIGURES[name] for name in _MERGEABLE_FIGURES}
    figures["minimum_value"] = least_text_sql("{text}")
    return union_all(
        scan(
            table.withColumn("load_month", load_month()),
            [
                column_measure((name, column), figures)
                for column in source_columns(table)
            ],
            by=["load_month"],
        )
        for name, table in tables.items()
    )


def profile_to_date(monthly: DataFrame) -> DataFrame:
    """Each column's profile up to the end of each month, from results of `profile_months`."""
    so_far = "OVER (PARTITION BY table_name, column_name ORDER BY load_month)"
    return monthly.groupBy("table_name", "column_name", "load_month").agg(
        *(
            F.expr(f"{merge}({merge}({name})) {so_far} AS {name}")
            for name, merge in _MERGEABLE_FIGURES.items()
        )
    )
