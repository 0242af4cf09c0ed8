"""Describe text tables: sizes, missing values, ranges, distinct counts and fit to proposed types.

Lineage columns are never profiled. Everything but value frequencies comes from one pass per table
that shuffles only its running totals.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.frames import Tables, has_columns, literal_rows, session_of, union_all
from tallyhouse.functions.lineage import LINEAGE, source_columns
from tallyhouse.functions.parsing import TargetType
from tallyhouse.functions.text import (
    as_text_sql,
    blank_sql,
    literal,
    populated_sql,
    quoted,
)
from tallyhouse.operators.cells import Cells, ColumnRef, all_columns
from tallyhouse.operators.groups import numbered
from tallyhouse.operators.measures import Labelled, RowMeasure, evaluate, total_sql

type Candidates = Mapping[ColumnRef, TargetType]

# A column gets a frequency profile if it has at most 50 values; the 10 commonest are kept.
MAX_DISTINCT_VALUES = 50
TOP_VALUES = 10
TOP_MISSING_COLUMNS = 30

MISSING_FIGURES = {
    "row_count": "count(*)",
    "null_count": "count(*) - count({text})",
    "empty_count": "count_if({blank})",
}
COLUMN_FIGURES = MISSING_FIGURES | {
    "minimum_value": "min({text})",
    "maximum_value": "max({text})",
    "minimum_length": "BIGINT(min({length}))",
    "maximum_length": "BIGINT(max({length}))",
}
# 2^12 buckets give a standard error of 1.6%.
_DISTINCT_FIGURES = {
    "approximate_distinct_count": "hll_sketch_estimate(hll_sketch_agg({hash}, 12))"
}
AUDIT_FIGURES = {"data_type": "'VARCHAR'"} | COLUMN_FIGURES | _DISTINCT_FIGURES
_TYPE_FIGURES = {
    "populated_count": "count({text}) - count_if({blank})",
    "valid_count": "count({parsed})",
    "invalid_count": "count({text}) - count_if({blank}) - count({parsed})",
}

TYPE_PROFILE_SCHEMA = (
    "table_name STRING, column_name STRING, target_type STRING, populated_count BIGINT, "
    "valid_count BIGINT, invalid_count BIGINT, minimum_value STRING, maximum_value STRING"
)
VALUE_PROFILE_SCHEMA = (
    "table_name STRING, column_name STRING, value STRING, value_count BIGINT, value_rate DOUBLE, "
    "position INT"
)


class NotTextError(TypeError):
    """A column that should hold raw text has another type."""


def require_text(tables: Tables) -> None:
    """Raise `NotTextError`, naming all source columns that are not text."""
    typed = [
        f"{table}.{column} is {tables[table].schema[column].dataType.simpleString()}"
        for table, column in all_columns(tables)
        if not isinstance(tables[table].schema[column].dataType, StringType)
    ]
    if typed:
        raise NotTextError(f"Raw columns must be text, but {', '.join(typed)}")


def as_text(table: DataFrame) -> DataFrame:
    """A typed table with its columns cast to text, so that it can be profiled."""
    return table.selectExpr(
        *(
            (
                quoted(name)
                if name in LINEAGE
                else f"{as_text_sql(name)} AS {quoted(name)}"
            )
            for name in table.columns
        )
    )


def hashed_sql(text: str) -> str:
    """What to feed a distinct-count sketch. Given the text itself, it skips empty strings."""
    return f"IF({text} IS NULL, NULL, xxhash64({text}))"


def column_measure(
    column: ColumnRef, figures: Mapping[str, str], target: TargetType | None = None
) -> Labelled[RowMeasure]:
    """A measure of one column, labelled with `table_name` and `column_name`.

    Figures may use the column's `{text}`, `{blank}`, `{length}` and `{hash}`, and `{parsed}`,
    which is the trimmed text as the `target` type.
    """
    table, name = column
    text = quoted(name)
    inputs = {
        "text": text,
        "blank": blank_sql(text),
        "length": f"length({text})",
        "hash": hashed_sql(text),
        "parsed": target.sql(text, trim=True) if target else "BOOLEAN(NULL)",
    }
    used = {
        key: sql
        for key, sql in inputs.items()
        if f"{{{key}}}" in "".join(figures.values())
    }
    return {"table_name": table, "column_name": name}, RowMeasure(
        table, [name], figures, used
    )


def profile_tables(tables: Tables) -> DataFrame:
    """`table_name`, `row_count` and `column_count` of each table."""

    def size(name: str) -> Labelled[RowMeasure]:
        figures = {
            "row_count": "count(*)",
            "column_count": str(len(source_columns(tables[name]))),
        }
        return {"table_name": name}, RowMeasure(name, [], figures)

    return evaluate(tables, map(size, tables))


def control_totals(tables: Tables) -> DataFrame:
    """Per table: its size, `null_cells` and `text_length`, to show that a load lost nothing."""

    def totals(name: str) -> Labelled[RowMeasure]:
        columns = source_columns(tables[name])
        inputs = {
            "nulls": " + ".join(f"INT({quoted(column)} IS NULL)" for column in columns),
            "length": " + ".join(
                f"nvl(length({quoted(column)}), 0L)" for column in columns
            ),
        }
        figures = {
            "row_count": "count(*)",
            "column_count": str(len(columns)),
            "null_cells": total_sql("{nulls}"),
            "text_length": total_sql("{length}"),
        }
        return {"table_name": name}, RowMeasure(name, columns, figures, inputs)

    return evaluate(tables, map(totals, tables))


def profile_columns(
    tables: Tables, figures: Mapping[str, str] = COLUMN_FIGURES
) -> DataFrame:
    """Figures per column: by default rows, nulls, blanks, and the range and lengths of the text."""
    require_text(tables)
    return evaluate(
        tables, (column_measure(ref, figures) for ref in all_columns(tables))
    )


def estimate_distinct(tables: Tables) -> DataFrame:
    """Per column, an `approximate_distinct_count` of its non-null values."""
    return profile_columns(tables, _DISTINCT_FIGURES)


def profile_types(tables: Tables, candidates: Candidates) -> DataFrame:
    """How well trimmed text fits each proposed type, in `TYPE_PROFILE_SCHEMA`.

    The range is that of the parsed values, shown as text. Absent columns are left out.
    """
    measures = [
        column_measure(ref, _type_figures(target), target)
        for ref, target in present_candidates(tables, candidates).items()
    ]
    if not measures:
        return literal_rows(session_of(tables), [], TYPE_PROFILE_SCHEMA)
    return type_profile_of(evaluate(tables, measures))


def profile_everything(tables: Tables, candidates: Candidates) -> DataFrame:
    """The column, distinct-count and type figures side by side, in one pass per table."""
    require_text(tables)
    targets = {ref: candidates.get(ref) for ref in all_columns(tables)}
    measures = [
        column_measure(ref, AUDIT_FIGURES | _type_figures(target), target)
        for ref, target in targets.items()
    ]
    return evaluate(tables, measures)


def type_profile_of(profile: DataFrame) -> DataFrame:
    """The type figures within the result of `profile_everything`."""
    return profile.filter("target_type IS NOT NULL").selectExpr(
        "table_name",
        "column_name",
        "target_type",
        "populated_count",
        "valid_count",
        "invalid_count",
        "lowest AS minimum_value",
        "highest AS maximum_value",
    )


def table_profile_of(profile: DataFrame) -> DataFrame:
    """The table sizes that follow from a profile of all columns."""
    return profile.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"), F.expr("INT(count(*)) AS column_count")
    )


def present_candidates(tables: Tables, candidates: Candidates) -> Candidates:
    """The candidates whose table and column exist."""
    return {
        ref: to
        for ref, to in candidates.items()
        if has_columns(tables, ref[0], [ref[1]])
    }


def _type_figures(target: TargetType | None) -> dict[str, str]:
    """An untyped column gets the same figures as nulls, so that all columns fit one table."""
    if target is None:
        return dict.fromkeys(
            ["target_type", "lowest", "highest", *_TYPE_FIGURES], "NULL"
        )
    return {
        "target_type": literal(target.name),
        "lowest": target.text_sql("min({parsed})"),
        "highest": target.text_sql("max({parsed})"),
        **_TYPE_FIGURES,
    }


def profile_values(
    tables: Tables,
    estimates: DataFrame | None = None,
    max_distinct: int = MAX_DISTINCT_VALUES,
    top: int = TOP_VALUES,
) -> DataFrame:
    """The `top` commonest values of each column that has at most `max_distinct` of them.

    Distinct-count `estimates`, computed here unless given, keep ids and free text out of the
    shuffle. They rule out only columns far beyond the limit; for the rest the exact count decides.
    Rates are shares of all the table's rows.
    """
    if estimates is None:
        estimates = estimate_distinct(tables)
    shortlist = [
        (row.table_name, row.column_name)
        for row in estimates.collect()
        if 0 < row.approximate_distinct_count <= 2 * max_distinct
    ]
    if not shortlist:
        return literal_rows(session_of(tables), [], VALUE_PROFILE_SCHEMA)
    return _top_values(Cells(tables, shortlist), max_distinct, top)


def _top_values(cells: Cells, max_distinct: int, top: int) -> DataFrame:
    column = Window.partitionBy("column_id")
    by_frequency = column.orderBy(F.isnull("value"), F.desc("count"), "value")
    ranked = (
        cells.frame.groupBy("column_id", "value")
        .count()
        .withColumns(
            {
                "row_count": F.sum("count").over(column),
                "distinct_count": F.count("value").over(column),
                "position": F.row_number().over(by_frequency),
            }
        )
        .filter(
            f"value IS NOT NULL AND distinct_count <= {max_distinct} AND position <= {top}"
        )
    )
    figures = ["count AS value_count", "count / row_count AS value_rate"]
    return cells.named(ranked.selectExpr("column_id", "value", *figures, "position"))


def rank_type_risks(type_profile: DataFrame) -> DataFrame:
    """A type profile with `position` and `valid_rate`, the casts that fail most often first."""
    rated = type_profile.selectExpr(
        "*", "try_divide(valid_count, populated_count) AS valid_rate"
    )
    return numbered(rated, F.desc("invalid_count"), "table_name", "column_name")


def with_missing_rate(column_profile: DataFrame) -> DataFrame:
    """Add the share of rows that are null or blank; null for an empty table."""
    rate = "try_divide(null_count + empty_count, row_count) AS missing_rate"
    return column_profile.selectExpr("*", rate)


def rank_missingness(
    column_profile: DataFrame, top: int = TOP_MISSING_COLUMNS
) -> DataFrame:
    """The `top` columns by `missing_rate` among those with anything missing, with `position`."""
    incomplete = with_missing_rate(column_profile).filter("missing_rate > 0")
    ranking = numbered(incomplete, F.desc("missing_rate"), "table_name", "column_name")
    return ranking.filter(f"position <= {top}")


def profile_missing_together(tables: Tables) -> DataFrame:
    """Per table, each combination of `missing_columns` (null or blank) with its `row_count`.

    Complete rows have an empty combination. Columns that are always missing together point to one
    cause, which their separate missing rates cannot show.
    """

    def gaps(name: str) -> DataFrame:
        missing = [
            f"IF({populated_sql(quoted(column))}, NULL, {literal(column)})"
            for column in source_columns(tables[name])
        ]
        return tables[name].selectExpr(
            f"{literal(name)} AS table_name",
            f"concat_ws(',', {', '.join(missing)}) AS missing_columns",
        )

    combinations = union_all(map(gaps, tables)).groupBy("table_name", "missing_columns")
    return combinations.agg(F.count("*").alias("row_count"))
