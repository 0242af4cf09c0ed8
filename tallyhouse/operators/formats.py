"""Profile the format patterns of raw string columns and infer their data types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables
from tallyhouse.functions.parsing import (
    BOOLEAN,
    DATE,
    DECIMAL,
    DOUBLE,
    INTEGER,
    TIMESTAMP,
    decimal_places_sql,
)
from tallyhouse.functions.text import is_populated, literal, shape, trim_spaces
from tallyhouse.operators.cells import UnpivotedCells, list_source_columns
from tallyhouse.operators.groups import min_text_sql
from tallyhouse.operators.profiling import Candidates, filter_existing_candidates

MIN_TYPE_MATCH_PERCENT = 95
TEXT = "VARCHAR"


def profile_patterns(tables: Tables, candidates: Candidates) -> DataFrame:
    """Return `value_count`, `valid_count` and an `example` per typed column and `pattern`."""
    candidates = filter_existing_candidates(tables, candidates)
    cells = UnpivotedCells(tables, candidates)
    when_clauses = [
        f"WHEN {cells.among_sql(ref for ref in candidates if candidates[ref] == target_type)} "
        f"THEN {target_type.sql('value', trim=True)} IS NOT NULL"
        for target_type in dict.fromkeys(candidates.values())
    ]
    return cells.named(
        cells.frame.filter("value IS NOT NULL")
        .withColumns(
            {
                "pattern": shape("value"),
                "valid": F.expr(f"CASE {' '.join(when_clauses)} END"),
            }
        )
        .groupBy("column_id", "pattern")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if("valid").alias("valid_count"),
            F.expr(min_text_sql("value")).alias("example"),
        )
    )


def suggest_types(
    tables: Tables, min_percent: int = MIN_TYPE_MATCH_PERCENT
) -> DataFrame:
    """Infer the narrowest type that fits at least `min_percent` of each column's populated values.

    Returns `populated_count`, `suggested_type` and `fitting_count`. A value fits only if the cast
    is lossless: it must not round digits, truncate the time of day or drop leading zeros.
    """
    cells = UnpivotedCells(tables, list_source_columns(tables))
    numeric_types = [INTEGER, DECIMAL, DOUBLE]
    # In order of preference.
    type_conditions = {
        BOOLEAN.name: "is_boolean",
        **{
            target_type.name: f"number_width <= {width}"
            for width, target_type in enumerate(numeric_types)
        },
        DATE.name: "moment = CAST(CAST(moment AS DATE) AS TIMESTAMP_NTZ)",
        TIMESTAMP.name: "moment IS NOT NULL",
    }
    # Cheap prefilters that skip pattern matching for most values that cannot match.
    maybe_boolean = "octet_length(text) <= 5 OR text < '!' OR right(text, 1) < '!'"
    maybe_timestamp = "substr(text, 5, 1) IN ('-', '/') OR text < '!'"
    # One null placeholder row per column keeps the columns of empty tables in the result.
    placeholders_df = cells.frame.sparkSession.range(
        0, len(cells.columns), numPartitions=1
    )
    counts_df = (
        cells.frame.withColumn(
            "text", F.when(is_populated("value"), trim_spaces("value"))
        )
        .selectExpr(
            "*",
            f"({maybe_boolean}) AND {BOOLEAN.sql('text')} IS NOT NULL AS is_boolean",
            f"{_number_width_sql('text')} AS number_width",
            f"IF({maybe_timestamp}, {TIMESTAMP.sql('text')}, NULL) AS moment",
        )
        .unionByName(
            placeholders_df.selectExpr("INT(id) AS column_id"), allowMissingColumns=True
        )
        .groupBy("column_id")
        .agg(
            F.count("text").alias("populated_count"),
            F.array(
                *(
                    F.expr(
                        f"struct({literal(name)} AS name, count_if({condition}) AS fitting)"
                    )
                    for name, condition in type_conditions.items()
                )
            ).alias("types"),
        )
    )
    meets_threshold = (
        f"type.fitting > 0 AND type.fitting * 100 >= populated_count * {min_percent}"
    )
    return cells.named(
        counts_df.selectExpr(
            "*", f"get(filter(types, type -> {meets_threshold}), 0) AS best"
        ).selectExpr(
            "column_id",
            "populated_count",
            f"coalesce(best.name, '{TEXT}') AS suggested_type",
            "coalesce(best.fitting, populated_count) AS fitting_count",
        )
    )


def _number_width_sql(text: str) -> str:
    """Return SQL for a value's narrowest numeric type: 0 for INTEGER, 1 for DECIMAL, 2 for DOUBLE.

    Short numbers in plain notation are classified by regex, so only the rest need parsing.
    """
    integer_pattern = r"\A-?\d{1,9}"
    return rf"""CASE WHEN {text} >= ':' THEN NULL
        WHEN NOT {text} RLIKE r'\A(?!0\d)\s*+[\d.eE+-]++\s*+\z' THEN NULL
        WHEN {text} RLIKE r'{integer_pattern}\.\d\d0*+[1-9]\d*+\z' THEN 2
        WHEN {text} RLIKE r'{integer_pattern}(?:\.0*+)?\z' THEN 0
        WHEN {text} RLIKE r'{integer_pattern}\.\d*+\z' THEN 1
        WHEN {DOUBLE.sql(text)} IS NULL THEN NULL
        WHEN {decimal_places_sql(text)} > 2 OR {DECIMAL.sql(text)} IS NULL THEN 2
        WHEN {INTEGER.sql(text)} = {DECIMAL.sql(text)} THEN 0
        ELSE 1 END"""
