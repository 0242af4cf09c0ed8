"""Data test violations in the staging models, with one query per test type.

The models are evaluated on the fly from the raw tables, so nothing is written.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.lineage import LINEAGE, get_source_columns
from tallyhouse.functions.text import as_text_sql, literal, quoted
from tallyhouse.marketplace import models
from tallyhouse.operators.data_tests import DataTest, trace_nulls, trace_orphans
from tallyhouse.operators.staging import Model
from tallyhouse.sources.warehouse import read_raw


def _read_model_sources(
    spark: SparkSession, data_dir: str, tests: Sequence[DataTest]
) -> Tables:
    required_models = {
        models.MODELS[name] for test in tests for name, _ in test.measure.needs
    }
    tables = read_raw(spark, data_dir, *(model.source for model in required_models))
    return {model.name: tables[model.source] for model in required_models}


def _stage_candidate_rows(raw_tables: Tables, tests: Sequence[DataTest]) -> Tables:
    return {
        model.name: model.accepted(
            raw_tables[model.name].filter(_candidate_filter_sql(model, tests))
        )
        for model in map(models.MODELS.get, raw_tables)
    }


def _candidate_filter_sql(model: Model, tests: Sequence[DataTest]) -> str:
    """Return a SQL predicate for the raw rows relevant to the tests, to avoid parsing the rest."""
    if not all(test.raw_symptom for test in tests):
        return "true"
    return " OR ".join(
        f"{quoted(field.source)} {test.raw_symptom}"
        for test in tests
        for field in model.fields
        if test.model == model.name and field.name in test.columns
    )


def _union_violations(
    spark: SparkSession,
    data_dir: str,
    tests: Sequence[DataTest],
    columns: Callable[[DataTest], list[str]],
) -> DataFrame:
    """Union the violations of several tests, selecting `model` followed by `columns(test)`."""
    staged = _stage_candidate_rows(_read_model_sources(spark, data_dir, tests), tests)
    return union_all(
        (
            test.violations(staged).selectExpr(
                f"{literal(test.model)} AS model", *columns(test)
            )
            for test in tests
        ),
        allow_missing=True,
    )


def _build_value_count_columns(test: DataTest) -> list[str]:
    (column,) = test.columns
    return [
        f"{literal(column)} AS column_name",
        f"{as_text_sql(column)} AS value",
        "occurrences",
    ]


def _build_key_columns(test: DataTest) -> list[str]:
    return [
        f"{as_text_sql(name)} AS key_{index}"
        for index, name in enumerate(test.columns, 1)
    ]


def violations_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each null in a required staging column, with its row ID and source file."""
    tests = models.NOT_NULL_TESTS
    return trace_nulls(
        _stage_candidate_rows(_read_model_sources(spark, data_dir, tests), tests), tests
    )


def violations_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row whose foreign key has no staged parent, with its ID and file."""
    tests = models.RELATIONSHIP_TESTS
    raw_tables = _read_model_sources(spark, data_dir, tests)
    return trace_orphans(
        _stage_candidate_rows(raw_tables, tests), tests, unparsed=raw_tables
    )


def violations_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate key values in each model."""
    return _union_violations(
        spark, data_dir, models.UNIQUE_TESTS, _build_value_count_columns
    )


def violations_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order statuses, payment types and review scores outside their accepted values."""
    return _union_violations(
        spark, data_dir, models.ACCEPTED_VALUES_TESTS, _build_value_count_columns
    )


def violations_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate two-column composite keys in each model."""
    return _union_violations(spark, data_dir, models.GRAIN_TESTS, _build_key_columns)


def violations_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full staged item and payment rows that contain a negative value."""
    violations = _union_violations(
        spark, data_dir, models.NON_NEGATIVE_TESTS, lambda test: ["*"]
    )
    return violations.selectExpr(*get_source_columns(violations), *LINEAGE)
