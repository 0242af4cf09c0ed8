"""Data tests on typed tables. A test passes when it has no violations.

Each test can list its violations or count them as a measure, which lets a whole suite share scans
and shuffles. Unlike the checks on raw data, tests treat blank strings as ordinary values.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import starmap
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.lineage import SOURCE_FILE
from tallyhouse.functions.text import as_text_sql, choice_sql, literal, quoted
from tallyhouse.operators.checks import ForeignKey
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.measures import (
    KeyMeasure,
    Measure,
    RowMeasure,
    KeyedSum,
    evaluate_measures,
    conditional_sum_sql,
)
from tallyhouse.sources.scratch import materialize


@dataclass(frozen=True)
class DataTest(ABC):
    """A constraint on one or more columns of a model."""

    kind: ClassVar[str]
    model: str
    columns: tuple[str, ...]

    @abstractmethod
    def violations(self, models: Tables) -> DataFrame:
        """Return the rows, values or keys that violate the constraint."""

    @property
    @abstractmethod
    def measure(self) -> Measure:
        """The measure that counts violations as `failures`."""

    @property
    def raw_symptom(self) -> str | None:
        """A cheap prefilter that every violation matches on the raw value of some tested column."""
        return None

    def _any(self, condition: str) -> str:
        return " OR ".join(f"{quoted(name)} {condition}" for name in self.columns)

    def _occurrences(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*map(quoted, self.columns)).agg(
            F.count("*").alias("occurrences")
        )


class _RowLevelTest(DataTest):
    fault: ClassVar[str]

    def violations(self, models: Tables) -> DataFrame:
        return models[self.model].filter(self._any(self.fault))

    @property
    def measure(self) -> Measure:
        inputs = {"fault": self._any(self.fault)}
        return RowMeasure(
            self.model, self.columns, {"failures": "count_if({fault})"}, inputs
        )


class NotNull(_RowLevelTest):
    """Flags rows where any tested column is null."""

    kind = "not_null"
    fault = "IS NULL"
    raw_symptom = "IS NULL"


class NonNegative(_RowLevelTest):
    """Flags rows where any tested column is negative."""

    kind = "non_negative"
    fault = "< 0"
    raw_symptom = "LIKE '%-%'"


class Unique(DataTest):
    """Flags duplicate non-null values, each reported with its `occurrences`."""

    kind = "unique"

    def violations(self, models: Tables) -> DataFrame:
        non_null_df = models[self.model].filter(f"NOT ({self._any('IS NULL')})")
        return self._occurrences(non_null_df).filter("occurrences > 1")

    @property
    def measure(self) -> Measure:
        metrics = {"failures": "count_if(key_present AND {rows} > 1)"}
        return KeyMeasure({"rows": KeyedSum(self.model, self.columns)}, metrics)


class UniqueGrain(DataTest):
    """Flags duplicate combinations of the tested columns, using null-safe equality."""

    kind = "unique_grain"

    def violations(self, models: Tables) -> DataFrame:
        return (
            self._occurrences(models[self.model])
            .filter("occurrences > 1")
            .drop("occurrences")
        )

    @property
    def measure(self) -> Measure:
        metrics = {"failures": "count_if({rows} > 1)"}
        return KeyMeasure({"rows": KeyedSum(self.model, self.columns)}, metrics)


@dataclass(frozen=True)
class AcceptedValues(DataTest):
    """Flags non-null values that are not in `values`, each reported with its `occurrences`."""

    kind = "accepted_values"
    values: tuple[str | int, ...]

    @property
    def raw_symptom(self) -> str:
        return f"NOT IN ({', '.join(literal(str(value)) for value in self.values)})"

    @property
    def _unlisted(self) -> str:
        return self._any(f"NOT IN ({', '.join(map(literal, self.values))})")

    def violations(self, models: Tables) -> DataFrame:
        return self._occurrences(models[self.model].filter(self._unlisted))

    @property
    def measure(self) -> Measure:
        invalid_count = KeyedSum(
            self.model, self.columns, f"IF({self._unlisted}, 1, 0)"
        )
        return KeyMeasure(
            {"unlisted": invalid_count}, {"failures": "count_if({unlisted} > 0)"}
        )


@dataclass(frozen=True)
class Relationship(DataTest):
    """Flags rows whose non-null foreign key has no match in the parent model."""

    kind = "relationships"
    parent: str
    parent_column: str

    def violations(self, models: Tables) -> DataFrame:
        (column,) = self.columns
        parent_keys_df = models[self.parent].select(
            F.col(quoted(self.parent_column)).alias(column)
        )
        child_df = models[self.model].filter(f"{quoted(column)} IS NOT NULL")
        return join_dimension(child_df, parent_keys_df.distinct(), column, "left_anti")

    @property
    def measure(self) -> Measure:
        foreign_key = ForeignKey(
            self.model, *self.columns, self.parent, self.parent_column
        )
        orphan_count_sql = conditional_sum_sql(
            "{children}", "key_present AND {parents} IS NULL"
        )
        return KeyMeasure(foreign_key.tallies, {"failures": orphan_count_sql})


def run_tests(models: Tables, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test: `model`, `test_kind`, `column_names`, `failures` and `status`."""
    labelled_measures = [
        (
            {
                "model": test.model,
                "test_kind": test.kind,
                "column_names": ",".join(test.columns),
            },
            test.measure,
        )
        for test in tests
    ]
    return evaluate_measures(models, labelled_measures).selectExpr(
        "*", "IF(failures = 0, 'pass', 'fail') AS status"
    )


def trace_nulls(models: Tables, tests: Sequence[NotNull]) -> DataFrame:
    """Trace nulls in required columns to their source records, scanning each model once.

    Returns `model`, `column_name`, `record_id` (the row's first column) and `_source_file`.
    """
    trace_dfs = []
    for model, model_tests in _group_by_model(tests).items():
        columns = [name for test in model_tests for name in test.columns]
        null_columns_sql = ", ".join(
            f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in columns
        )
        trace_dfs.append(
            NotNull(model, tuple(columns))
            .violations(models)
            .selectExpr(
                f"{literal(model)} AS model",
                f"explode(array({null_columns_sql})) AS column_name",
                *_build_lineage_columns(models[model]),
            )
        )
    return union_all(trace_dfs).filter("column_name IS NOT NULL")


def trace_orphans(
    models: Tables, tests: Sequence[Relationship], unparsed: Tables | None = None
) -> DataFrame:
    """Trace orphaned foreign keys to their source records.

    Returns `model`, `column_name`, `parent_model`, the unmatched `value` as a string, `record_id`
    (the row's first column) and `_source_file`. Only distinct child keys are joined to the parent.
    The orphaned keys are materialized so that Spark can tell whether joining them back needs a
    shuffle. `unparsed` may supply tables that contain all the child keys and are cheaper to read.
    """

    def find_orphan_keys(test_index: int, test: Relationship) -> DataFrame:
        child_df = (unparsed or models)[test.model]
        child_keys_df = child_df.selectExpr(
            f"{as_text_sql(*test.columns)} AS value"
        ).dropna()
        parent_keys_df = models[test.parent].selectExpr(
            f"{as_text_sql(test.parent_column)} AS value"
        )
        unmatched_df = child_keys_df.distinct().join(
            parent_keys_df.distinct(), "value", "left_anti"
        )
        return unmatched_df.selectExpr(f"{test_index} AS test", "value")

    def build_join_key_sql(test: Relationship) -> str:
        return f"struct({tests.index(test)} AS test, {as_text_sql(*test.columns)} AS value)"

    orphan_keys_df = materialize(union_all(starmap(find_orphan_keys, enumerate(tests))))
    child_records_df = union_all(
        models[model].selectExpr(
            f"inline(array({', '.join(map(build_join_key_sql, model_tests))}))",
            *_build_lineage_columns(models[model]),
        )
        for model, model_tests in _group_by_model(tests).items()
    )
    return join_dimension(
        child_records_df, orphan_keys_df, ["test", "value"], "inner"
    ).selectExpr(
        f"{choice_sql('test', (test.model for test in tests))} AS model",
        f"{choice_sql('test', (test.columns[0] for test in tests))} AS column_name",
        f"{choice_sql('test', (test.parent for test in tests))} AS parent_model",
        "value",
        "record_id",
        SOURCE_FILE,
    )


def _group_by_model[T: DataTest](tests: Sequence[T]) -> dict[str, list[T]]:
    tests_by_model = defaultdict(list)
    for test in tests:
        tests_by_model[test.model].append(test)
    return tests_by_model


def _build_lineage_columns(model_df: DataFrame) -> list[str]:
    return [f"{as_text_sql(model_df.columns[0])} AS record_id", SOURCE_FILE]
