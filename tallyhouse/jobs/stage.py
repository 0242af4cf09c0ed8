"""Build the typed staging models of a warehouse and run their data tests."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.text import literal
from tallyhouse.marketplace.models import DATA_TESTS, MODELS
from tallyhouse.operators.data_tests import DataTest, run_tests
from tallyhouse.operators.staging import (
    RAW_ROW,
    REJECT_REASON,
    MissingColumnsError,
    Model,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse

ALL_MODELS = tuple(MODELS.values())
REJECTS = "rejects"


class BadCellsError(ValueError):
    """Raised when a model built in strict mode has values that cannot be parsed."""

    def __init__(self, model: str, columns: list[str]) -> None:
        super().__init__(
            f"{model} has text that does not parse in {', '.join(columns)}"
        )
        self.columns = columns


@dataclass(frozen=True)
class BuiltModel:
    """Source and rejected row counts for a published model."""

    name: str
    source_rows: int
    rejected_rows: int

    @property
    def staged_rows(self) -> int:
        """The number of rows in the staged model."""
        return self.source_rows - self.rejected_rows


class StagingError(RuntimeError):
    """Raised when some models fail to build. `built` lists the models that succeeded."""

    def __init__(
        self,
        errors: Mapping[str, BadCellsError | MissingColumnsError],
        built: list[BuiltModel],
    ) -> None:
        super().__init__("; ".join(map(str, errors.values())))
        self.errors = errors
        self.built = built


@dataclass(frozen=True)
class StagingResult:
    """The models that were built, and one result row per data test."""

    models: list[BuiltModel]
    tests: list[Row]

    @property
    def failed_tests(self) -> list[Row]:
        """The results of the tests that found violations."""
        return [test for test in self.tests if test.status == "fail"]


def build_model(
    warehouse: Warehouse,
    model: Model,
    raw_df: DataFrame,
    *,
    strict: bool = False,
    load_id: str | None = None,
) -> BuiltModel:
    """Atomically replace a model and its rejected rows, in one pass over the raw table.

    With `strict`, any rejected row raises `BadCellsError` and the previous version stays in place.
    """
    typed_fields = model.typed_fields
    observation = Observation()
    count_exprs = [
        "count(*)",
        f"count({REJECT_REASON})",
        *(f"count_if({field.is_bad_sql})" for field in typed_fields),
    ]
    # observe() copies every row, so null out the raw text of valid rows first.
    typed_df = model.cast(raw_df).withColumn(
        RAW_ROW, F.expr(f"IF({REJECT_REASON} IS NULL, NULL, {RAW_ROW})")
    )
    typed_df = typed_df.observe(
        observation, F.expr(f"array({', '.join(count_exprs)}) AS counts")
    )
    target_table = F.expr(f"IF({REJECT_REASON} IS NULL, '{model.name}', '{REJECTS}')")
    with warehouse.staged(model.name).publishing() as draft:
        draft.write_split(
            typed_df,
            target_table,
            {model.name: model.columns, REJECTS: [RAW_ROW, REJECT_REASON]},
        )
        source_rows, rejected_rows, *invalid_counts = observation.get["counts"]
        if strict and rejected_rows:
            invalid_columns = [
                field.source
                for field, count in zip(typed_fields, invalid_counts, strict=True)
                if count
            ]
            raise BadCellsError(model.name, sorted(invalid_columns))
        draft.properties.update(
            load_id=load_id, source_rows=source_rows, rejected_rows=rejected_rows
        )
    return BuiltModel(model.name, source_rows, rejected_rows)


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    *,
    tables: Tables | None = None,
    load_id: str | None = None,
    strict: bool = False,
) -> list[BuiltModel]:
    """Build models from `tables`, which defaults to the warehouse's current load.

    A model with unparseable values or missing source columns does not stop the others. After all
    have been attempted, `StagingError` reports each failed model and the affected columns.
    """
    if tables is None:
        load = warehouse.raw.current()
        tables, load_id = load.read_all(), load.properties.get("load_id")

    def try_build_model(
        model: Model,
    ) -> BuiltModel | BadCellsError | MissingColumnsError:
        raw_df = tables.get(model.source)
        if raw_df is None:
            return MissingColumnsError(
                model.name, [field.source for field in model.fields]
            )
        try:
            return build_model(warehouse, model, raw_df, strict=strict, load_id=load_id)
        except (BadCellsError, MissingColumnsError) as error:
            return error

    results = run_concurrently(warehouse.spark, try_build_model, models)
    built_models = [result for result in results if isinstance(result, BuiltModel)]
    errors = {
        model.name: result
        for model, result in zip(models, results, strict=True)
        if not isinstance(result, BuiltModel)
    }
    if errors:
        raise StagingError(errors, built_models)
    return built_models


def find_model_for_load(
    warehouse: Warehouse, name: str, load_id: str
) -> BuiltModel | None:
    """Return the published model if it was built from `load_id`, otherwise None."""
    snapshot = warehouse.staged(name).latest()
    if snapshot is None or snapshot.properties["load_id"] != load_id:
        return None
    counts = snapshot.properties
    return BuiltModel(name, counts["source_rows"], counts["rejected_rows"])


def read_model(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the current snapshot of a published model."""
    return warehouse.staged(name).current().read(name)


def read_models(warehouse: Warehouse, names: Sequence[str]) -> Tables:
    """Read published models and return them keyed by name."""
    model_dfs = run_concurrently(
        warehouse.spark, lambda name: read_model(warehouse, name), names
    )
    return dict(zip(names, model_dfs, strict=True))


def read_rejects(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a published model's rejected rows in their raw form, with their `_reject_reason`."""
    return (
        warehouse.staged(name)
        .current()
        .read(REJECTS)
        .selectExpr(f"{RAW_ROW}.*", REJECT_REASON)
    )


def count_written_rows(warehouse: Warehouse, names: Sequence[str]) -> DataFrame:
    """Return each model's recorded `source_rows` and its staged and rejected counts in storage."""

    def count_model_rows(name: str) -> DataFrame:
        snapshot = warehouse.staged(name).current()
        flagged_dfs = [
            snapshot.read(table).selectExpr(f"{table == name} AS staged")
            for table in (name, REJECTS)
        ]
        return union_all(flagged_dfs).selectExpr(
            f"{literal(name)} AS model",
            f"{snapshot.properties['source_rows']}L AS source_rows",
            "count_if(staged) AS staged_rows",
            "count_if(NOT staged) AS rejected_rows",
        )

    return union_all(run_concurrently(warehouse.spark, count_model_rows, names))


def run_model_tests(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataFrame:
    """Run data tests on published models without rebuilding them, returning one row per test.

    A relationship test belongs to its child model and requires the parent to be published too.
    """
    selected_tests = [
        test for test in tests if test.model in {model.name for model in models}
    ]
    required_names = {name for test in selected_tests for name, _ in test.measure.needs}
    return run_tests(read_models(warehouse, sorted(required_names)), selected_tests)


def stage_warehouse(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    *,
    tables: Tables | None = None,
    strict: bool = False,
) -> StagingResult:
    """Build marketplace models, then test the written data. Failed tests do not remove rows.

    Parent models required by the tests are also built if they have never been published.
    """
    names = {model.name for model in models}
    required_names = {
        name
        for test in DATA_TESTS
        if test.model in names
        for name, _ in test.measure.needs
    }
    missing_names = required_names.difference(names, warehouse.staged_models())
    models_to_build = [*models, *(MODELS[name] for name in sorted(missing_names))]
    built_models = build_models(
        warehouse, models_to_build, tables=tables, strict=strict
    )
    return StagingResult(built_models, run_model_tests(warehouse, models).collect())
