"""Publish a data dictionary of the staged models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyhouse.frames import create_literal_df
from tallyhouse.functions.lineage import LINEAGE
from tallyhouse.jobs.stage import ALL_MODELS, read_models
from tallyhouse.marketplace.glossary import COLUMN_DESCRIPTIONS
from tallyhouse.marketplace.models import DATA_TESTS
from tallyhouse.operators.data_tests import DataTest
from tallyhouse.operators.measures import evaluate_measures
from tallyhouse.operators.profiling import MISSING_METRICS, build_column_measure
from tallyhouse.operators.staging import Field, Model
from tallyhouse.sources.warehouse import Warehouse

CATALOG = "model_catalog"

_COUNTS = {name: MISSING_METRICS[name] for name in ("row_count", "null_count")}
_DECLARED_METADATA_SCHEMA = (
    "model STRING, column_name STRING, position INT, data_type STRING, source_column STRING, "
    "grain STRING, test_kinds STRING, model_description STRING, column_description STRING"
)


def write_catalog(
    warehouse: Warehouse,
    models: Sequence[Model] = ALL_MODELS,
    tests: Sequence[DataTest] = DATA_TESTS,
) -> DataFrame:
    """Overwrite the catalog with one row per column of the published models, and return it.

    Each row has the column's position, type, source column, test kinds, null count and description,
    plus its model's grain, row count and description. Each model is read once and none is rebuilt.
    """
    tables = read_models(warehouse, [model.name for model in models])

    def get_test_kinds(model: Model, column: str) -> str | None:
        kinds = {
            test.kind
            for test in tests
            if test.model == model.name and column in test.columns
        }
        return ",".join(sorted(kinds)) or None

    lineage_fields = [
        Field(name, name, description=COLUMN_DESCRIPTIONS[name]) for name in LINEAGE
    ]
    entries = [
        (
            model.name,
            field.name,
            position,
            tables[model.name].schema[field.name].dataType.simpleString(),
            field.source,
            ",".join(model.grain) or None,
            get_test_kinds(model, field.name),
            model.description,
            field.description,
        )
        for model in models
        for position, field in enumerate([*model.fields, *lineage_fields], 1)
    ]
    metadata = create_literal_df(warehouse.spark, entries, _DECLARED_METADATA_SCHEMA)
    counts = evaluate_measures(
        tables, (build_column_measure(entry[:2], _COUNTS) for entry in entries)
    )
    catalog = metadata.join(
        counts.withColumnRenamed("table_name", "model"), metadata.columns[:2]
    )
    columns = [*metadata.columns[:-2], *_COUNTS, *metadata.columns[-2:]]
    return warehouse.publish(CATALOG, catalog.select(columns))
