"""Build the typed staging models.

Each `stg_` query publishes its model along with the rejected rows, and returns the published
model. With `strict`, a single rejected row fails the model and nothing is published.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import count_rows, create_literal_df, union_all
from tallyhouse.jobs import stage
from tallyhouse.jobs.catalog import write_catalog
from tallyhouse.jobs.replay import get_repair_outcomes, replay_rejects
from tallyhouse.marketplace.models import MODELS
from tallyhouse.operators.staging import Model
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse, read_raw

_SOURCES = [model.source for model in MODELS.values()]


def _publish_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    name: str,
    strict: bool = False,
) -> DataFrame:
    warehouse = Warehouse.at(spark, warehouse_dir)
    tables = read_raw(spark, data_dir, MODELS[name].source)
    stage.build_models(warehouse, [MODELS[name]], tables=tables, strict=strict)
    return stage.read_model(warehouse, name)


def stg_customers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage customers with a fixed schema. Zip prefixes stay strings to preserve leading zeros."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_customers")


def stg_sellers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage sellers with a fixed schema."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_sellers")


def stg_product_category_name_translation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the Portuguese-to-English lookup of product category names."""
    return _publish_model(
        spark, data_dir, warehouse_dir, "stg_product_category_name_translation"
    )


def stg_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage orders with their five time columns renamed and cast to wall-clock timestamps."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_orders", strict)


def stg_order_items(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage order items with a typed item number, shipping deadline, price and freight."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_order_items", strict)


def stg_order_payments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage payments with a typed sequence number, installment count and amount."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_order_payments", strict)


def stg_order_reviews(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage reviews with a typed score, request date and answer time. Comments are unchanged."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_order_reviews", strict)


def stg_products(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage products, casting numeric attributes and correcting misspelled column names."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_products", strict)


def stg_geolocation(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Stage geolocation records with numeric coordinates, without deduplicating."""
    return _publish_model(spark, data_dir, warehouse_dir, "stg_geolocation", strict)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid cell that causes a model to reject its row, with its source file."""
    models = [model for model in MODELS.values() if model.typed_fields]
    tables = read_raw(spark, data_dir, *(model.source for model in models))
    return union_all(model.bad_cells(tables[model.source]) for model in models)


def staging_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and test all models, and return each model's written row counts and test counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    stage.build_models(warehouse, tables=read_raw(spark, data_dir, *_SOURCES))
    test_counts = (
        stage.run_model_tests(warehouse)
        .groupBy("model")
        .agg(
            F.expr("INT(count(*)) AS test_count"),
            F.expr("INT(count_if(status = 'fail')) AS failed_tests"),
        )
    )
    return stage.count_written_rows(warehouse, list(MODELS)).join(test_counts, "model")


def staging_build_strict(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build all models in strict mode; return each one's status and row count or bad columns."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    try:
        stage.build_models(
            warehouse, tables=read_raw(spark, data_dir, *_SOURCES), strict=True
        )
        errors = {}
    except stage.StagingError as exc:
        errors = exc.errors
    published = stage.read_models(
        warehouse, [name for name in MODELS if name not in errors]
    )
    return create_literal_df(
        spark,
        [
            *(
                (name, "built", count, None)
                for name, count in count_rows(published).items()
            ),
            *(
                (name, "error", None, ",".join(error.columns))
                for name, error in errors.items()
            ),
        ],
        "model STRING, status STRING, published_rows BIGINT, bad_columns STRING",
    )


def staging_test_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 44 data tests and return their results. Only missing models are built."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    _build_missing_models(warehouse, data_dir, stage.ALL_MODELS)
    return stage.run_model_tests(warehouse)


def model_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the data dictionary of all models. Only missing models are built."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    _build_missing_models(warehouse, data_dir, stage.ALL_MODELS)
    return write_catalog(warehouse)


def rejected_rows_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Repair and replay rejected rows; return per-cell outcomes and updated model row counts."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    models = [model for model in MODELS.values() if model.typed_fields]
    _build_missing_models(warehouse, data_dir, models)

    def replay_model(model: Model) -> DataFrame:
        replay_rejects(warehouse, model)
        row_count = stage.read_model(warehouse, model.name).count()
        return get_repair_outcomes(warehouse, model).selectExpr(
            "*", f"{row_count}L AS model_rows"
        )

    return union_all(run_concurrently(spark, replay_model, models))


def _build_missing_models(
    warehouse: Warehouse, data_dir: str, models: Sequence[Model]
) -> None:
    published = warehouse.staged_models()
    if missing_models := [model for model in models if model.name not in published]:
        tables = read_raw(
            warehouse.spark, data_dir, *(model.source for model in missing_models)
        )
        stage.build_models(warehouse, missing_models, tables=tables)
