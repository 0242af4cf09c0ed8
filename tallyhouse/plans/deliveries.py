"""Validate, parse and load files delivered by upstream sources."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lineage import (
    LINEAGE,
    LOADED_AT,
    SOURCE_FILE,
    get_source_columns,
)
from tallyhouse.functions.text import literal
from tallyhouse.jobs.deliveries import (
    MERGED_ORDERS,
    SKIPPED_FILES,
    load_drops,
    merge_order_files,
)
from tallyhouse.jobs.manifest import (
    get_manifest_folder,
    verify_manifest,
    write_manifest,
)
from tallyhouse.marketplace.schema import COLUMNS, DELIVERY_SOURCES, current
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.landed import explode_records, parse_files, read_landed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse, read_raw, read_table

DELIVERED_REVIEWS = "delivered_reviews"


def source_manifest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the checksum manifest of all delivered CSV files and return its entries."""
    return write_manifest(
        Warehouse.at(spark, warehouse_dir), read_landed(spark, data_dir)
    )


def manifest_verification(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the manifest of delivered files, compare it with a rescan and publish the changes."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    write_manifest(warehouse, read_landed(spark, data_dir))
    rescanned_df = read_table(spark, data_dir, "rescanned_files")
    changes_df = verify_manifest(spark, get_manifest_folder(warehouse), rescanned_df)
    return warehouse.publish("manifest_changes", changes_df)


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's parse status, with column and record counts or a failure reason."""
    return parse_files(
        read_landed(spark, data_dir).filter("source_name IS NOT NULL")
    ).selectExpr(
        "file_path",
        "source_name",
        "status",
        "array_size(header) AS column_count",
        "BIGINT(array_size(records)) AS record_count",
        "IF(status = 'malformed', problem, NULL) AS reason",
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report `added`, `moved` or `missing` columns in each readable file versus its raw table."""
    tables = read_raw(spark, data_dir, *DELIVERY_SOURCES)
    expected_header_cases = " ".join(
        f"WHEN {literal(name)} THEN array({', '.join(map(literal, get_source_columns(df)))})"
        for name, df in tables.items()
    )
    change_sql = "CASE WHEN actual = 0 THEN 'missing' WHEN wanted = 0 THEN 'added' ELSE 'moved' END"
    return (
        parse_files(read_landed(spark, data_dir, *tables))
        .selectExpr("*", f"CASE source_name {expected_header_cases} END AS expected")
        .selectExpr("*", "explode(array_union(expected, header)) AS column_name")
        .selectExpr(
            "*",
            "INT(array_position(expected, column_name)) AS wanted",
            "INT(array_position(header, column_name)) AS actual",
        )
        .filter("wanted <> actual")
        .selectExpr(
            "file_path",
            "source_name",
            "column_name",
            f"{change_sql} AS change",
            "nullif(wanted, 0) AS expected_position",
            "nullif(actual, 0) AS actual_position",
        )
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that are exact duplicates of an earlier delivery for the same source.

    Files are hashed once, and only checksums are shuffled.
    """
    checksums_df = materialize(
        read_landed(spark, data_dir)
        .filter("source_name IS NOT NULL AND file_text <> ''")
        .selectExpr(
            "file_path", "source_name", "delivered_at", "sha2(file_text, 256) AS sha256"
        )
    )
    dedup_key = ["source_name", "sha256"]
    originals_df = (
        checksums_df.groupBy(dedup_key)
        .agg(
            F.expr("min(struct(delivered_at, file_path)).file_path AS original_path"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return (
        join_dimension(checksums_df, originals_df, dedup_key, "inner")
        .filter("file_path <> original_path")
        .select("file_path", "source_name", "original_path", "sha256")
    )


def csv_text_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the records of the delivered review files as raw strings, with lineage columns.

    Records are published to `delivered_reviews`. Unreadable review files are listed in
    `skipped_files` with their failure reason.
    """
    columns = list(COLUMNS["order_reviews"])
    parsed_df = parse_files(read_landed(spark, data_dir, "order_reviews"))
    records_df = explode_records(parsed_df, columns, "problem", keep_unreadable=True)
    with Warehouse.at(spark, warehouse_dir).store(
        DELIVERED_REVIEWS
    ).publishing() as draft:
        draft.write_split(
            records_df.withColumn(LOADED_AT, F.lit(datetime.now(UTC))),
            F.expr(f"IF(problem IS NULL, '{DELIVERED_REVIEWS}', '{SKIPPED_FILES}')"),
            {
                DELIVERED_REVIEWS: [*columns, *LINEAGE],
                SKIPPED_FILES: [SOURCE_FILE, "problem"],
            },
        )
    return draft.read(DELIVERED_REVIEWS)


def drop_load_atomic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each delivery atomically and return its load status."""
    return load_drops(Warehouse.at(spark, warehouse_dir), read_landed(spark, data_dir))


def landed_orders_merge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the delivered order files into the current orders and return the result."""
    _, *non_key_columns = COLUMNS["orders"]
    orders_df = current(read_raw(spark, data_dir, "orders"), "orders", *non_key_columns)
    warehouse = Warehouse.at(spark, warehouse_dir)
    return merge_order_files(warehouse, orders_df, read_landed(spark, data_dir)).read(
        MERGED_ORDERS
    )
