"""Derive zip prefix locations and validate addresses against them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.text import normalize_name, if_populated, populated_sql
from tallyhouse.marketplace.places import (
    ZIP_PREFIX_COLUMN,
    filter_with_zip_prefix,
    get_valid_coordinates,
)
from tallyhouse.marketplace.schema import current
from tallyhouse.operators.groups import mode_sql, compute_distinct_medians
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.outliers import compute_trimmed_centroids
from tallyhouse.sources.warehouse import Warehouse, read_raw


def zip_locations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per zip prefix with the median of its distinct points and most common state.

    Unlike raw geolocation data, this table can be joined to customers and sellers without fan-out.
    """
    geolocation_df = read_raw(spark, data_dir, "geolocation")["geolocation"]
    prefixes_df = (
        filter_with_zip_prefix(geolocation_df)
        .groupBy(ZIP_PREFIX_COLUMN, if_populated("geolocation_state").alias("state"))
        .count()
        .groupBy(ZIP_PREFIX_COLUMN)
        .agg(
            F.sum("count").alias("observation_count"),
            F.expr(f"{mode_sql('state', 'count')} AS state"),
        )
    )
    medians_df = compute_distinct_medians(
        get_valid_coordinates(geolocation_df), ZIP_PREFIX_COLUMN, ["lat", "lng"]
    )
    locations_df = prefixes_df.join(medians_df, ZIP_PREFIX_COLUMN, "left").selectExpr(
        ZIP_PREFIX_COLUMN,
        "observation_count",
        "coalesce(distinct_rows, 0) AS point_count",
        "lat",
        "lng",
        "state",
    )
    return Warehouse.at(spark, warehouse_dir).publish("zip_locations", locations_df)


def geolocation_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of each zip prefix after iteratively removing outliers."""
    geolocation_df = read_raw(spark, data_dir, "geolocation")["geolocation"]
    return compute_trimmed_centroids(
        get_valid_coordinates(geolocation_df), ZIP_PREFIX_COLUMN, "lat", "lng"
    )


def address_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current customers and sellers whose address is inconsistent with the geolocation data.

    City and state are compared with the zip prefix's mode, ignoring case, accents and padding.
    """
    tables = read_raw(spark, data_dir, "customers", "sellers", "geolocation")
    addresses_df = union_all(
        _get_addresses(tables, entity) for entity in ("customer", "seller")
    )
    finding_sql = f"""CASE WHEN NOT {populated_sql(ZIP_PREFIX_COLUMN)} THEN 'no_zip'
        WHEN observed IS NULL THEN 'unknown_zip'
        WHEN state <> usual_state THEN 'state_mismatch'
        WHEN city <> usual_city THEN 'city_mismatch' END"""
    return (
        join_dimension(
            addresses_df,
            _get_most_common_place_names(tables["geolocation"]),
            ZIP_PREFIX_COLUMN,
        )
        .withColumns({"city": normalize_name("city"), "state": normalize_name("state")})
        .selectExpr(
            "table_name",
            "record_id",
            ZIP_PREFIX_COLUMN,
            f"{finding_sql} AS finding",
            "usual_city",
            "usual_state",
        )
        .filter("finding IS NOT NULL")
    )


def _get_addresses(tables: Tables, entity: str) -> DataFrame:
    table = f"{entity}s"
    addresses_df = current(
        tables,
        table,
        f"{entity}_{ZIP_PREFIX_COLUMN}",
        f"{entity}_city",
        f"{entity}_state",
    )
    return addresses_df.toDF(
        "record_id", ZIP_PREFIX_COLUMN, "city", "state"
    ).withColumn("table_name", F.lit(table))


def _get_most_common_place_names(geolocation_df: DataFrame) -> DataFrame:
    """Return the most common normalized city and state for each zip prefix.

    Spellings are aggregated first, so normalization runs per group rather than per row.
    """
    return (
        filter_with_zip_prefix(geolocation_df)
        .groupBy(ZIP_PREFIX_COLUMN, "geolocation_city", "geolocation_state")
        .count()
        .selectExpr(
            ZIP_PREFIX_COLUMN,
            "count",
            "stack(2, true, geolocation_city, false, geolocation_state) AS (is_city, name)",
        )
        .withColumn("name", normalize_name("name"))
        .groupBy(ZIP_PREFIX_COLUMN, "is_city", "name")
        .agg(F.sum("count").alias("count"))
        .groupBy(ZIP_PREFIX_COLUMN)
        .agg(
            F.expr("true AS observed"),
            F.expr(f"{mode_sql('name', 'count', 'is_city')} AS usual_city"),
            F.expr(f"{mode_sql('name', 'count', 'NOT is_city')} AS usual_state"),
        )
    )
