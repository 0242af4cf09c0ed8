"""Extract valid coordinates and zip prefix centroids from the geolocation table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import DOUBLE
from tallyhouse.functions.text import is_populated

ZIP_PREFIX_COLUMN = "zip_code_prefix"


def filter_with_zip_prefix(geolocation: DataFrame) -> DataFrame:
    """Return the rows that have a zip prefix, renaming that column to `zip_code_prefix`."""
    renamed = geolocation.withColumnRenamed(
        "geolocation_zip_code_prefix", ZIP_PREFIX_COLUMN
    )
    return renamed.filter(is_populated(ZIP_PREFIX_COLUMN))


def get_valid_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return `zip_code_prefix`, `lat` and `lng` for in-range coordinates, keeping duplicates."""
    lat = DOUBLE.sql("geolocation_lat")
    lng = DOUBLE.sql("geolocation_lng")
    return (
        filter_with_zip_prefix(geolocation)
        # The generator blocks predicate pushdown, which would make the filter parse the text again.
        .selectExpr(ZIP_PREFIX_COLUMN, f"stack(1, {lat}, {lng}) AS (lat, lng)").filter(
            "abs(lat) <= 90 AND abs(lng) <= 180"
        )
    )


def estimate_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Return each zip prefix's mean `lat` and `lng` within its densest one-degree grid cell.

    Like a median, this is robust to outliers, but it needs only sums. The sums use exact decimal
    arithmetic, so the result is deterministic.
    """
    mean_exprs = [
        f"DOUBLE(avg(CAST({axis} AS DECIMAL(7,4)))) AS {axis}"
        for axis in ("lat", "lng")
    ]
    return (
        get_valid_coordinates(geolocation)
        .groupBy(ZIP_PREFIX_COLUMN, F.floor("lat"), F.floor("lng"))
        .agg(F.expr(f"struct(count(*) AS points, {', '.join(mean_exprs)}) AS square"))
        .groupBy(ZIP_PREFIX_COLUMN)
        .agg(F.max("square").alias("square"))
        .selectExpr(ZIP_PREFIX_COLUMN, "square.lat", "square.lng")
    )
