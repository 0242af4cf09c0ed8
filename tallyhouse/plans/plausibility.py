"""Imputation and anomaly detection beyond static rules, using models trained on earlier loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.frames import Tables
from tallyhouse.functions.lineage import LOADED_AT, loaded_before
from tallyhouse.functions.parsing import DECIMAL, INTEGER
from tallyhouse.functions.text import if_populated, is_populated
from tallyhouse.marketplace.places import ZIP_PREFIX_COLUMN, estimate_zip_centroids
from tallyhouse.marketplace.schema import BASELINE_END, COLUMNS, current
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.learning import (
    classify_gaussian_nb,
    classify_text_nb,
    predict_amount,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import read_raw

SUSPICIOUS_FREIGHT_FACTOR = 3
# Mismatch thresholds on P(negative): below the first for scores 1-2, above the second for 4-5.
MISMATCH_PROBABILITIES = (0.1, 0.9)

_PRODUCT_FEATURE_COLUMNS = [
    name for name, dtype in COLUMNS["products"].items() if dtype
]
_PRODUCT_DIMENSION_COLUMNS = [
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
_CUBIC_CM_PER_BILLED_KG = 6_000


def product_category_imputation(
    spark: SparkSession, data_dir: str, training_end: datetime = BASELINE_END
) -> DataFrame:
    """Predict a category from numeric features for each uncategorized or newly loaded product."""
    tables = read_raw(spark, data_dir, "products")
    products = materialize(
        current(
            tables,
            "products",
            "product_category_name",
            LOADED_AT,
            *_PRODUCT_FEATURE_COLUMNS,
        ).select(
            "product_id",
            if_populated("product_category_name").alias("known_category"),
            (is_populated("product_category_name") & loaded_before(training_end)).alias(
                "trains"
            ),
            *(
                F.expr(f"{_log_feature_sql(name)} AS {name}")
                for name in _PRODUCT_FEATURE_COLUMNS
            ),
        )
    )
    predictions = classify_gaussian_nb(
        products.filter("trains"),
        products.filter("NOT trains"),
        "known_category",
        _PRODUCT_FEATURE_COLUMNS,
    )
    return predictions.selectExpr(
        "product_id", "known_category", "prediction AS predicted_category", "confidence"
    )


def freight_anomaly_model(
    spark: SparkSession, data_dir: str, training_end: datetime = BASELINE_END
) -> DataFrame:
    """Flag newly loaded items charged over 3x the freight predicted from size and distance."""
    sources = (
        "order_items",
        "products",
        "orders",
        "customers",
        "sellers",
        "geolocation",
    )
    weight_sql = _softplus_sql("log_kg")
    features = {
        "weight": weight_sql,
        "bulk": _softplus_sql("log_billed_kg"),
        "distance": "ln(1 + degrees)",
        "weight_squared": f"pow({weight_sql}, 2)",
        "distance_squared": "pow(ln(1 + degrees), 2)",
        "weight_by_distance": f"{weight_sql} * ln(1 + degrees)",
    }
    shipments = materialize(
        _build_shipment_features(read_raw(spark, data_dir, *sources))
    ).withColumns({name: F.expr(sql) for name, sql in features.items()})
    is_training = loaded_before(training_end)
    predictions = predict_amount(
        shipments.filter(is_training),
        shipments.filter(~is_training),
        "freight_value",
        list(features),
    )
    return predictions.selectExpr(
        "order_id",
        "order_item_id",
        "freight_value",
        "prediction AS expected_freight",
        f"freight_value > {SUSPICIOUS_FREIGHT_FACTOR} * prediction AS suspicious",
    )


def review_score_mismatch(
    spark: SparkSession, data_dir: str, training_end: datetime = BASELINE_END
) -> DataFrame:
    """Flag newly loaded reviews whose comment sentiment contradicts their score (1, 2, 4 or 5)."""
    text_column = "review_comment_message"
    tables = read_raw(spark, data_dir, "order_reviews")
    reviews = materialize(
        current(tables, "order_reviews", "review_score", text_column, LOADED_AT)
        .withColumn("review_score", INTEGER.parse("review_score"))
        .filter(is_populated(text_column))
        .filter("review_score IN (1, 2, 4, 5)")
    )
    is_training = loaded_before(training_end)
    is_negative = "review_score <= 2"
    predictions = classify_text_nb(
        reviews.filter(is_training).selectExpr(
            f"{is_negative} AS negative", text_column
        ),
        reviews.filter(~is_training).drop(LOADED_AT),
        "negative",
        text_column,
    )
    low, high = MISMATCH_PROBABILITIES
    return predictions.selectExpr(
        "review_id",
        "order_id",
        "review_score",
        "probability AS negative_probability",
        f"IF({is_negative}, probability < {low}, probability > {high}) AS mismatch",
    )


def _log_feature_sql(name: str) -> str:
    """Return SQL for a product feature's natural log: overflow-safe, and null for values <= 0."""
    return f"ln({COLUMNS['products'][name].sql(name)})"


def _softplus_sql(log_sql: str) -> str:
    """Return SQL for a numerically stable softplus: ln(1 + x) from ln(x), without computing x."""
    return f"(greatest({log_sql}, 0) + log1p(exp(-abs({log_sql}))))"


def _build_shipment_features(tables: Tables) -> DataFrame:
    """Return current items with positive freight, plus `log_kg`, `log_billed_kg` and `degrees`."""
    centroids = estimate_zip_centroids(tables["geolocation"])

    def geocode(party: str) -> DataFrame:
        key = f"{party}_id"
        addresses = current(tables, f"{party}s", f"{party}_{ZIP_PREFIX_COLUMN}").toDF(
            key, ZIP_PREFIX_COLUMN
        )
        return join_dimension(addresses, centroids, ZIP_PREFIX_COLUMN).selectExpr(
            key, f"struct(lat, lng) AS {party}"
        )

    log_volume_sql = " + ".join(map(_log_feature_sql, _PRODUCT_DIMENSION_COLUMNS))
    product_sizes = current(
        tables, "products", "product_weight_g", *_PRODUCT_DIMENSION_COLUMNS
    ).selectExpr(
        "product_id",
        f"{_log_feature_sql('product_weight_g')} - ln(1000) AS log_kg",
        f"{log_volume_sql} - ln({_CUBIC_CM_PER_BILLED_KG}) AS log_billed_kg",
    )
    orders = join_dimension(
        current(tables, "orders", "customer_id"), geocode("customer"), "customer_id"
    )
    items = (
        current(
            tables, "order_items", "product_id", "seller_id", "freight_value", LOADED_AT
        )
        .withColumn("freight_value", DECIMAL.parse("freight_value"))
        .filter("freight_value > 0")
    )
    items = join_dimension(items, product_sizes, "product_id")
    items = join_dimension(items, geocode("seller"), "seller_id")
    return join_dimension(items, orders, "order_id").selectExpr(
        "order_id",
        "order_item_id",
        "freight_value",
        LOADED_AT,
        "log_kg",
        "log_billed_kg",
        "hypot(seller.lat - customer.lat, seller.lng - customer.lng) AS degrees",
    )
