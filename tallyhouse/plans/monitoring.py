"""Load monitoring queries: lineage, volume, lateness, drift and incremental profiles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import union_all
from tallyhouse.functions.text import literal
from tallyhouse.jobs.summaries import monthly_column_profile, monthly_distinct_counts
from tallyhouse.marketplace.schema import (
    BASELINE_END,
    DELIVERY_SOURCES,
    KEYS,
    ORDER_LIFECYCLE,
    TYPED_COLUMNS,
)
from tallyhouse.operators import monitoring
from tallyhouse.operators.records import get_changes_since
from tallyhouse.sources.warehouse import Warehouse, read_raw, read_raw_for_columns

NIGHTLY_SOURCES = ("customers", *DELIVERY_SOURCES)
EVENT_TIMES = {
    "orders": ORDER_LIFECYCLE,
    "order_reviews": ["review_answer_timestamp"],
    "marketing_qualified_leads": ["first_contact_date"],
    "closed_deals": ["won_date"],
}
CATEGORICAL_COLUMNS = [
    ("orders", "order_status"),
    ("order_payments", "payment_type"),
    ("order_payments", "payment_installments"),
    ("order_reviews", "review_score"),
    ("customers", "customer_state"),
    ("products", "product_category_name"),
    ("marketing_qualified_leads", "origin"),
]
TRACKED_KEYS = [
    ("customers", "customer_unique_id"),
    ("order_items", "order_id"),
    ("order_items", "product_id"),
    ("order_items", "seller_id"),
]


def lineage_defect_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with missing keys or unparseable values per source file."""
    return monitoring.count_defects_by_file(
        read_raw(spark, data_dir, *KEYS), KEYS, TYPED_COLUMNS
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume anomalies in the nightly sources against the preceding four weeks."""
    return monitoring.detect_volume_anomalies(
        read_raw(spark, data_dir, *NIGHTLY_SOURCES)
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag in days from event time to load time, per source and month."""
    return monitoring.measure_lateness(
        read_raw(spark, data_dir, *EVENT_TIMES), EVENT_TIMES
    )


def value_distribution_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Measure each categorical column's distribution drift from the baseline."""
    tables = read_raw_for_columns(spark, data_dir, CATEGORICAL_COLUMNS)
    return monitoring.measure_drift(tables, CATEGORICAL_COLUMNS, baseline_end)


def snapshot_diff(
    spark: SparkSession, data_dir: str, baseline_end: datetime = BASELINE_END
) -> DataFrame:
    """Return the diff of customers, orders and products inserted or updated since the baseline."""
    tables = read_raw(spark, data_dir, "customers", "orders", "products")
    changes = {
        name: get_changes_since(tables[name], *KEYS[name], baseline_end)
        for name in tables
    }
    return union_all(
        df.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, df in changes.items()
    )


def incremental_column_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_end: datetime = BASELINE_END,
) -> DataFrame:
    """Build month-end column profiles by backfilling the baseline, then merging in later loads.

    Reruns with the same `warehouse_dir` read only new files, unless a reload replaced the old ones.
    """
    tables = read_raw(spark, data_dir, "orders", "order_items", "geolocation")
    profile = monthly_column_profile(Warehouse.at(spark, warehouse_dir))
    profile.backfill(tables, baseline_end)
    profile.follow(tables)
    return profile.read()


def cumulative_distinct_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers, orders, products and sellers, per load month and cumulatively.

    Reruns with the same `warehouse_dir` read only new files, unless a reload replaced the old ones.
    """
    counts = monthly_distinct_counts(Warehouse.at(spark, warehouse_dir), TRACKED_KEYS)
    counts.follow(read_raw_for_columns(spark, data_dir, TRACKED_KEYS))
    return counts.read()
