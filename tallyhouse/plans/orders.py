"""Order, payment and revenue queries whose joins neither fan out nor drop rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import INTEGER, TIMESTAMP, parse_money
from tallyhouse.functions.text import if_populated
from tallyhouse.jobs.quarantine import (
    FLAGS,
    REASONS,
    read_trusted_and_quarantined,
    quarantine_orders,
)
from tallyhouse.marketplace.balances import order_balances
from tallyhouse.marketplace.schema import KEYS, ORDER_CHILD_TABLES, current
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.records import build_scd2_history
from tallyhouse.sources.warehouse import Warehouse, read_raw


def reconciliation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment and item totals differ, or that have only one of the two."""
    tables = read_raw(spark, data_dir, "order_items", "order_payments")
    balances = order_balances(tables["order_items"], tables["order_payments"])
    return balances.filter("finding <> 'balanced'")


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each order's status, derived from successive loads."""
    orders = read_raw(spark, data_dir, "orders")["orders"]
    history = build_scd2_history(orders, KEYS["orders"], "order_status")
    return Warehouse.at(spark, warehouse_dir).publish("order_status_history", history)


def order_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish trusted and quarantined orders with their child rows; return each order's flags."""
    sources = ("orders", "customers", "products", "sellers", *ORDER_CHILD_TABLES)
    split = quarantine_orders(
        Warehouse.at(spark, warehouse_dir), read_raw(spark, data_dir, *sources)
    )
    return read_trusted_and_quarantined(split, "orders").selectExpr(
        "order_id", "child_rows", *FLAGS, f"{REASONS} IS NULL AS trusted"
    )


def order_facts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish one row per current order with its customer and its item, payment and review totals.

    Each child table is pre-aggregated to order grain. The four inputs are then co-partitioned,
    so joining them needs no further shuffle.
    """
    tables = read_raw(spark, data_dir, "orders", "customers", *ORDER_CHILD_TABLES)
    item_totals = (
        current(tables, "order_items", "price", "freight_value")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(parse_money("price")).alias("price_total"),
            F.sum(parse_money("freight_value")).alias("freight_total"),
        )
    )
    payment_totals = (
        current(tables, "order_payments", "payment_value")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_count"),
            F.sum(parse_money("payment_value")).alias("payment_total"),
        )
    )
    review_totals = (
        current(tables, "order_reviews", "review_score")
        .withColumn("score", INTEGER.parse("review_score"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.expr(
                "avg(score) FILTER (WHERE score BETWEEN 1 AND 5) AS mean_review_score"
            ),
        )
    )
    orders = current(
        tables, "orders", "customer_id", "order_status", "order_purchase_timestamp"
    )
    for totals in (item_totals, payment_totals, review_totals):
        orders = orders.join(totals, "order_id", "left")
    customers = current(tables, "customers", "customer_unique_id", "customer_state")
    facts = join_dimension(orders, customers, "customer_id").selectExpr(
        "order_id",
        "order_status",
        f"{TIMESTAMP.sql('order_purchase_timestamp')} AS purchased_at",
        "customer_unique_id",
        "customer_state",
        "coalesce(item_count, 0) AS item_count",
        "coalesce(payment_count, 0) AS payment_count",
        "coalesce(review_count, 0) AS review_count",
        "price_total",
        "freight_total",
        "payment_total",
        "mean_review_score",
    )
    return Warehouse.at(spark, warehouse_dir).publish("order_facts", facts)


def category_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by purchase month and English category name.

    No items are dropped: orphan items get a null month, and items without a translation fall back
    to their Portuguese category, or to `unknown` if that is missing too.
    """
    translation_table = "product_category_name_translation"
    tables = read_raw(
        spark, data_dir, "order_items", "orders", "products", translation_table
    )
    category_columns = ["product_category_name_english", "product_category_name"]
    categories = join_dimension(
        current(tables, "products", "product_category_name"),
        current(tables, translation_table, "product_category_name_english"),
        "product_category_name",
    ).select(
        "product_id", F.coalesce(*map(if_populated, category_columns)).alias("category")
    )
    order_months = current(tables, "orders", "order_purchase_timestamp").select(
        "order_id",
        F.trunc(TIMESTAMP.parse("order_purchase_timestamp"), "month").alias(
            "purchase_month"
        ),
    )
    items = current(tables, "order_items", "product_id", "price")
    order_category_totals = (
        join_dimension(items, categories, "product_id")
        .fillna({"category": "unknown"})
        .groupBy("order_id", "category")
        .agg(F.count("*").alias("items"), F.sum(parse_money("price")).alias("revenue"))
    )
    return (
        join_dimension(order_category_totals, order_months, "order_id")
        .groupBy("purchase_month", "category")
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("order_count"),
            F.expr("coalesce(sum(revenue), 0) AS revenue"),
        )
    )
