"""Reconcile each order's charges against its payments. Supports batch and streaming inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import money_sql
from tallyhouse.marketplace.checks import PAYMENT_TOLERANCE


def order_balances(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return `finding`, `item_value`, `payment_value` and `gap` per non-null order ID.

    All of an order's rows are included. The finding is `items_only`, `payments_only`, `unknown`
    (an amount is entirely null), `mismatch` or `balanced`. The two inputs are unioned and summed
    in a single aggregation rather than joined.
    """
    item_amounts = items.selectExpr(
        "order_id",
        "true AS is_item",
        f"{money_sql('price')} AS price",
        f"{money_sql('freight_value')} AS freight",
    )
    payment_amounts = payments.selectExpr(
        "order_id", "false AS is_item", f"{money_sql('payment_value')} AS paid"
    )
    gap_sql = "item_value - payment_value"
    finding_sql = f"""CASE WHEN NOT has_payments THEN 'items_only'
        WHEN NOT has_items THEN 'payments_only'
        WHEN {gap_sql} IS NULL THEN 'unknown'
        WHEN abs({gap_sql}) > {PAYMENT_TOLERANCE} THEN 'mismatch'
        ELSE 'balanced' END AS finding"""
    return (
        item_amounts.unionByName(payment_amounts, allowMissingColumns=True)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.bool_or("is_item").alias("has_items"),
            F.expr("bool_or(NOT is_item) AS has_payments"),
            F.expr("sum(price) + sum(freight) AS item_value"),
            F.sum("paid").alias("payment_value"),
        )
        .selectExpr(
            "order_id", finding_sql, "item_value", "payment_value", f"{gap_sql} AS gap"
        )
    )
