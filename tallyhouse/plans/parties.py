"""Customer and seller analytics queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import TIMESTAMP, parse_money
from tallyhouse.functions.text import if_populated, is_populated, trim_spaces
from tallyhouse.marketplace.schema import FUNNEL_SOURCES, current
from tallyhouse.operators.components import cluster_members
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.warehouse import read_raw


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with multiple current orders, with zip counts and purchase date ranges."""
    tables = read_raw(spark, data_dir, "customers", "orders")
    order_stats = (
        current(tables, "orders", "customer_id", "order_purchase_timestamp")
        .withColumn("purchased_at", TIMESTAMP.parse("order_purchase_timestamp"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min("purchased_at").alias("first_purchased_at"),
            F.max("purchased_at").alias("last_purchased_at"),
        )
    )
    return (
        current(tables, "customers", "customer_unique_id", "customer_zip_code_prefix")
        .filter(is_populated("customer_unique_id"))
        .join(order_stats, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count_distinct(if_populated("customer_zip_code_prefix")).alias(
                "zip_count"
            ),
            F.min("first_purchased_at").alias("first_purchased_at"),
            F.max("last_purchased_at").alias("last_purchased_at"),
        )
        .filter("order_count >= 2")
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merged accounts by clustering `customer_unique_id` values linked by `customer_id`."""
    customers = read_raw(spark, data_dir, "customers")["customers"]
    id_pairs = customers.filter(is_populated("customer_unique_id")).select(
        "customer_unique_id", if_populated("customer_id").alias("customer_id")
    )
    return cluster_members(id_pairs, "customer_unique_id", via="customer_id")


def seller_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leads, closed deals and attributed seller revenue by marketing channel.

    A seller with multiple deals is attributed to the earliest one won, to avoid double counting.
    """
    tables = read_raw(spark, data_dir, "order_items", *FUNNEL_SOURCES)
    channel = F.when(is_populated("origin"), F.lower(trim_spaces("origin"))).otherwise(
        "unknown"
    )
    leads = current(tables, "marketing_qualified_leads", "origin").withColumn(
        "channel", channel
    )
    deals = current(tables, "closed_deals", "seller_id", "won_date").withColumns(
        {"won_at": TIMESTAMP.parse("won_date"), "won": F.lit(True)}
    )
    funnel = leads.join(deals, "mql_id", "left")
    sales = (
        current(tables, "order_items", "seller_id", "price")
        .groupBy("seller_id")
        .agg(F.count("*").alias("items"), F.sum(parse_money("price")).alias("sold"))
    )
    attributed_sellers = (
        funnel.filter(is_populated("seller_id"))
        .groupBy("seller_id")
        .agg(
            F.expr(
                "min(struct(won_at IS NULL, won_at, mql_id, channel)).channel AS channel"
            )
        )
        .join(sales, "seller_id", "left")
    )
    return (
        funnel.select("channel", "mql_id", "won")
        .unionByName(attributed_sellers, allowMissingColumns=True)
        .groupBy("channel")
        .agg(
            F.count("mql_id").alias("lead_count"),
            F.count("won").alias("deal_count"),
            F.count("seller_id").alias("credited_sellers"),
            F.count("items").alias("active_sellers"),
            F.expr("coalesce(sum(sold), 0) AS revenue"),
        )
    )


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's order count, late handoffs, late deliveries and median delivery days.

    An order's deadline is the earliest shipping limit among the seller's items in it. The median is
    exact and comes from a histogram of delivery days, which avoids sorting a skewed seller's rows.
    """
    tables = read_raw(spark, data_dir, "orders", "order_items")
    time_columns = {
        "purchased": "order_purchase_timestamp",
        "handed_over": "order_delivered_carrier_date",
        "delivered": "order_delivered_customer_date",
        "promised": "order_estimated_delivery_date",
    }
    orders = current(tables, "orders", *time_columns.values()).select(
        "order_id",
        *(TIMESTAMP.parse(column).alias(name) for name, column in time_columns.items()),
    )
    deadlines = (
        current(tables, "order_items", "seller_id", "shipping_limit_date")
        .filter(is_populated("seller_id"))
        .groupBy("order_id", "seller_id")
        .agg(F.min(TIMESTAMP.parse("shipping_limit_date")).alias("deadline"))
    )
    count_exprs = {
        "order_count": "count(*)",
        "timed_handoffs": "count(handed_over, deadline)",
        "late_handoffs": "count_if(handed_over > deadline)",
        "timed_deliveries": "count(delivered, promised)",
        "late_deliveries": "count_if(DATE(delivered) > DATE(promised))",
    }
    days_sql = "datediff(delivered, purchased)"
    frequency_sql = "IF(days IS NULL, 0, order_count)"
    is_median_bucket = "2 * reached >= timed AND 2 * (reached - order_count) <= timed"
    return (
        join_dimension(deadlines, orders, "order_id", "inner")
        .groupBy("seller_id", F.expr(f"IF({days_sql} >= 0, {days_sql}, NULL) AS days"))
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in count_exprs.items()))
        .selectExpr(
            "*",
            f"sum({frequency_sql}) OVER (PARTITION BY seller_id ORDER BY days) AS reached",
            f"sum({frequency_sql}) OVER (PARTITION BY seller_id) AS timed",
        )
        .groupBy("seller_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.expr(
                f"avg(days) FILTER (WHERE {is_median_bucket}) AS median_delivery_days"
            ),
        )
    )
