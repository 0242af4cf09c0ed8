"""Split orders and their items, payments and reviews into trusted and quarantined tables."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import Tables, union_all
from tallyhouse.functions.parsing import TIMESTAMP
from tallyhouse.functions.text import literal, populated_sql
from tallyhouse.marketplace.schema import KEYS, ORDER_CHILD_TABLES, ORDER_LIFECYCLE
from tallyhouse.operators.checks import any_negative_sql
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.records import get_latest_records
from tallyhouse.session import run_concurrently
from tallyhouse.sources.snapshots import PendingSnapshot, Snapshot
from tallyhouse.sources.warehouse import Warehouse

ORDER_QUARANTINE = "order_quarantine"
FLAGS = (
    "unknown_customer",
    "times_reversed",
    "unknown_item_reference",
    "negative_value",
)
REASONS = "_reasons"


def quarantine_orders(warehouse: Warehouse, tables: Tables) -> Snapshot:
    """Publish `trusted_<table>` and `quarantined_<table>` for current orders and their child rows.

    An order and all its child rows are quarantined if any of `FLAGS` applies to it. Orphaned child
    rows are also quarantined, so each row is written to exactly one output. Quarantined rows
    include a `_reasons` column.
    """
    reasons_sql = ", ".join(f"IF({flag}, {literal(flag)}, NULL)" for flag in FLAGS)
    flagged_df = flag_orders(tables).selectExpr(
        "*", f"concat_ws(',', {reasons_sql}) AS {REASONS}"
    )
    with warehouse.store(ORDER_QUARANTINE).publishing() as snapshot:
        _write_trusted_and_quarantined(snapshot, "orders", flagged_df)
        order_reasons_df = (
            read_trusted_and_quarantined(snapshot, "orders")
            .select("order_id", REASONS)
            .fillna({REASONS: ""})
        )

        def split_child_table(table_name: str) -> None:
            child_df = join_dimension(tables[table_name], order_reasons_df, "order_id")
            _write_trusted_and_quarantined(
                snapshot, table_name, child_df.fillna({REASONS: "no_current_order"})
            )

        run_concurrently(warehouse.spark, split_child_table, ORDER_CHILD_TABLES)
    return snapshot


def read_trusted_and_quarantined(snapshot: Snapshot, table_name: str) -> DataFrame:
    """Union a table's trusted and quarantined rows. Trusted rows have null `_reasons`."""
    dfs = [
        snapshot.read(f"trusted_{table_name}"),
        snapshot.read(f"quarantined_{table_name}"),
    ]
    return union_all(dfs, allow_missing=True)


def flag_orders(tables: Tables) -> DataFrame:
    """Return the latest record per order with non-null `child_rows` count and `FLAGS` columns."""
    items_df = _flag_orphans(tables["order_items"], tables, "products")
    child_dfs = [
        _flag_orphans(items_df, tables, "sellers").selectExpr(
            "order_id",
            "not_in_products OR not_in_sellers AS unknown",
            f"{any_negative_sql('price', 'freight_value')} AS negative",
        ),
        tables["order_payments"].selectExpr(
            "order_id", f"{any_negative_sql('payment_value')} AS negative"
        ),
        tables["order_reviews"].selectExpr("order_id"),
    ]
    child_summary_df = (
        union_all(child_dfs, allow_missing=True)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("children"),
            F.bool_or("unknown").alias("unknown"),
            F.bool_or("negative").alias("negative"),
        )
    )
    orders_df = get_latest_records(tables["orders"], KEYS["orders"])
    out_of_sequence_conditions = [
        f"{TIMESTAMP.sql(later)} < {TIMESTAMP.sql(earlier)}"
        for earlier, later in pairwise(ORDER_LIFECYCLE)
    ]
    return _flag_orphans(
        orders_df.join(child_summary_df, "order_id", "left"), tables, "customers"
    ).selectExpr(
        *orders_df.columns,
        "nvl(children, 0) AS child_rows",
        "not_in_customers AS unknown_customer",
        f"({' OR '.join(out_of_sequence_conditions)}) IS TRUE AS times_reversed",
        "unknown IS TRUE AS unknown_item_reference",
        "negative IS TRUE AS negative_value",
    )


def _flag_orphans(df: DataFrame, tables: Tables, parent_table: str) -> DataFrame:
    """Add `not_in_<parent_table>`, true when a populated foreign key has no matching parent row."""
    (join_key,) = KEYS[parent_table]
    parent_keys_df = (
        tables[parent_table]
        .select(join_key)
        .distinct()
        .selectExpr(join_key, "true AS _known")
    )
    return join_dimension(df, parent_keys_df, join_key).selectExpr(
        "* EXCEPT (_known)",
        f"_known IS NULL AND {populated_sql(join_key)} AS not_in_{parent_table}",
    )


def _write_trusted_and_quarantined(
    snapshot: PendingSnapshot, table_name: str, df: DataFrame
) -> None:
    trusted_table = f"trusted_{table_name}"
    quarantined_table = f"quarantined_{table_name}"
    columns = [column for column in df.columns if column != REASONS]
    target_table = F.expr(
        f"IF({REASONS} = '', '{trusted_table}', '{quarantined_table}')"
    )
    snapshot.write_split(
        df,
        target_table,
        {trusted_table: columns, quarantined_table: [*columns, REASONS]},
    )
