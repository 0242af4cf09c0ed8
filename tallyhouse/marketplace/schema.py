"""Expected schemas of the eleven source tables: columns, types, primary keys and foreign keys."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tallyhouse.frames import Tables
from tallyhouse.functions.lineage import LOADED_AT, SOURCE_FILE
from tallyhouse.functions.parsing import (
    BOOLEAN,
    DATE,
    DECIMAL,
    DOUBLE,
    INTEGER,
    TIMESTAMP,
    TargetType,
)
from tallyhouse.operators.checks import ForeignKey
from tallyhouse.operators.records import get_latest_records
from tallyhouse.sources.csv_files import CsvSource

TEXT = None

# Each source's columns in file order, mapped to their target types.
COLUMNS: dict[str, dict[str, TargetType | None]] = {
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "geolocation": {
        "geolocation_zip_code_prefix": TEXT,
        "geolocation_lat": DOUBLE,
        "geolocation_lng": DOUBLE,
        "geolocation_city": TEXT,
        "geolocation_state": TEXT,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIMESTAMP,
        "price": DECIMAL,
        "freight_value": DECIMAL,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": DECIMAL,
    },
    "order_reviews": {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIMESTAMP,
        "review_answer_timestamp": TIMESTAMP,
    },
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": DOUBLE,
        "product_length_cm": DOUBLE,
        "product_height_cm": DOUBLE,
        "product_width_cm": DOUBLE,
    },
    "sellers": {
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    "product_category_name_translation": {
        "product_category_name": TEXT,
        "product_category_name_english": TEXT,
    },
    "closed_deals": {
        "mql_id": TEXT,
        "seller_id": TEXT,
        "won_date": TIMESTAMP,
        "business_segment": TEXT,
        "has_company": BOOLEAN,
        "has_gtin": BOOLEAN,
        "declared_product_catalog_size": INTEGER,
        "declared_monthly_revenue": DECIMAL,
    },
    "marketing_qualified_leads": {
        "mql_id": TEXT,
        "first_contact_date": DATE,
        "landing_page_id": TEXT,
        "origin": TEXT,
    },
}

TYPED_COLUMNS = {
    (table, column): target_type
    for table, columns in COLUMNS.items()
    for column, target_type in columns.items()
    if target_type
}

# Geolocation has no primary key: its rows are observations and may contain duplicates.
KEYS = {
    "customers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id", "order_id"),
    "orders": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "product_category_name_translation": ("product_category_name",),
    "closed_deals": ("mql_id",),
    "marketing_qualified_leads": ("mql_id",),
}

REQUIRED_FOREIGN_KEYS = [
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("order_items", "order_id", "orders"),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_items", "seller_id", "sellers"),
    ForeignKey("order_payments", "order_id", "orders"),
    ForeignKey("order_reviews", "order_id", "orders"),
    ForeignKey("closed_deals", "mql_id", "marketing_qualified_leads"),
]
# A category may lack a translation, and a seller with a closed deal may have no sales.
OPTIONAL_FOREIGN_KEYS = [
    ForeignKey(
        "products", "product_category_name", "product_category_name_translation"
    ),
    ForeignKey("closed_deals", "seller_id", "sellers"),
]
FOREIGN_KEYS = [*REQUIRED_FOREIGN_KEYS, *OPTIONAL_FOREIGN_KEYS]

# Order lifecycle timestamp columns, in chronological order.
ORDER_LIFECYCLE = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)
ORDER_CHILD_TABLES = ("order_items", "order_payments", "order_reviews")
DELIVERY_SOURCES = (*ORDER_CHILD_TABLES, "orders")
FUNNEL_SOURCES = ("closed_deals", "marketing_qualified_leads")

# By default, loads before this timestamp form the comparison baseline and the training period.
BASELINE_END = datetime(2024, 7, 1, tzinfo=UTC)


def get_source_stem(table: str) -> str:
    """Return a table's path stem under the source directory: `<stem>.csv` or a CSV directory."""
    return f"{'seller-funnel' if table in FUNNEL_SOURCES else 'ecommerce'}/{table}"


def _build_csv_source(table: str) -> CsvSource:
    stem = get_source_stem(table)
    export_glob = f"{stem.removesuffix(table)}*_{table}_dataset.csv"
    return CsvSource(
        table, (f"{stem}.csv", f"{stem}/*.csv", export_glob), one_place=True
    )


SOURCES = [_build_csv_source(table) for table in COLUMNS]


def get_raw_schema(table: str) -> str:
    """Return the DDL schema of a raw table: string columns followed by lineage columns."""
    string_fields = ", ".join(
        f"{name} STRING" for name in (*COLUMNS[table], SOURCE_FILE)
    )
    return f"{string_fields}, {LOADED_AT} TIMESTAMP_LTZ"


def current(tables: Tables, table: str, *columns: str) -> DataFrame:
    """Return the latest record per key of a raw table, selecting the key and the given columns."""
    return get_latest_records(tables[table], KEYS[table], columns)
