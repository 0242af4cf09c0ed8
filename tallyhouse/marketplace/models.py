"""The nine staging models of the marketplace and their 44 data tests."""

from tallyhouse.functions.parsing import DATE, TargetType
from tallyhouse.marketplace.glossary import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from tallyhouse.marketplace.schema import (
    COLUMNS,
    FUNNEL_SOURCES,
    KEYS,
    REQUIRED_FOREIGN_KEYS,
)
from tallyhouse.operators.data_tests import (
    AcceptedValues,
    DataTest,
    NonNegative,
    NotNull,
    Relationship,
    Unique,
    UniqueGrain,
)
from tallyhouse.operators.staging import Field, Model

# Raw columns that are renamed in staging.
_COLUMN_RENAMES = {
    "order_purchase_timestamp": "purchased_at",
    "order_approved_at": "approved_at",
    "order_delivered_carrier_date": "delivered_to_carrier_at",
    "order_delivered_customer_date": "delivered_to_customer_at",
    "order_estimated_delivery_date": "estimated_delivery_at",
    "shipping_limit_date": "shipping_limit_at",
    "review_creation_date": "review_request_date",
    "review_answer_timestamp": "review_answered_at",
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
    "product_photos_qty": "product_photo_count",
}
# The source provides a timestamp, but only the date part is meaningful.
_TYPE_OVERRIDES = {"review_creation_date": DATE}

# Accepted values in the source data.
ORDER_STATUSES = (
    "approved",
    "canceled",
    "created",
    "delivered",
    "invoiced",
    "processing",
    "shipped",
    "unavailable",
)
PAYMENT_TYPES = ("boleto", "credit_card", "debit_card", "not_defined", "voucher")
REVIEW_SCORES = (1, 2, 3, 4, 5)

# Columns that must not be null, besides each model's key.
_REQUIRED_COLUMNS = {
    "stg_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
    "stg_order_items": ("product_id", "seller_id"),
    "stg_order_payments": ("payment_type", "payment_installments", "payment_value"),
    "stg_order_reviews": ("review_score", "review_request_date", "review_answered_at"),
    "stg_orders": ("customer_id", "order_status"),
    "stg_product_category_name_translation": ("product_category_name_english",),
}


def _build_field(column: str, target_type: TargetType | None) -> Field:
    name = _COLUMN_RENAMES.get(column, column)
    return Field(
        name,
        column,
        _TYPE_OVERRIDES.get(column, target_type),
        COLUMN_DESCRIPTIONS[name],
    )


def _model(source: str) -> Model:
    fields = tuple(
        _build_field(column, target_type)
        for column, target_type in COLUMNS[source].items()
    )
    return Model(
        f"stg_{source}",
        source,
        fields,
        KEYS.get(source, ()),
        TABLE_DESCRIPTIONS[source],
    )


MODELS = {
    f"stg_{source}": _model(source)
    for source in COLUMNS
    if source not in FUNNEL_SOURCES
}

_MODEL_KEYS = {name: model.grain for name, model in MODELS.items()}

NOT_NULL_TESTS = [
    NotNull(model, (column,))
    for model, key in _MODEL_KEYS.items()
    for column in (*key, *_REQUIRED_COLUMNS.get(model, ()))
]
UNIQUE_TESTS = [
    Unique(model, key) for model, key in _MODEL_KEYS.items() if len(key) == 1
]
GRAIN_TESTS = [
    UniqueGrain(model, key) for model, key in _MODEL_KEYS.items() if len(key) > 1
]
RELATIONSHIP_TESTS = [
    Relationship(f"stg_{fk.child}", (fk.column,), f"stg_{fk.parent}", fk.column)
    for fk in REQUIRED_FOREIGN_KEYS
    if fk.child not in FUNNEL_SOURCES
]
ACCEPTED_VALUES_TESTS = [
    AcceptedValues("stg_orders", ("order_status",), ORDER_STATUSES),
    AcceptedValues("stg_order_payments", ("payment_type",), PAYMENT_TYPES),
    AcceptedValues("stg_order_reviews", ("review_score",), REVIEW_SCORES),
]
NON_NEGATIVE_TESTS = [
    NonNegative("stg_order_items", ("price", "freight_value")),
    NonNegative("stg_order_payments", ("payment_installments", "payment_value")),
]

DATA_TESTS: list[DataTest] = [
    *NOT_NULL_TESTS,
    *UNIQUE_TESTS,
    *GRAIN_TESTS,
    *RELATIONSHIP_TESTS,
    *ACCEPTED_VALUES_TESTS,
    *NON_NEGATIVE_TESTS,
]
