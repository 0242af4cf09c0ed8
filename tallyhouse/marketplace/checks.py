"""Data quality checks for the marketplace's raw tables."""

from decimal import Decimal
from itertools import pairwise

from tallyhouse.functions.parsing import DATE
from tallyhouse.marketplace.schema import (
    KEYS,
    OPTIONAL_FOREIGN_KEYS,
    ORDER_LIFECYCLE,
    REQUIRED_FOREIGN_KEYS,
)
from tallyhouse.operators import checks
from tallyhouse.operators.checks import ForeignKey

PAYMENT_TOLERANCE = Decimal("0.01")

# The grain of reviews is tested only after staging.
CANDIDATE_KEY_CHECKS = [
    check
    for table, key in KEYS.items()
    if table != "order_reviews"
    for check in checks.build_candidate_key_checks(table, *key)
]

ORPHAN_CHECKS = [
    *(checks.build_foreign_key_check(fk) for fk in REQUIRED_FOREIGN_KEYS),
    *(checks.build_foreign_key_check(fk).observed() for fk in OPTIONAL_FOREIGN_KEYS),
]

# One check name for each transition in the order lifecycle.
_LIFECYCLE_CHECK_NAMES = (
    "orders_approval_not_before_purchase",
    "orders_carrier_handoff_not_before_approval",
    "orders_customer_delivery_not_before_carrier_handoff",
)
TIMESTAMP_ORDER_CHECKS = [
    checks.build_timestamp_order_check(name, "orders", *step)
    for name, step in zip(
        _LIFECYCLE_CHECK_NAMES, pairwise(ORDER_LIFECYCLE), strict=True
    )
]

NON_NEGATIVE_CHECKS = [
    checks.non_negative(
        "order_items_non_negative_values", "order_items", "price", "freight_value"
    ),
    checks.non_negative(
        "order_payments_non_negative_value", "order_payments", "payment_value"
    ),
]

DUPLICATE_VALUE_CHECKS = [
    checks.build_duplicate_value_check(
        "orders_with_multiple_reviews", "order_reviews", "order_id"
    ),
    checks.build_duplicate_value_check(
        "closed_deals_with_repeated_sellers", "closed_deals", "seller_id"
    ),
    checks.build_duplicate_value_check(
        "customers_with_repeated_unique_ids", "customers", "customer_unique_id"
    ),
]

RECONCILIATION_CHECK = checks.build_reconciliation_check(
    "orders_item_and_payment_value_reconciliation",
    key="order_id",
    charged=("order_items", ["price", "freight_value"]),
    paid=("order_payments", ["payment_value"]),
    tolerance=PAYMENT_TOLERANCE,
)

RAW_CHECKS = [
    *CANDIDATE_KEY_CHECKS,
    *ORPHAN_CHECKS,
    *TIMESTAMP_ORDER_CHECKS,
    *NON_NEGATIVE_CHECKS,
    *DUPLICATE_VALUE_CHECKS,
    RECONCILIATION_CHECK,
]

# Excluded from the standard run because each requires a join.
CROSS_TABLE_CHECKS = [
    checks.build_not_before_parent_check(
        "order_items_limit_not_before_purchase",
        ForeignKey("order_items", "order_id", "orders"),
        child_time="shipping_limit_date",
        parent_time="order_purchase_timestamp",
    ),
    checks.build_not_before_parent_check(
        "order_reviews_answer_not_before_purchase",
        ForeignKey("order_reviews", "order_id", "orders"),
        child_time="review_answer_timestamp",
        parent_time="order_purchase_timestamp",
    ),
    checks.build_not_before_parent_check(
        "closed_deals_won_not_before_contact",
        ForeignKey("closed_deals", "mql_id", "marketing_qualified_leads"),
        child_time="won_date",
        parent_time="first_contact_date",
        parent_type=DATE,
    ),
]
