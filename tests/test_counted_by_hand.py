"""Test each query on a few synthetic rows against hand-computed results.

The rows cover edge cases: ties, nulls, blanks, duplicates and boundary values.
"""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.cli import main, get_named_queries
from tallyhouse.jobs.stage import read_model, read_rejects
from tallyhouse.marketplace.schema import COLUMNS
from tests.support import get_load_time, collect_sorted_rows, write_tables

# Day offset of the baseline's exclusive upper bound, midnight UTC on 1 July 2024.
CUTOFF = 181.875


def row(source: str, *values: str | None, day: float = 0, **fields: str | None) -> dict:
    """Build a raw row loaded on the given day. Positional values fill the leading columns."""
    return dict(
        zip(COLUMNS[source], values),
        **fields,
        _loaded_at=get_load_time(day),
        source=source,
    )


def file(path: str, source: str | None, text: str, day: float = 0) -> dict:
    record = {"file_path": path, "source_name": source, "file_text": text}
    return record | {"delivered_at": get_load_time(day), "source": "landed_files"}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        query: str, *rows: dict, where: str = "true", **options
    ) -> list[tuple]:
        tables = {record["source"]: [] for record in rows}
        for record in rows:
            tables[record["source"]].append(record)
        input_dir = write_tables(tmp_path / "tables", **tables)
        return collect_sorted_rows(
            get_named_queries()[query](spark, input_dir, **options).filter(where)
        )

    return run_query


def test_order_facts(run):
    assert run(
        "order_facts",
        row("orders", "a", "c", "created", "2024-01-01"),
        row("orders", "a", "c", "shipped", "2024-01-02 03:04", day=1),
        row("orders", "b", "C", None, "never"),
        row("customers", "c", "person", customer_state="SP"),
        row("order_items", "a", "1", price="10.00", freight_value="x"),
        row("order_items", "a", "1", price="9.00"),
        row("order_items", "a", "2", price="-1.005"),
        row("order_items", "unknown", "1", price="5"),
        row("order_payments", "a", "1", payment_value="3"),
        row("order_payments", "a", "2", payment_value="4"),
        *(row("order_reviews", score, "a", score) for score in "146"),
    ) == [
        ("a", "shipped", datetime(2024, 1, 2, 3, 4), "person", "SP", 2, 2, 3)
        + (Decimal("7.99"), None, 7, 2.5),
        ("b", None, None, None, None, 0, 0, 0, None, None, None, None),
    ]


def test_category_revenue_monthly(run):
    assert run(
        "category_revenue_monthly",
        row("orders", "a", order_purchase_timestamp="2024-01-31 23:59:59"),
        row("products", "p", "casa"),
        row("products", "q", "artes"),
        row("product_category_name_translation", "casa", "home"),
        row("product_category_name_translation", "artes", " "),
        *[row("order_items", "a", "1", "p", price="2.50")] * 2,
        row("order_items", "a", "2", "p", price="-1"),
        row("order_items", "a", "3", "q", price="free"),
        row("order_items", "lost", "1", "lost", price="4"),
    ) == [
        (None, "unknown", 1, 1, 4),
        (date(2024, 1, 1), "artes", 1, 1, 0),
        (date(2024, 1, 1), "home", 2, 1, 1.5),
    ]


def test_repeat_customers(run):
    customers = {
        "1": ("ann", "01"),
        "2": ("ann", "1"),
        "3": ("ann", " "),
        "4": ("bob", "2"),
    }
    customers |= {"5": (" ", "3"), "6": (" ", "3")}
    purchase_dates = {"1": "2024-03-01", "2": "2024-02-01", "3": "2024-02-30"}
    assert run(
        "repeat_customers",
        *(row("customers", key, *details) for key, details in customers.items()),
        *(row("orders", key, key, None, purchase_dates.get(key)) for key in "1234456"),
    ) == [("ann", 3, 2, datetime(2024, 2, 1), datetime(2024, 3, 1))]


def test_seller_attribution(run):
    origins = {"1": " Email", "2": "email", "3": "social", "4": None, "5": "social"}
    assert run(
        "seller_attribution",
        *(
            row("marketing_qualified_leads", key, origin=name)
            for key, name in origins.items()
        ),
        row("closed_deals", "no lead", "s", "2020-01-01"),
        row("closed_deals", "1", "s", "unreadable"),
        row("closed_deals", "3", "s", "2024-01-01"),
        row("closed_deals", "4", "s", "2024-01-01"),
        row("closed_deals", "5", "idle"),
        *[row("order_items", "a", "1", "p", "s", price="8")] * 2,
    ) == [
        ("email", 2, 1, 0, 0, 0),
        ("social", 2, 2, 2, 1, 8),
        ("unknown", 1, 1, 0, 0, 0),
    ]


def test_seller_delivery_performance(run):
    def make_order(order_id: str, shipped_at: str | None, delivered_at: str) -> dict:
        timestamps = "2024-01-02 23:00", None, shipped_at, delivered_at, "2024-01-05"
        return row("orders", order_id, "c", "delivered", *timestamps)

    assert run(
        "seller_delivery_performance",
        make_order("on the dot", "2024-01-03 12:00", "2024-01-05 23:59"),
        make_order("late", "2024-01-03 12:00:01", "2024-01-06 00:00"),
        make_order("backwards", None, "2024-01-01"),
        *(
            row("order_items", order_id, "1", "p", "s", "2024-01-03 12:00")
            for order_id in ("on the dot", "late", "backwards", "no order")
        ),
        row("order_items", "late", "2", "p", "s", "2024-02-01"),
        row("order_items", "backwards", "2", "p", "t"),
        row("order_items", "late", "3", "p", " "),
    ) == [("s", 3, 2, 1, 3, 1, 3.5), ("t", 1, 0, 0, 1, 0, None)]


def test_address_consistency(run):
    assert run(
        "address_consistency",
        row("geolocation", "01", None, None, "São Paulo", "SP"),
        row("geolocation", "01", None, None, "sao paulo ", "RJ"),
        row("geolocation", "01", None, None, "Arujá", " "),
        row("customers", "fine", "p", "01", " SÃO PAULO", "rj"),
        row("customers", "silent", "p", "01", " ", None),
        row("customers", "both wrong", "p", "01", "Rio", "SP"),
        row("customers", "short", "p", "1"),
        row("sellers", "city", "01", "Arujá", "RJ"),
        row("sellers", "blank", " "),
    ) == [
        ("customers", "both wrong", "01", "state_mismatch", "sao paulo", "rj"),
        ("customers", "short", "1", "unknown_zip", None, None),
        ("sellers", "blank", " ", "no_zip", None, None),
        ("sellers", "city", "01", "city_mismatch", "sao paulo", "rj"),
    ]


def test_snapshot_diff(run):
    assert run(
        "snapshot_diff",
        row("orders", "resent", "c"),
        row("orders", "resent", "c", day=200),
        row("orders", "edited", None, "created", day=CUTOFF - 1e-5),
        row("orders", "edited", "", "shipped", day=CUTOFF),
        row("products", "new", day=CUTOFF),
        row("customers", " ", day=200),
    ) == [
        ("orders", "edited", "changed", "customer_id,order_status"),
        ("products", "new", "added", None),
    ]


def test_order_status_history(run):
    loads = [(0, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (4, None), (5, "a")]
    assert run(
        "order_status_history",
        *(row("orders", "o", "c", status, day=day) for day, status in loads),
        row("orders", " ", "c", "a"),
    ) == [
        ("o", 1, "a", get_load_time(0), get_load_time(2)),
        ("o", 2, "b", get_load_time(2), get_load_time(3)),
        ("o", 3, None, get_load_time(3), get_load_time(5)),
        ("o", 4, "a", get_load_time(5), None),
    ]


def test_reconciliation_gaps(run):
    payments = {
        "a cent": "3.01",
        "two cents": "3.02",
        "twice": "6",
        "unread": "?",
        " ": "1",
        None: "1",
    }
    item_order_ids = ["a cent", "two cents", "twice", "twice", "unread", "unpaid"]
    assert run(
        "reconciliation_gaps",
        *(
            row("order_items", key, price="2", freight_value="1")
            for key in item_order_ids
        ),
        *(
            row("order_payments", key, payment_value=value)
            for key, value in payments.items()
        ),
    ) == [
        (" ", "payments_only", None, 1, None),
        ("two cents", "mismatch", 3, Decimal("3.02"), Decimal("-0.02")),
        ("unpaid", "items_only", 3, None, None),
        ("unread", "unknown", 3, None, None),
    ]


def test_load_lateness(run):
    won_dates = [
        "2024-01-11",
        "2024-01-08 00:01",
        "2024-01-07 23:59",
        "2023-12-31",
        "soon",
    ]
    assert run(
        "load_lateness",
        *(row("closed_deals", won_date=value, day=9) for value in won_dates),
        row(
            "orders",
            "o",
            "c",
            "s",
            "2024-01-30",
            "2024-01-01",
            None,
            "x",
            "2024-03-01",
            day=31,
        ),
        row("order_reviews"),
    ) == [
        ("closed_deals", date(2024, 1, 1), 5, 4, 2, 2, 10, 10),
        ("order_reviews", date(2024, 1, 1), 1, 0, 0, None, None, None),
        ("orders", date(2024, 2, 1), 1, 1, 0, 2, 2, 2),
    ]


def test_load_volume_anomalies(run):
    volumes = [4] * 28 + [2, 1, 0, 8, 9]
    rows = [
        row("orders", day=day)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    assert run("load_volume_anomalies", *rows, where="load_date >= '2024-01-28'") == [
        ("orders", date(2024, 1, 28), 4, None, "unknown"),
        ("orders", date(2024, 1, 29), 2, 4, "normal"),
        ("orders", date(2024, 1, 30), 1, 4, "low"),
        ("orders", date(2024, 1, 31), 0, 4, "missing"),
        ("orders", date(2024, 2, 1), 8, 4, "normal"),
        ("orders", date(2024, 2, 2), 9, 4, "high"),
    ]


def test_value_distribution_drift(run):
    assert run(
        "value_distribution_drift",
        *(row("orders", order_status=status) for status in ("a", "a", "a", None)),
        *(row("orders", order_status=status, day=CUTOFF) for status in ("a", "A")),
        row("customers", customer_state="SP"),
        where="earlier_rows > 0",
    ) == [
        ("customers", "customer_state", 1, 0, 0, 1, None),
        ("orders", "order_status", 4, 2, 1, 1, 0.5),
    ]


def test_lineage_defect_trace(run):
    assert run(
        "lineage_defect_trace",
        row(
            "order_items",
            "a",
            "1",
            price="\u00a01",
            freight_value=" ",
            _source_file="clean",
        ),
        row(
            "order_items",
            "a",
            " ",
            price="1,5",
            freight_value="x",
            _source_file="bad",
            day=2,
        ),
        row("order_items", None, "1", _source_file="bad"),
        row("geolocation", "01", "north"),
    ) == [
        ("order_items", "bad", 2, 2, 1, get_load_time(2)),
        ("order_items", "clean", 1, 0, 0, get_load_time(0)),
    ]


def test_value_pattern_profile(run):
    won_dates = ["2024-01-02T03:04", "2024-00-02T03:04", " 2024-01-02", "", None]
    assert run(
        "value_pattern_profile",
        *(row("closed_deals", won_date=value) for value in won_dates),
    ) == [
        ("closed_deals", "won_date", "", 1, 0, ""),
        ("closed_deals", "won_date", " 9-9-9", 1, 1, " 2024-01-02"),
        ("closed_deals", "won_date", "9-9-9A9:9", 2, 1, "2024-00-02T03:04"),
    ]


def test_duplicate_row_profile(run):
    sellers = [("copy", None)] * 2 + [
        ("clash", None),
        ("clash", ""),
        (" ", "1"),
        (" ", "2"),
    ]
    assert run(
        "duplicate_row_profile",
        *(row("sellers", *values, day=day) for day, values in enumerate(sellers)),
        *[row("geolocation")] * 3,
        where="table_name IN ('sellers', 'geolocation', 'orders')",
    ) == [
        ("geolocation", 3, 1, 2, None, None),
        ("orders", 0, 0, 0, 0, 0),
        ("sellers", 6, 5, 1, 2, 1),
    ]


def test_join_fanout_profile(run):
    assert run(
        "join_fanout_profile",
        *(row("orders", "o", key) for key in ("a", "a", "A", "A", "A", " ", None)),
        *(row("customers", key) for key in ("a", "a", "b", "c", " ", " ", " ")),
        where="child_table = 'orders'",
    ) == [("orders", "customer_id", "customers", 5, 2, 4, 2, 3, 2)]


def test_missing_pattern_profile(run):
    complete = row("sellers", "s", "1", "\t", "SP")
    incomplete = row("sellers", "s", None, " ", "SP")
    assert run("missing_pattern_profile", complete, incomplete, incomplete) == [
        ("sellers", "", 1),
        ("sellers", "seller_zip_code_prefix,seller_city", 2),
    ]


def test_orphan_repair_suggestions(run):
    assert run(
        "orphan_repair_suggestions",
        *(row("orders", "o", key) for key in ("ab", " AB", " AB", "Twin", "lost", " ")),
        *(row("customers", key) for key in ("ab", "ab", "twin", "TWIN", "")),
    ) == [("orders", "customer_id", "customers", " AB", "ab", 2)]


def test_dependency_profile(run):
    pairs = ["ax", "ax", "ay", "az", "bx", "b ", " x"]
    rows = [row("orders", *pair) for pair in pairs]
    assert run("dependency_profile", *rows, where="row_count > 0") == [
        ("orders", "order_id", "customer_id", 5, 2, 1, 2)
    ]


def test_resent_files(run):
    assert run(
        "resent_files",
        file("a late", "orders", "x\n", day=1),
        file("b", "orders", "x\n"),
        file("B", "orders", "x\n"),
        file("other ending", "orders", "x\r\n"),
        file("other source", "sellers", "x\n"),
        *(file(f"stray {number}", None, "x\n") for number in "12"),
        *(file(f"empty {number}", "orders", "") for number in "12"),
    ) == [("a late", "orders", "B", sha256("x\n")), ("b", "orders", "B", sha256("x\n"))]


def test_manifest_verification(run):
    before = {"same.csv": "x", "_ends.csv": "x\n", "old  name.csv": "", "LOUD.CSV": "1"}
    after = {"same.csv": "x", "_ends.csv": "x\r\n", "new.csv": "", "LOUD.CSV": "2"}
    special_char_files = {"a\\n\n\\\\b.csv": "1", " c\r\\n.csv": "2"}
    assert run(
        "manifest_verification",
        *(
            file(path, None, text)
            for path, text in (before | special_char_files).items()
        ),
        *(
            file(path, None, text) | {"source": "rescanned_files"}
            for path, text in (after | special_char_files).items()
        ),
    ) == [
        ("_ends.csv", "changed", sha256("x\n"), sha256("x\r\n")),
        ("new.csv", "added", None, sha256("")),
        ("old  name.csv", "removed", sha256(""), None),
    ]


def test_csv_header_drift(run):
    drifted_header = (
        "payment_sequential,order_id,payment_type,payment_installments,Payment_value"
    )
    assert run(
        "csv_header_drift",
        file("f", "order_payments", drifted_header),
        file("sound", "order_payments", "\ufeff" + ",".join(COLUMNS["order_payments"])),
        file("malformed", "orders", "a\n1,2"),
        file("not delivered", "sellers", "a"),
    ) == [
        ("f", "order_payments", "Payment_value", "added", None, 5),
        ("f", "order_payments", "order_id", "moved", 1, 2),
        ("f", "order_payments", "payment_sequential", "moved", 2, 1),
        ("f", "order_payments", "payment_value", "missing", 5, None),
    ]


def test_staging_rejects(run):
    assert run(
        "staging_rejects",
        *[
            row(
                "order_reviews",
                "r",
                "o",
                "\t5",
                review_creation_date="",
                _source_file="f",
            )
        ]
        * 2,
        row("order_items", None, "\u00a01", price="1,5", _source_file="g"),
    ) == [
        ("stg_order_items", "order_item_id", "INTEGER", "\u00a01", None, "g"),
        ("stg_order_items", "price", "DECIMAL(18,2)", "1,5", None, "g"),
        *[("stg_order_reviews", "review_creation_date", "DATE", "", "r", "f")] * 2,
    ]


def test_rejected_rows_replay(spark, run, warehouse):
    results = run(
        "rejected_rows_replay",
        row("order_items", "good", "1"),
        row(
            "order_items",
            "saved",
            " ",
            "p",
            "s",
            "31/01/2024 9:00",
            "$ 1,5",
            "2",
            day=3,
        ),
        row("order_items", "lost", "1", price="2,5", freight_value="1,000.00"),
        warehouse_dir=warehouse.root,
    )
    assert [(*result[1:3], *result[4:]) for result in results] == [
        ("freight_value", "lost", "1,000.00", "unrepaired", None, False, 2),
        ("order_item_id", "saved", " ", "nulled", None, True, 2),
        ("price", "lost", "2,5", "repaired", "2.5", False, 2),
        ("price", "saved", "$ 1,5", "repaired", "1.5", True, 2),
        (
            "shipping_limit_date",
            "saved",
            "31/01/2024 9:00",
            "repaired",
            "2024-01-31 9:00",
            True,
            2,
        ),
    ]
    assert main(["replay", warehouse.root, "--model", "stg_order_items"], spark) == 0
    staged_df = read_model(warehouse, "stg_order_items")
    assert collect_sorted_rows(
        staged_df, "order_id", "order_item_id", "price", "_loaded_at"
    ) == [
        ("good", 1, None, get_load_time(0)),
        ("saved", None, 1.5, get_load_time(3)),
    ]
    assert collect_sorted_rows(read_rejects(warehouse, "stg_order_items"), "price") == [
        ("2,5",)
    ]


def test_model_catalog(run):
    items = [row("order_items", *key) for key in [(" ", "1"), (None, "2"), ("a", "?")]]
    catalog = run("model_catalog", *items)
    entries = {entry[:2]: entry[2:9] for entry in catalog}
    grain = "order_id,order_item_id"
    tests = "not_null,relationships,unique_grain"

    assert len(catalog) == len(entries) == 70 and all(
        all(entry[9:]) for entry in catalog
    )
    assert entries["stg_order_items", "order_id"] == (
        1,
        "string",
        "order_id",
        grain,
        tests,
        2,
        1,
    )
    assert entries["stg_order_items", "shipping_limit_at"] == (
        (5, "timestamp_ntz", "shipping_limit_date", grain, None, 2, 2)
    )
    assert entries["stg_geolocation", "_loaded_at"] == (
        (7, "timestamp", "_loaded_at", None, None, 0, 0)
    )


def test_check_custom_rules(run):
    shipping_limits = [
        "2024-01-02",
        "2024-01-01 23:59",
        "2024-01-01 23:59",
        "2024-01-03",
        "never",
    ]
    assert run(
        "check_custom_rules",
        row("orders", "o", order_purchase_timestamp="2024-06-01"),
        row("orders", "o", order_purchase_timestamp="2024-01-02", day=1),
        *(
            row("order_items", "o", shipping_limit_date=limit)
            for limit in shipping_limits
        ),
        row("order_reviews", "r", "unknown", review_answer_timestamp="2020-01-01"),
        row("marketing_qualified_leads", "m", "2024-01-02 18:00"),
        row("closed_deals", "m", "s", "2024-01-02 09:00"),
    ) == [
        ("closed_deals_won_not_before_contact", "consistency", "passed", 0, 1, 0),
        ("order_items_limit_not_before_purchase", "consistency", "failed", 2, 4, 0.5),
        ("order_reviews_answer_not_before_purchase", "consistency", "passed", 0, 0, 0),
    ]


def test_check_regressions(run):
    assert run(
        "check_regressions",
        row("orders", "o", "c"),
        row("customers", "c", day=CUTOFF),
        *(row("sellers", key) for key in ("a", " ")),
        *(row("sellers", key, day=CUTOFF) for key in ("a", None)),
        where="check_name RLIKE '^sellers|references_customers'",
    ) == [
        (
            "orders_customer_id_references_customers",
            "failed",
            1,
            1,
            "passed",
            0,
            1,
            "better",
        ),
        ("sellers_seller_id_not_null", "failed", 1, 2, "failed", 2, 4, "same"),
        ("sellers_seller_id_unique", "passed", 0, 2, "failed", 1, 4, "worse"),
    ]


def test_audit_append(run):
    assert run(
        "audit_append",
        *(row("sellers", key) for key in ("a", None)),
        *(row("sellers", key, day=CUTOFF) for key in (" ", "")),
        row("products", "p", day=CUTOFF),
        where="table_name IN ('sellers', 'products') AND endswith(column_name, '_id')",
    ) == [
        (1, "products", "product_id", 0, 0, 0, None, None),
        (1, "sellers", "seller_id", 2, 1, 0, 0.5, None),
        (2, "products", "product_id", 1, 0, 0, 0, None),
        (2, "sellers", "seller_id", 4, 1, 2, 0.75, 0.5),
    ]
