"""Tests for publishing staging models. The unparseable values are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.jobs import stage
from tallyhouse.marketplace.models import MODELS
from tallyhouse.plans.staging import staging_test_suite, stg_orders
from tests.support import (
    FIRST_LOAD_TIME,
    create_raw_arrow_table,
    collect_sorted_rows,
    write_tables,
)

PAYMENTS = MODELS["stg_order_payments"]
SELLERS = MODELS["stg_sellers"]
VALID_PAYMENT = {
    "order_id": " a",
    "payment_sequential": "2.5",
    "payment_value": "-1.005",
}
INVALID_PAYMENT = {"order_id": "b", "payment_sequential": " ", "payment_value": "1,50"}


def raw(spark, **rows_by_table):
    return {
        name: spark.createDataFrame(create_raw_arrow_table(name, rows))
        for name, rows in rows_by_table.items()
    }


def test_cast_failure_rejects_row_instead_of_producing_null(spark, warehouse):
    tables = raw(
        spark, order_payments=[VALID_PAYMENT, VALID_PAYMENT, INVALID_PAYMENT, {}]
    )
    (build_result,) = stage.build_models(warehouse, [PAYMENTS], tables=tables)

    assert (
        build_result.source_rows,
        build_result.staged_rows,
        build_result.rejected_rows,
    ) == (4, 3, 1)
    assert collect_sorted_rows(
        stage.read_model(warehouse, PAYMENTS.name), *VALID_PAYMENT
    ) == [
        (None, None, None),
        (" a", 3, Decimal("-1.01")),
        (" a", 3, Decimal("-1.01")),
    ]
    reason = "payment_sequential is not INTEGER; payment_value is not DECIMAL(18,2)"
    assert collect_sorted_rows(stage.read_rejects(warehouse, PAYMENTS.name)) == [
        ("b", " ", None, None, "1,50", "order_payments.csv", FIRST_LOAD_TIME, reason)
    ]


def test_strict_failure_keeps_previous_version_and_builds_other_models(
    spark, warehouse
):
    stage.build_models(
        warehouse,
        [PAYMENTS],
        tables=raw(spark, order_payments=[VALID_PAYMENT]),
        strict=True,
    )
    tables = raw(
        spark,
        order_payments=[VALID_PAYMENT, VALID_PAYMENT, INVALID_PAYMENT],
        sellers=[{"seller_id": "s"}],
    )
    error_pattern = "stg_order_payments .* payment_sequential, payment_value"
    with pytest.raises(stage.StagingError, match=error_pattern) as exc_info:
        stage.build_models(warehouse, [PAYMENTS, SELLERS], tables=tables, strict=True)

    assert [model.name for model in exc_info.value.built] == [SELLERS.name]
    row_counts_df = stage.count_written_rows(warehouse, [PAYMENTS.name, SELLERS.name])
    assert collect_sorted_rows(row_counts_df) == [
        (PAYMENTS.name, 1, 1, 0),
        (SELLERS.name, 1, 1, 0),
    ]


def test_rebuild_overwrites_staged_and_rejected_rows(spark, warehouse):
    for rows in ([VALID_PAYMENT, INVALID_PAYMENT], [VALID_PAYMENT]):
        stage.build_models(
            warehouse, [PAYMENTS], tables=raw(spark, order_payments=rows)
        )
    row_counts_df = stage.count_written_rows(warehouse, [PAYMENTS.name])
    assert collect_sorted_rows(row_counts_df) == [(PAYMENTS.name, 1, 1, 0)]


def test_missing_source_columns_fail_model_build(spark, warehouse):
    payments_df = raw(spark, order_payments=[VALID_PAYMENT])["order_payments"].drop(
        "payment_type"
    )
    with pytest.raises(stage.StagingError) as exc_info:
        stage.build_models(
            warehouse, [PAYMENTS, SELLERS], tables={"order_payments": payments_df}
        )
    assert exc_info.value.errors[PAYMENTS.name].columns == ["payment_type"]
    assert "seller_id" in exc_info.value.errors[SELLERS.name].columns


def test_undeclared_columns_are_dropped(spark, warehouse):
    sellers_df = raw(spark, sellers=[{}])["sellers"].selectExpr("'x' AS note", "*")
    stage.build_models(warehouse, [SELLERS], tables={"sellers": sellers_df})
    assert stage.read_model(warehouse, SELLERS.name).columns == SELLERS.columns


def test_extreme_timestamps_can_be_stored(unusual_spark, tmp_path):
    timestamps = {
        "order_purchase_timestamp": "0202-10-10",
        "order_approved_at": "9999-12-31 23:59",
    }
    orders_df = stg_orders(unusual_spark, write_tables(tmp_path, orders=[timestamps]))
    assert collect_sorted_rows(orders_df, "purchased_at", "approved_at") == [
        (datetime(202, 10, 10), datetime(9999, 12, 31, 23, 59))
    ]


def test_staging_test_suite_does_not_rebuild_published_models(
    spark, warehouse, empty_dir
):
    stage.build_models(
        warehouse, [SELLERS], tables=raw(spark, sellers=[{"seller_id": "s"}] * 2)
    )
    failed_tests_df = staging_test_suite(spark, empty_dir, warehouse.root).filter(
        "status = 'fail'"
    )
    assert collect_sorted_rows(failed_tests_df, "model", "test_kind") == [
        ("stg_sellers", "unique")
    ]
    assert stage.run_model_tests(warehouse, [SELLERS]).count() == 2
