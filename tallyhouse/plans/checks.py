"""Data quality checks on the raw tables. Each query returns one row per check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marketplace import checks as marketplace
from tallyhouse.marketplace.schema import KEYS
from tallyhouse.operators import checks
from tallyhouse.operators.checks import Check, ForeignKey, run_checks
from tallyhouse.sources.warehouse import read_raw, read_tables

TRADE_CHECKS = [
    *checks.build_candidate_key_checks("lineitem", "l_orderkey", "l_linenumber"),
    checks.build_foreign_key_check(
        ForeignKey("orders", "o_custkey", "customer", "c_custkey")
    ),
    checks.build_foreign_key_check(
        ForeignKey("orders", "o_orderkey", "lineitem", "l_orderkey")
    ).observed(),
    checks.non_negative("customer_non_negative_balance", "customer", "c_acctbal"),
]


def check_suite(
    spark: SparkSession, data_dir: str, suite: Sequence[Check] = marketplace.RAW_CHECKS
) -> DataFrame:
    """Run a suite (the 36 standard checks by default), skipping checks with missing columns."""
    required_tables = {table for check in suite for table, _ in check.measure.needs}
    return run_checks(read_raw(spark, data_dir, *required_tables), suite)


def check_candidate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table's candidate key is complete and unique."""
    return check_suite(spark, data_dir, marketplace.CANDIDATE_KEY_CHECKS).drop(
        "description"
    )


def check_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with incomplete keys in each keyed table, including reviews, without a shuffle."""
    suite = [
        checks.build_completeness_check(table, *key) for table, key in KEYS.items()
    ]
    return check_suite(spark, data_dir, suite).drop("description")


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows by key in each keyed table, including reviews."""
    suite = [checks.unique(table, *key) for table, key in KEYS.items()]
    return check_suite(spark, data_dir, suite).drop("description")


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows with no matching parent for each foreign key."""
    return check_suite(spark, data_dir, marketplace.ORPHAN_CHECKS).drop("description")


def check_timestamp_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with out-of-sequence timestamps at each step from purchase to delivery."""
    return check_suite(spark, data_dir, marketplace.TIMESTAMP_ORDER_CHECKS).drop(
        "description"
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item and payment rows with negative amounts."""
    return check_suite(spark, data_dir, marketplace.NON_NEGATIVE_CHECKS).drop(
        "description"
    )


def check_repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values in columns that analysts often treat as unique join keys."""
    return check_suite(spark, data_dir, marketplace.DUPLICATE_VALUE_CHECKS).drop(
        "description"
    )


def check_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders whose payments differ from their item and freight total by more than a cent."""
    return check_suite(spark, data_dir, [marketplace.RECONCILIATION_CHECK]).drop(
        "description"
    )


def check_custom_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cross-table event ordering checks, which are not part of the standard suite."""
    return check_suite(spark, data_dir, marketplace.CROSS_TABLE_CHECKS).drop(
        "description"
    )


def check_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the typed trade tables `customer`, `orders` and `lineitem`."""
    tables = read_tables(spark, data_dir, "customer", "orders", "lineitem")
    return run_checks(tables, TRADE_CHECKS).drop("description")
