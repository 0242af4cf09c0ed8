"""Test each type of data quality check and data test against hand-computed results."""

from decimal import Decimal

import pytest

from tallyhouse.frames import create_literal_df
from tallyhouse.marketplace.checks import RAW_CHECKS
from tallyhouse.marketplace.models import DATA_TESTS
from tallyhouse.operators import checks, data_tests
from tallyhouse.operators.checks import Category, Check, ForeignKey, run_checks
from tallyhouse.operators.measures import CustomMeasure
from tests.support import collect_sorted_rows, create_string_df

RECONCILIATION = checks.build_reconciliation_check(
    "balance",
    "id",
    ("items", ["price", "freight"]),
    ("payments", ["paid"]),
    Decimal("0.01"),
)


def outcome(check, **tables):
    (row,) = collect_sorted_rows(
        run_checks(tables, [check]), "status", "affected_rows", "total_rows"
    )
    return row


def test_completeness_check_flags_nulls_and_blanks_but_not_tabs(spark):
    df = create_string_df(spark, k=[None, "", " ", "\u00a0", "\t", "a"])
    assert outcome(checks.build_completeness_check("t", "k"), t=df) == ("failed", 4, 6)
    assert outcome(checks.build_candidate_key_checks("t", "k")[0], t=df) == (
        "failed",
        4,
        6,
    )


def test_nulls_count_as_duplicate_keys_but_not_duplicate_values(spark):
    df = create_string_df(spark, k=["a", "a", "a", None, None])
    assert outcome(checks.unique("t", "k"), t=df) == ("failed", 3, 5)
    assert outcome(checks.build_duplicate_value_check("r", "t", "k"), t=df) == (
        "observed",
        2,
        3,
    )


def test_composite_keys_are_compared_column_by_column(spark):
    df = create_string_df(spark, a=["x", "xy", None, "x"], b=["yz", "z", "x", None])
    assert outcome(checks.unique("t", "a", "b"), t=df) == ("passed", 0, 4)


def test_foreign_key_check_compares_untrimmed_keys_and_ignores_duplicate_parents(spark):
    child_df = create_string_df(spark, k=["a", " a", "b", "", None])
    parent_df = create_string_df(spark, k=["a", "a", None])
    check = checks.build_foreign_key_check(ForeignKey("c", "k", "p"))
    assert outcome(check, c=child_df, p=parent_df) == ("failed", 2, 3)


def test_string_foreign_key_can_reference_numeric_key(spark):
    check = checks.build_foreign_key_check(ForeignKey("c", "k", "p", "id"))
    assert outcome(
        check, c=create_string_df(spark, k=["1", "x"]), p=spark.range(3)
    ) == ("failed", 1, 2)


def test_numeric_keys_of_different_types_match_by_value(spark):
    child_df = spark.range(2, 4).selectExpr("DOUBLE(id) AS id")
    check = checks.build_foreign_key_check(ForeignKey("c", "id", "p"))
    assert outcome(check, c=child_df, p=spark.range(3)) == ("failed", 1, 2)


def test_timestamp_order_check_skips_null_and_unparseable_timestamps(spark):
    end_times = ["2024-01-03", "2024-01-02 00:00", "2024-01-01", "soon", None]
    df = create_string_df(spark, a=["2024-01-02"] * 5, b=end_times)
    assert outcome(checks.build_timestamp_order_check("o", "t", "a", "b"), t=df) == (
        "failed",
        1,
        3,
    )


def test_non_negative_check_rounds_to_two_decimal_places(spark):
    df = create_string_df(
        spark, a=["-0.004", "-0.005", "x", None, "-1"], b=[*"1111", "-2"]
    )
    assert outcome(checks.non_negative("n", "t", "a", "b"), t=df) == ("failed", 2, 5)


def test_reconciliation_applies_one_cent_tolerance_and_skips_unmatched_keys(spark):
    items_df = create_string_df(
        spark,
        id=["cent", "two cents", "no freight", "unpaid", None],
        price=["10"] * 5,
        freight=["1", "1", None, "1", "1"],
    )
    payments_df = create_string_df(
        spark,
        id=["cent", "two cents", "no freight", "no items", None],
        paid=["11.01", "10.98", "99", "1", "1"],
    )
    assert outcome(RECONCILIATION, items=items_df, payments=payments_df) == (
        "observed",
        1,
        3,
    )


def test_reconciliation_sums_each_column_independently(spark):
    items_df = create_string_df(
        spark, id=["a", "a"], price=["10", "5"], freight=[None, "1"]
    )
    payments_df = create_string_df(spark, id=["a", "a"], paid=["8", "8"])
    assert outcome(RECONCILIATION, items=items_df, payments=payments_df) == (
        "observed",
        0,
        1,
    )


def test_check_statuses_on_empty_table(spark):
    suite = [
        checks.unique("t", "k"),
        checks.build_completeness_check("t", "k").observed(),
        checks.build_completeness_check("t", "absent"),
        checks.unique("absent", "k"),
    ]
    results_df = run_checks({"t": create_string_df(spark, k=[])}, suite)
    assert collect_sorted_rows(
        results_df, "status", "affected_rows", "total_rows", "affected_rate"
    ) == [
        ("observed", 0, 0, 0.0),
        ("passed", 0, 0, 0.0),
        ("skipped", None, None, None),
        ("skipped", None, None, None),
    ]


def test_suite_supports_custom_checks(spark):
    df = create_string_df(spark, **{"zip.code": ["01000", "1000", None]})
    row_check = checks.build_row_check(
        "five_digits",
        Category.VALIDITY,
        "A zip's length is five.",
        "t",
        ["zip.code"],
        fault="NOT `zip.code` RLIKE '^[0-9]{5}$'",
    )
    metric_exprs = ["sum(NULL) AS affected_rows", "count(*) AS total_rows"]
    measure = CustomMeasure(
        [("t", ["zip.code"])], lambda tables: tables["t"].selectExpr(*metric_exprs)
    )
    noop_check = Check("nothing", Category.GRAIN, "Finds nothing.", measure)
    assert outcome(row_check, t=df) == ("failed", 1, 3)
    assert outcome(noop_check, t=df) == ("passed", 0, 3)


def test_rejects_duplicate_check_names(spark):
    with pytest.raises(ValueError, match="t_k_unique"):
        run_checks({}, [checks.unique("t", "k")] * 2)


def test_standard_suites_are_complete():
    assert (len(RAW_CHECKS), sum(not check.enforced for check in RAW_CHECKS)) == (36, 6)
    assert len(set(DATA_TESTS)) == 44


@pytest.mark.parametrize(
    ("test", "violations"),
    [
        (data_tests.NotNull("c", ("k",)), [(None, 1), (None, 1)]),
        (data_tests.NonNegative("c", ("n",)), [("b", -1)]),
        (data_tests.Unique("c", ("k",)), [("a", 2)]),
        (data_tests.UniqueGrain("c", ("k", "n")), [(None, 1)]),
        (data_tests.AcceptedValues("c", ("k",), ("b", "it's")), [("", 1), ("a", 2)]),
        (data_tests.Relationship("c", ("k",), "p", "id"), [("", None), ("b", -1)]),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_data_test_failure_count_matches_violation_rows(spark, test, violations):
    rows = [("a", 0), ("a", 1), ("b", -1), ("", None), (None, 1), (None, 1)]
    models = {
        "c": create_literal_df(spark, rows, "k STRING, n INT"),
        "p": create_string_df(spark, id=["a", "a", None]),
    }
    assert collect_sorted_rows(test.violations(models)) == violations
    assert collect_sorted_rows(data_tests.run_tests(models, [test]), "failures") == [
        (len(violations),)
    ]
