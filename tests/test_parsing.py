"""Tests comparing parsing with pure Python reference implementations on synthetic edge cases."""

import math
import re
import sys
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.lineage import loaded_before
from tallyhouse.functions.parsing import (
    BOOLEAN,
    DATE,
    DECIMAL,
    DOUBLE,
    INTEGER,
    TIMESTAMP,
    decimal_places_sql,
)
from tallyhouse.functions.text import (
    SPACE_SEPARATORS,
    normalize_name,
    is_populated,
    literal,
    shape,
)
from tests.support import create_string_df

WHITESPACE = " \t\r\n"

EXPECTED_PARSED_VALUES = {
    INTEGER: {
        "007": 7,
        "12.0": 12,
        "1e3": 1000,
        "2.5": 3,
        "-2.5": -3,
        "+.5": 1,
        "5.": 5,
        "\t9\r\n": 9,
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        "0e99": 0,
        "1e-999999999": 0,
    },
    DECIMAL: {
        "1.005": Decimal("1.01"),
        "-0.004": Decimal("0.00"),
        "-0.005": Decimal("-0.01"),
        "15e-1": Decimal("1.50"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
    },
    DOUBLE: {"-1.25e+01": -12.5, " 3 ": 3.0, "1e-400": 0.0},
    BOOLEAN: {
        "TRUE": True,
        " y ": True,
        "1": True,
        "No": False,
        "f": False,
        "0": False,
    },
    DATE: {
        "2024/2/9": date(2024, 2, 9),
        "2024-02-29T23:59:59-11:00": date(2024, 2, 29),
    },
    TIMESTAMP: {
        "2024-1-2 3:4": datetime(2024, 1, 2, 3, 4),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-02T03:04:05.1234569+99:00": datetime(2024, 1, 2, 3, 4, 5, 123456),
        "0001-01-01": datetime(1, 1, 1),
    },
}
OVERFLOW_INPUTS = [
    "9999999999999999.995",
    "1e999999999",
    "1e2147483647",
    "1e999999999999",
]
INVALID_INPUTS = {
    INTEGER: [*OVERFLOW_INPUTS, "2147483647.5", "1_000", "0x1F", "٣", " 4", ".", ""],
    DECIMAL: [*OVERFLOW_INPUTS, "1,50", "$ 1", "nan", "1e", "- 1", " "],
    DOUBLE: ["1e400", "inf", "NaN", "1.5d", "1.5f", "0x1p3"],
    BOOLEAN: ["1.0", "on", "yeſ", "2"],
    DATE: ["2024", "2024-02", "2023-02-29", "2024-01-02 junk", "2024-01-02 25:00"],
    TIMESTAMP: [
        "0000-01-01",
        "02/01/2024",
        "2024-01/02",
        "2024-01-02 03",
        "2024-01-02 24:00:00",
        "2024-01-02 03:04:60",
        "2024-01-02 03:04Z",
        "epoch",
    ],
}


def evaluate_expression(spark, values, expression):
    return [
        row[0]
        for row in create_string_df(spark, text=values).select(expression).collect()
    ]


def reference_parse_number(text: str) -> Decimal | None:
    text = text.strip(WHITESPACE)
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return Decimal(text) if is_number else None


def reference_parse_rounded(
    text: str, step: str, min_value: Decimal, max_value: Decimal
) -> Decimal | None:
    number = reference_parse_number(text)
    if number is None or not -(10**20) < number < 10**20:
        return None
    rounded = number.quantize(Decimal(step), ROUND_HALF_UP)
    return rounded if min_value <= rounded <= max_value else None


def plain_timestamp(text: str) -> datetime | None:
    text = re.sub(r"(:\d+:[\d.]+)(Z|[+-]\d\d:\d\d)\Z", r"\1", text.strip(WHITESPACE))
    text = re.sub(r"(\.\d{6})\d+\Z", r"\1", text).replace("T", " ")
    for date_format in ("%Y-%m-%d", "%Y/%m/%d"):
        for time_format in ("", " %H:%M", " %H:%M:%S", " %H:%M:%S.%f"):
            try:
                return datetime.strptime(text, date_format + time_format)
            except ValueError:
                continue
    return None


@pytest.mark.parametrize("session", ["spark", "unusual_spark"])
@pytest.mark.parametrize(
    "target", EXPECTED_PARSED_VALUES, ids=lambda target: target.name
)
def test_parses_valid_inputs_and_returns_null_for_invalid(request, session, target):
    examples = EXPECTED_PARSED_VALUES[target] | dict.fromkeys(
        [None, *INVALID_INPUTS[target]]
    )
    parsed = evaluate_expression(
        request.getfixturevalue(session), list(examples), target.parse("text")
    )
    assert dict(zip(examples, parsed, strict=True)) == examples


NUMBER_LIKE_STRINGS = st.from_regex(
    r"[ \t]?[+-]?[0-9]{0,18}[.,]?[0459]{0,4}([eE][+-]?[0-9]{0,3})?[\n d]?",
    fullmatch=True,
)
TIMESTAMP_LIKE_STRINGS = st.from_regex(
    r" ?[012][09]2[34][-/][01]?[0-9][-/][0-3]?[0-9]"
    r"([ T][0-2]?[0-9](:[0-6]?[0-9]){0,2}(\.[0-9]{0,8})?(Z|[+-]03:00)?)?\n?",
    fullmatch=True,
)


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=50, max_size=50))
def test_numeric_parsing_matches_reference(spark, values):
    max_decimal = Decimal("9999999999999999.99")
    numbers = [reference_parse_number(text) for text in values]
    assert evaluate_expression(spark, values, INTEGER.parse("text")) == [
        reference_parse_rounded(text, "1", -(2**31), 2**31 - 1) for text in values
    ]
    assert evaluate_expression(spark, values, DECIMAL.parse("text")) == [
        reference_parse_rounded(text, "0.01", -max_decimal, max_decimal)
        for text in values
    ]
    assert evaluate_expression(spark, values, DOUBLE.parse("text")) == [
        float(number) if number is not None and math.isfinite(number) else None
        for number in numbers
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(TIMESTAMP_LIKE_STRINGS, min_size=50, max_size=50))
def test_timestamp_parsing_matches_reference(spark, values):
    assert evaluate_expression(spark, values, TIMESTAMP.parse("text")) == list(
        map(plain_timestamp, values)
    )


def test_trim_option_strips_unicode_spaces(spark):
    df = create_string_df(spark, text=["\u00a040\u3000"])
    parsed_df = df.selectExpr(INTEGER.sql("text"), INTEGER.sql("text", trim=True))
    assert parsed_df.first() == (None, 40)


def test_counts_decimal_places_at_arbitrary_precision(spark):
    expected_places = {
        "12": 0,
        "1.50": 1,
        "1.005": 3,
        "15e-1": 1,
        "1.25e1": 1,
        "100e-2": 0,
        "0e-9": 0,
    }
    expected_places["1." + "0" * 50 + "1"] = 51
    places_df = create_string_df(spark, text=list(expected_places)).selectExpr(
        "text", decimal_places_sql("text")
    )
    assert dict(places_df.collect()) == expected_places


def test_space_separators_are_unicode_category_zs():
    all_chars = map(chr, range(sys.maxunicode + 1))
    assert SPACE_SEPARATORS == "".join(
        c for c in all_chars if unicodedata.category(c) == "Zs"
    )


def test_only_space_separators_are_blank(spark):
    values = [None, "", SPACE_SEPARATORS, "\t", "\n", " a", "~", "é", "\u200b"]
    assert (
        evaluate_expression(spark, values, is_populated("text"))
        == [False] * 3 + [True] * 6
    )


def test_normalize_name_ignores_case_accents_unicode_form_and_padding(spark):
    values = ["São Luís", "\u00a0SA\u0303O LUI\u0301S ", "Straße", " ", None]
    assert evaluate_expression(spark, values, normalize_name("text")) == [
        "sao luis",
        "sao luis",
        "straße",
        None,
        None,
    ]


def test_shape_masks_digits_and_ascii_letters(spark):
    assert evaluate_expression(
        spark, ["2024-01-02T03:04", "", "é1"], shape("text")
    ) == ["9-9-9A9:9", "", "é9"]


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\n ${env:HOME} {x} `y`\n%_"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_loaded_before_rejects_naive_datetime():
    with pytest.raises(ValueError, match="time zone"):
        loaded_before(datetime(2024, 7, 1))
