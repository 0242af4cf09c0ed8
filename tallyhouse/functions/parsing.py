"""Canonical rules for parsing strings as numbers, dates, timestamps and booleans.

Spark's built-in casts are too lenient in some cases (`2018` is a date, `1.5d` a double) and too
strict in others (`12.0` is not an integer), so each cast is guarded by a regex. Unparseable text
returns null regardless of the session's ANSI mode. Each type has a fast path for clean data that
costs one match and one cast; only the remaining values fall back to the full grammar.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted, trim_sql

_PADDING = r"[ \t\r\n]*+"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DAY = r"(?!0000)\d{4}(?:-\d\d?-|/\d\d?/)\d\d?"
_TIME = r"\d\d?:\d\d?(?::\d\d?(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?"
_LOCAL_DATETIME = r"[\d/-]+(?:[ T][\d:.]+)?"


def _matches_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{_PADDING}(?:{pattern}){_PADDING}\z'"


def _parse_fixed_point_sql(text: str, decimal_type: str) -> str:
    # Handle extreme exponents as doubles, since rescaling them exactly overflows or hangs.
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    return (
        f"try_cast(CASE WHEN NOT {_matches_sql(text, _NUMBER)} THEN NULL WHEN {magnitude} < 1e-3 THEN '0' "
        f"WHEN {magnitude} < 1e17 THEN {text} END AS {decimal_type})"
    )


def _parse_integer_sql(text: str) -> str:
    return f"try_cast({_parse_fixed_point_sql(text, 'DECIMAL(18,0)')} AS INT)"


def _parse_decimal_sql(text: str) -> str:
    return _parse_fixed_point_sql(text, "DECIMAL(18,2)")


def _parse_double_sql(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({_matches_sql(text, _NUMBER)} AND abs({value}) < DOUBLE('inf'), {value}, NULL)"


def _parse_boolean_sql(text: str) -> str:
    return (
        f"CASE WHEN {_matches_sql(text, '(?i)true|t|yes|y|1')} THEN true "
        f"WHEN {_matches_sql(text, '(?i)false|f|no|n|0')} THEN false END"
    )


def _parse_timestamp_sql(text: str) -> str:
    local_datetime = (
        f"replace(regexp_extract({text}, r'{_LOCAL_DATETIME}', 0), '/', '-')"
    )
    is_well_formed = _matches_sql(text, f"{_DAY}(?:[ T]{_TIME})?")
    return f"IF({is_well_formed}, try_cast({local_datetime} AS TIMESTAMP_NTZ), NULL)"


def _parse_date_sql(text: str) -> str:
    return f"CAST({_parse_timestamp_sql(text)} AS DATE)"


def _to_string_sql(value: str) -> str:
    return f"STRING({value})"


def _double_to_string_sql(value: str) -> str:
    # A direct cast would switch to scientific notation at ten million and above.
    fixed_point = (
        rf"regexp_replace(STRING(CAST({value} AS DECIMAL(38,21))), r'(?<!\.)0+\z', '')"
    )
    return f"IF(abs({value}) >= 1e-4 AND abs({value}) < 1e16, {fixed_point}, STRING({value}))"


@dataclass(frozen=True)
class TargetType:
    """A type that raw text can be parsed as.

    Text matching the `clean_form` regex is cast directly. `any_form` builds the fallback SQL that
    parses all other text, and `text_sql` builds the SQL that formats a parsed value as a string.
    """

    name: str
    spark_type: str
    clean_form: str
    any_form: Callable[[str], str]
    text_sql: Callable[[str], str] = _to_string_sql

    def sql(self, text: str, *, trim: bool = False) -> str:
        """Return SQL that parses `text` (null on failure). `trim` strips space separators first."""
        is_clean = rf"{text} RLIKE r'\A(?:{self.clean_form})\z'"
        fallback = self.any_form(trim_sql(text) if trim else text)
        return f"IF({is_clean}, try_cast({text} AS {self.spark_type}), {fallback})"

    def parse(self, column: str) -> Column:
        """Parse the named string column as this type. Unparseable values become null."""
        return F.expr(self.sql(quoted(column)))


INTEGER = TargetType("INTEGER", "INT", r"\d{1,9}", _parse_integer_sql)
DECIMAL = TargetType(
    "DECIMAL(18,2)", "DECIMAL(18,2)", r"\d{1,15}\.\d*+", _parse_decimal_sql
)
DOUBLE = TargetType(
    "DOUBLE",
    "DOUBLE",
    r"-?\d{1,15}(?:\.\d++)?",
    _parse_double_sql,
    _double_to_string_sql,
)
BOOLEAN = TargetType("BOOLEAN", "BOOLEAN", "[Tt]rue|[Ff]alse", _parse_boolean_sql)
DATE = TargetType("DATE", "DATE", r"[12]\d{3}-\d\d-\d\d(?: 00:00:00)?", _parse_date_sql)
TIMESTAMP = TargetType(
    "TIMESTAMP",
    "TIMESTAMP_NTZ",
    r"[12]\d{3}-\d\d-\d\d \d\d:\d\d:\d\d",
    _parse_timestamp_sql,
)


def money_sql(text: str) -> str:
    """Return SQL that parses `text` as a monetary amount, widened so its sum is a DECIMAL(38,2)."""
    return f"CAST({DECIMAL.sql(text)} AS DECIMAL(28,2))"


def parse_money(column: str) -> Column:
    """Parse the named string column as a monetary amount for summing; see `money_sql`."""
    return F.expr(money_sql(quoted(column)))


def decimal_places_sql(number: str) -> str:
    """Return SQL for the decimal places a numeric string needs; zero or less for a whole number."""
    digits = rf"replace(regexp_extract({number}, r'[\d.]+', 0), '.')"
    fraction = rf"regexp_extract({number}, r'\.(\d*)', 1)"
    exponent = rf"try_cast(regexp_extract({number}, r'[eE]([+-]?\d+)', 1) AS DOUBLE)"
    trimmed_length = f"length(trim(TRAILING '0' FROM {digits}))"
    return (
        f"CASE WHEN NOT {number} RLIKE '[eE]' THEN length(trim(TRAILING '0' FROM {fraction})) "
        f"WHEN {trimmed_length} = 0 THEN 0 "
        f"ELSE length({fraction}) - (length({digits}) - {trimmed_length}) - {exponent} END"
    )
