"""SQL expressions for parsing CSV text stored in a column.

Records end at LF or CRLF. A field may be fully enclosed in double quotes; inside them delimiters
and line breaks are literal and `""` is an escaped quote. Backslashes and spaces are literal, and an
empty field is null whether quoted or not. Every quantifier is possessive, so matching takes linear
time and constant stack space regardless of input length.
"""

import re
from dataclasses import dataclass

from tallyhouse.functions.text import literal

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_LONE_CR = r"\r(?!\n)"


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect with a configurable delimiter."""

    delimiter: str = ","

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(f"{self.delimiter!r} cannot separate CSV fields")

    @property
    def _separator(self) -> str:
        return self.delimiter if self.delimiter.isalnum() else "\\" + self.delimiter

    def well_quoted_sql(self, text: str) -> str:
        """Return SQL that checks every quote opens a field, closes it or is escaped within it."""
        field_pattern = (
            rf'(?>{_QUOTED_FIELD}|(?:[^"{self._separator}\r\n]++|{_LONE_CR})*+)'
        )
        pattern = (
            rf"\A{field_pattern}(?:(?:{self._separator}|\r?\n){field_pattern})*+\z"
        )
        return f"""(NOT contains({text}, '"') OR {text} RLIKE {literal(pattern)})"""

    def records_sql(self, text: str) -> str:
        """Return SQL to split validly quoted text into records, without terminators or empty lines."""
        pattern = rf'(?:[^"\r\n]++|"[^"]*+"|{_LONE_CR})++'
        return f"regexp_extract_all({text}, {literal(pattern)}, 0)"

    def fields_sql(self, record: str) -> str:
        """Return SQL that splits a validly quoted record into fields, preserving their quotes."""
        pattern = rf'({_QUOTED_FIELD}|[^"{self._separator}]*+){self._separator}'
        return (
            f"""IF(contains({record}, '"'), """
            f"regexp_extract_all({record} || {literal(self.delimiter)}, {literal(pattern)}, 1), "
            f"split({record}, {literal(self._separator)}, -1))"
        )

    def value_sql(self, field: str) -> str:
        """Return SQL that unquotes and unescapes a field. Empty fields become null."""
        return (
            f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN startswith({field}, '"') """
            f"""THEN replace(substr({field}, 2, length({field}) - 2), '""', '"') ELSE {field} END"""
        )

    def first_record(self, lines: str) -> list[str] | None:
        """Parse the values of the first record from a string of complete lines.

        Returns None if the record is incomplete, or an empty list if it has a misplaced quote.
        """
        field_pattern = rf'{_QUOTED_FIELD}|(?:[^"{self._separator}\r\n]|{_LONE_CR})*+'
        prefix_pattern = rf"(?:(?:{field_pattern}){self._separator})*+"
        text = re.sub(r"\A(?:\r?\n)+", "", lines)
        if match := re.match(rf"({prefix_pattern}(?:{field_pattern}))\r?\n", text):
            fields = re.findall(
                rf"({field_pattern}){self._separator}", match[1] + self.delimiter
            )
            return [
                field[1:-1].replace('""', '"') if field[:1] == '"' else field
                for field in fields
            ]
        return (
            None
            if not text or re.fullmatch(rf'{prefix_pattern}"(?:[^"]++|"")*+', text)
            else []
        )

    def first_line_pattern(self, values: list[str]) -> str:
        """Build a regex for the first line of a record with exactly these values, quoted or not."""
        field_patterns = []
        for value in values:
            line, newline, _ = value.partition("\n")
            escaped = "".join(
                rf"\x{{{ord(char):x}}}" for char in line.replace('"', '""')
            )
            if newline:
                field_patterns.append(f'"{escaped}')
                break
            needs_quotes = '"' in value or self.delimiter in value
            field_patterns.append(
                f'"{escaped}"' if needs_quotes else f'(?:{escaped}|"{escaped}")'
            )
        return rf"\A{self._separator.join(field_patterns)}\r?\z"


COMMA = Dialect()
