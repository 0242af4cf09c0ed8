"""SQL expressions that format numbers and text as Markdown table cells."""

NO_VALUE = "—"


def count_sql(count: str) -> str:
    """Format a count with thousands separators, such as `1,234`."""
    return f"format_number({count}, 0)"


def change_sql(delta: str) -> str:
    """Format a difference with an explicit sign, such as `+1,234`."""
    return f"IF({delta} < 0, '', '+') || {count_sql(delta)}"


def percent_sql(rate: str) -> str:
    """Format a rate as a percentage rounded half-even to two decimal places, such as `12.50%`."""
    return f"format_number({rate} * 100, 2) || '%'"


def code_sql(text: str) -> str:
    """Format text as inline code."""
    return f"'`' || {text} || '`'"


def table_row_sql(*cells: str) -> str:
    """Format a table row. Pipes are escaped, line breaks become spaces and nulls become dashes."""
    escaped = [
        rf"coalesce(regexp_replace(replace({cell}, '|', r'\|'), r'\r\n|[\r\n]', ' '), '{NO_VALUE}')"
        for cell in cells
    ]
    return f"'| ' || concat_ws(' | ', {', '.join(escaped)}) || ' |'"
