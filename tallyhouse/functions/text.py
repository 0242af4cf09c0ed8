"""String helpers for blank detection, trimming, and quoting SQL identifiers and literals."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode category Zs. Tabs and line breaks are not space separators, so they are not blank.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain any character."""
    identifier = "`" + name.replace("`", "``") + "`"
    # Spark substitutes ${...} from its config and the environment, even inside backticks.
    return f"IDENTIFIER({literal(identifier)})" if "${" in name else identifier


def literal(value: str | int | bool) -> str:
    """Render a Python value as a SQL literal."""
    if isinstance(value, str):
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return str(value)


def choice_sql(index: str, names: Iterable[str]) -> str:
    """Return SQL for the name at zero-based `index`, so only the index needs to be shuffled."""
    return f"array({', '.join(map(literal, names))})[{index}]"


def as_text_sql(name: str) -> str:
    """Return SQL that casts a column to string, so raw text rules also apply to typed tables."""
    return f"CAST({quoted(name)} AS STRING)"


def trim_sql(text: str) -> str:
    """Return SQL that trims leading and trailing space separators from `text`."""
    return f"btrim({text}, '{SPACE_SEPARATORS}')"


def blank_sql(text: str) -> str:
    """Return SQL that checks whether `text` is empty after trimming; null for null input.

    Nearly all values start with a visible ASCII character, so two comparisons short-circuit the trim.
    """
    return f"(({text} < '!' OR {text} > '~') AND {trim_sql(text)} = '')"


def populated_sql(*texts: str) -> str:
    """Return SQL that checks all `texts` are non-null and non-blank; never evaluates to null."""
    conditions = [f"{text} IS NOT NULL AND NOT {blank_sql(text)}" for text in texts]
    return f"({' AND '.join(conditions)})"


def is_populated(*columns: str) -> Column:
    """Check that all columns are non-null and non-blank; never evaluates to null."""
    return F.expr(populated_sql(*map(as_text_sql, columns)))


def if_populated(column: str) -> Column:
    """Replace blank values with null, leaving other values unchanged."""
    return F.expr(f"IF({populated_sql(as_text_sql(column))}, {quoted(column)}, NULL)")


def trim_spaces(column: str) -> Column:
    """Trim leading and trailing space separators, with a much faster path for ASCII text."""
    text = quoted(column)
    return F.expr(f"IF({_is_ascii_sql(text)}, trim({text}), {trim_sql(text)})")


def normalize_name(column: str) -> Column:
    """Normalize a name for comparison by trimming, lowercasing and removing accents.

    Spark has no Unicode normalization function, so non-ASCII text is handled by the ICU library
    bundled with Spark.
    """
    text = quoted(column)
    lowercased = f"lower({trim_sql(text)})"
    decomposed = (
        f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {lowercased}, false)"
    )
    return F.expr(rf"""CASE WHEN NOT {populated_sql(text)} THEN NULL
            WHEN {_is_ascii_sql(text)} THEN lower(trim({text}))
            ELSE regexp_replace({decomposed}, r'\p{{M}}+', '') END""")


def shape(column: str) -> Column:
    """Return a value's format mask: `A` per run of ASCII letters and `9` per run of digits."""
    return F.regexp_replace(
        F.regexp_replace(quoted(column), "[0-9]+", "9"), "[A-Za-z]+", "A"
    )


def _is_ascii_sql(text: str) -> str:
    return f"length({text}) = octet_length({text})"
