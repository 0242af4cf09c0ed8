"""Lineage columns recording each raw row's source file and load time, and related expressions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_FILE = "_source_file"
LOADED_AT = "_loaded_at"
LINEAGE = (SOURCE_FILE, LOADED_AT)

# Use days since the epoch so the date is independent of the session time zone.
_SECONDS_PER_DAY = 86_400
_LOAD_DATE = (
    f"date_from_unix_date(INT(floor(unix_seconds({LOADED_AT}) / {_SECONDS_PER_DAY})))"
)


def get_source_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-lineage columns, in order."""
    return [name for name in df.columns if name not in LINEAGE]


def load_date() -> Column:
    """Return the UTC date on which a row was loaded."""
    return F.expr(_LOAD_DATE)


def load_month() -> Column:
    """Return the first day of the UTC month in which a row was loaded."""
    return F.expr(f"trunc({_LOAD_DATE}, 'month')")


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded before `cutoff`, which must be timezone-aware."""
    if cutoff.tzinfo is None:
        raise ValueError(f"{cutoff} has no time zone, so it names no instant")
    return F.expr(f"{LOADED_AT} < TIMESTAMP_LTZ '{cutoff.isoformat()}'")
