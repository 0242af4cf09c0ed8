"""Deduplicate versioned records, detect changes and build SCD Type 2 history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.lineage import LOADED_AT, loaded_before, get_source_columns
from tallyhouse.functions.text import is_populated, literal, quoted
from tallyhouse.operators.groups import MAX_GROUP_ROWS, rank_within_groups


def version_sql(df: DataFrame, key: Sequence[str], columns: Sequence[str]) -> str:
    """Return SQL for a struct containing `columns` whose maximum per key is the latest record.

    Versions are ordered by load time, with ties broken by the other columns in order, nulls lowest.
    Columns after the last requested one cannot affect the result, so they are not read or shuffled.
    """
    sort_columns = [
        LOADED_AT,
        *(name for name in df.columns if name not in (*key, LOADED_AT)),
    ]
    last_index = max(map(sort_columns.index, columns), default=0)
    return f"struct({', '.join(map(quoted, sort_columns[: last_index + 1]))})"


def get_latest_records(
    df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the key and `columns` (all by default) of the latest record for each populated key.

    Partial aggregation deduplicates keys within each task before the shuffle.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in key]
    key_sql = [quoted(name) for name in key]
    return (
        df.filter(is_populated(*key))
        .groupBy(*key_sql)
        .agg(F.expr(f"max({version_sql(df, key, columns)}) AS _current"))
        .selectExpr(*key_sql, *(f"_current.{quoted(name)}" for name in columns))
    )


def get_changes_since(df: DataFrame, key: str, cutoff: datetime) -> DataFrame:
    """Return the records whose latest version is new or changed since `cutoff`.

    The output has `record_id`, `change` (`added` or `changed`) and `changed_columns`. One
    aggregation computes both versions, so the table is scanned and shuffled once, with no join.
    """
    columns = [name for name in get_source_columns(df) if name != key]
    version = F.expr(version_sql(df, [key], columns))
    changed_columns_sql = ", ".join(
        f"IF(old.{quoted(name)} <=> new.{quoted(name)}, NULL, {literal(name)})"
        for name in columns
    )
    return (
        df.filter(is_populated(key))
        .groupBy(F.expr(f"{quoted(key)} AS record_id"))
        .agg(
            F.max(F.when(loaded_before(cutoff), version)).alias("old"),
            F.max(version).alias("new"),
        )
        .selectExpr(
            "record_id",
            "IF(old IS NULL, 'added', 'changed') AS change",
            f"IF(old IS NULL, NULL, concat_ws(',', array({changed_columns_sql}))) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )


def build_scd2_history(
    df: DataFrame, key: Sequence[str], column: str, max_loads: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build the SCD Type 2 history of one column for each key.

    Returns the key, `version`, the column, `valid_from` and `valid_to` (null if current). Rows are
    first deduplicated per key and load, so history length is bounded by the number of load times.
    Above `max_loads`, a key's history may not fit in one task, so it is distributed using a join.
    """
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    state_sql = (
        f"struct(max({version_sql(df, key, [column])}).{quoted(column)}) AS state"
    )
    per_load_df = (
        df.filter(is_populated(*key))
        .groupBy(*key, F.expr(f"{LOADED_AT} AS valid_from"))
        .agg(F.expr(state_sql))
    )
    load_count_df = df.selectExpr(
        f"hll_sketch_estimate(hll_sketch_agg(unix_micros({LOADED_AT})))"
    )
    add_adjacent_row = (
        _add_adjacent_row_by_window
        if load_count_df.first()[0] <= max_loads
        else _add_adjacent_row_by_join
    )
    changes_df = add_adjacent_row(per_load_df, key, "state", -1).filter(
        "neighbour IS DISTINCT FROM state"
    )
    return add_adjacent_row(
        changes_df.select(per_load_df.columns), key, "valid_from", 1
    ).selectExpr(
        *key,
        "INT(position) AS version",
        "state.*",
        "valid_from",
        "neighbour AS valid_to",
    )


def _add_adjacent_row_by_window(
    rows: DataFrame, key: Sequence[str], column: str, step: int
) -> DataFrame:
    """Add the row number per key as `position`, and `column` at offset `step` as `neighbour`."""
    key_window = Window.partitionBy(*key).orderBy("valid_from")
    return rows.withColumns(
        {
            "position": F.row_number().over(key_window),
            "neighbour": F.lead(column, step).over(key_window),
        }
    )


def _add_adjacent_row_by_join(
    rows: DataFrame, key: Sequence[str], column: str, step: int
) -> DataFrame:
    """Like `_add_adjacent_row_by_window`, but self-join so a key's rows can span multiple tasks."""
    ranked_df = rank_within_groups(rows, ["valid_from"], key)
    adjacent_df = ranked_df.selectExpr(
        *key, f"position - {step} AS position", f"{column} AS neighbour"
    )
    return ranked_df.join(adjacent_df, [*key, "position"], "left")
