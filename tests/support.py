"""Helpers for building small test tables and comparing results with reference SQL."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df
from tallyhouse.functions.text import quoted
from tallyhouse.marketplace.schema import COLUMNS

FIRST_LOAD_TIME = datetime(2024, 1, 1, 3, tzinfo=UTC)
UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def get_load_time(day_offset: float) -> datetime:
    """Return the load timestamp `day_offset` days after the first load."""
    return FIRST_LOAD_TIME + timedelta(days=day_offset)


def create_string_df(spark: SparkSession, **columns: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame with one string column per keyword argument."""
    schema = ", ".join(f"{quoted(name)} STRING" for name in columns)
    return create_literal_df(spark, zip(*columns.values(), strict=True), schema)


def create_raw_arrow_table(
    source: str, rows: Iterable[Mapping[str, object]]
) -> pa.Table:
    """Create a raw marketplace table. Omitted columns are null; lineage columns have defaults."""
    string_fields = [(name, pa.string()) for name in (*COLUMNS[source], "_source_file")]
    lineage_defaults = {"_source_file": f"{source}.csv", "_loaded_at": FIRST_LOAD_TIME}
    schema = pa.schema([*string_fields, ("_loaded_at", UTC_TIMESTAMP_TYPE)])
    return pa.Table.from_pylist([lineage_defaults | dict(row) for row in rows], schema)


def create_landed_files_table(files: Iterable[Mapping[str, object]]) -> pa.Table:
    """Create a landed files table. By default, all files belong to the same drop."""
    schema = pa.schema(
        {
            "file_path": pa.string(),
            "drop_id": pa.int64(),
            "source_name": pa.string(),
            "delivered_at": UTC_TIMESTAMP_TYPE,
            "file_text": pa.string(),
        }
    )
    defaults = {"drop_id": 1, "delivered_at": FIRST_LOAD_TIME}
    return pa.Table.from_pylist([defaults | dict(file) for file in files], schema)


def write_tables(folder: Path, **rows: Iterable[Mapping[str, object]]) -> str:
    """Write all marketplace tables as Parquet (empty by default) and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for source in COLUMNS:
        pq.write_table(
            create_raw_arrow_table(source, rows.get(source, [])),
            folder / f"raw_{source}.parquet",
        )
    pq.write_table(
        create_landed_files_table(rows.get("landed_files", [])),
        folder / "landed_files.parquet",
    )
    rescanned_files = create_landed_files_table(rows.get("rescanned_files", [])).select(
        ["file_path", "file_text"]
    )
    pq.write_table(rescanned_files, folder / "rescanned_files.parquet")
    return str(folder)


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `folder`."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(path.stem)
    return connection


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*column_values, strict=True),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
        strict=True,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [
        (
            field.name,
            UTC_TIMESTAMP_TYPE if getattr(field.type, "tz", None) else field.type,
        )
        for field in table.schema
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
