"""Read landed CSV files from a table that stores one whole file per row.

Each file is validated and parsed in the task that scans it, so no shuffle is needed and one
malformed file never fails the others.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.csv_text import COMMA
from tallyhouse.functions.lineage import SOURCE_FILE
from tallyhouse.functions.text import literal, quoted
from tallyhouse.sources.warehouse import read_table

LANDED_FILES = "landed_files"
LANDED_FILES_SCHEMA = (
    "file_path STRING, drop_id BIGINT, source_name STRING, delivered_at TIMESTAMP_LTZ, "
    "file_text STRING"
)

_BYTE_ORDER_MARK = "\ufeff"


def read_landed(spark: SparkSession, folder: str, *sources: str) -> DataFrame:
    """Read the landed files table in `folder`, optionally filtered to `sources`."""
    files_df = read_table(spark, folder, LANDED_FILES)
    return filter_by_sources(files_df, *sources) if sources else files_df


def filter_by_sources(files_df: DataFrame, *sources: str) -> DataFrame:
    """Return the files whose `source_name` is in `sources`."""
    return files_df.filter(f"source_name IN ({', '.join(map(literal, sources))})")


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse `file_text` as CSV and replace it with the following columns.

    - `status`: `ok`, `empty` (no header or records) or `malformed`.
    - `problem`: the reason parsing failed; null if ok.
    - `header`: the column names; null unless ok.
    - `records`: the fields of each data record, with quotes preserved; null unless ok.
    """
    passthrough_columns = [
        quoted(name) for name in files_df.columns if name != "file_text"
    ]
    rows_sql = f"transform({COMMA.records_sql('text')}, record -> {COMMA.fields_sql('record')})"
    error_sql = """CASE
        WHEN rows IS NULL THEN 'a quote is misplaced or never closed'
        WHEN size(rows) = 0 THEN 'the file has no header'
        WHEN size(array_compact(names)) < size(names) THEN 'the header has an empty name'
        WHEN size(array_distinct(names)) < size(names) THEN 'the header repeats a name'
        WHEN array_min(widths) < size(names) THEN 'a record has fewer fields than the header'
        WHEN array_max(widths) > size(names) THEN 'a record has more fields than the header'
    END"""
    result_sql = """struct(
        CASE WHEN fault IS NULL THEN 'ok' WHEN size(rows) = 0 THEN 'empty' ELSE 'malformed' END
            AS status,
        fault AS problem,
        IF(fault IS NULL, names, NULL) AS header,
        IF(fault IS NULL, slice(rows, 2, size(rows)), NULL) AS records
    )"""
    strip_bom_sql = f"IF(startswith(file_text, '{_BYTE_ORDER_MARK}'), substr(file_text, 2), file_text)"
    return (
        files_df.selectExpr(*passthrough_columns, f"{strip_bom_sql} AS text")
        .selectExpr(
            *passthrough_columns,
            f"IF({COMMA.well_quoted_sql('text')}, {rows_sql}, NULL) AS rows",
        )
        .selectExpr(
            "*",
            f"transform(get(rows, 0), field -> {COMMA.value_sql('field')}) AS names",
            "transform(rows, fields -> size(fields)) AS widths",
        )
        .selectExpr("*", f"{error_sql} AS fault")
        # The generator blocks predicate pushdown, which would reparse the file for each filter.
        .selectExpr(*passthrough_columns, f"inline(array({result_sql}))")
    )


def explode_records(
    parsed_df: DataFrame,
    columns: Sequence[str],
    *extra_exprs: str,
    keep_unreadable: bool = False,
) -> DataFrame:
    """Explode parsed files to one row per data record: `columns`, `_source_file` and `extra_exprs`.

    Columns are matched by exact name against each file's header, and are null if missing.
    `extra_exprs` are SQL expressions over the file's columns and the record's `fields`. With
    `keep_unreadable`, a file with a `problem` yields one row with null values instead of no rows.
    """
    position_exprs = [
        f"INT(array_position(header, {literal(name)})) - 1" for name in columns
    ]
    fallback_records_sql = "array(NULL)" if keep_unreadable else "NULL"
    value_exprs = [
        f"{COMMA.value_sql(f'get(fields, positions[{index}])')} AS {quoted(name)}"
        for index, name in enumerate(columns)
    ]
    return (
        parsed_df.selectExpr("*", f"array({', '.join(position_exprs)}) AS positions")
        .selectExpr(
            "*",
            f"explode(IF(problem IS NULL, records, {fallback_records_sql})) AS fields",
        )
        .selectExpr(*value_exprs, f"file_path AS {SOURCE_FILE}", *extra_exprs)
    )
