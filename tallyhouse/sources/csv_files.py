"""Read CSV files with headers as strings, with strict validation and parallel reads within a file.

Spark's CSV reader can split a file only when records are single lines. In multi-line mode it
reads each file in one task, converts quoted CRLF to LF and lets an unclosed quote consume the rest
of the file. It is therefore used only for files of plain single-line records, which are detected
during header validation. Other files are read as text lines, also in parallel, and multi-line
records are reassembled by tracking quote parity.
"""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.frames import union_all
from tallyhouse.functions.csv_text import COMMA, Dialect
from tallyhouse.functions.lineage import LINEAGE, SOURCE_FILE
from tallyhouse.functions.text import literal
from tallyhouse.sources import filesystem
from tallyhouse.sources.filesystem import ListedFile
from tallyhouse.sources.scratch import materialize

_LINES_PER_SEGMENT = 2**16
_SEGMENT_COLUMNS = ["segment", "file", "block"]
_NON_EMPTY_LINE_SQL = r"line NOT IN ('', '\r')"
_STRIP_CR_SQL = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"


class MissingSourcesError(FileNotFoundError):
    """One or more sources have no matching files."""


class AmbiguousSourcesError(ValueError):
    """A source matches more than one of its alternative locations."""


class MalformedCsvError(ValueError):
    """A file has a missing or invalid header, or a name that Spark treats as hidden."""


@dataclass(frozen=True)
class CsvSource:
    """The input files for one table, defined by glob patterns relative to a folder.

    With `one_place`, the patterns are mutually exclusive alternatives: the matches must be a single
    file, or the contents of a single folder named after the table.
    """

    table: str
    patterns: tuple[str, ...]
    dialect: Dialect = COMMA
    one_place: bool = False


def locate_source_files(
    spark: SparkSession, folder: str, sources: Sequence[CsvSource]
) -> dict[str, list[ListedFile]]:
    """Return each table's files, or raise one error listing all missing or ambiguous sources."""
    files_by_table = {
        source.table: list_files(spark, folder, source.patterns) for source in sources
    }
    missing, ambiguous = [], []
    for source in sources:
        paths = [PurePosixPath(file.path) for file in files_by_table[source.table]]
        locations = {
            str(path.parent if path.parent.name == source.table else path)
            for path in paths
        }
        if not locations:
            missing.append(f"{source.table} ({' or '.join(source.patterns)})")
        elif source.one_place and len(locations) > 1:
            ambiguous.append(f"{source.table} ({' and '.join(sorted(locations))})")
    if missing:
        raise MissingSourcesError(f"{folder} has no file for: {'; '.join(missing)}")
    if ambiguous:
        raise AmbiguousSourcesError(
            f"{folder} has rival files for: {'; '.join(ambiguous)}"
        )
    return files_by_table


def list_files(
    spark: SparkSession, folder: str, patterns: Sequence[str]
) -> list[ListedFile]:
    """List the files that match any of the patterns, sorted by path.

    Raises `MalformedCsvError` for files that a Spark scan would silently skip: zero-byte files and
    files whose name starts with a dot or an underscore.
    """
    matches = (filesystem.match_files(spark, folder, pattern) for pattern in patterns)
    files = sorted(set().union(*matches))
    if empty_paths := [file.path for file in files if not file.size]:
        raise MalformedCsvError(f"Source files are empty: {', '.join(empty_paths)}")
    if hidden_paths := [file.path for file in files if file.is_hidden]:
        raise MalformedCsvError(
            f"Rename or move the hidden source files: {', '.join(hidden_paths)}"
        )
    return files


def fingerprint(spark: SparkSession, folder: str, files: Iterable[ListedFile]) -> str:
    """Hash the file listing to detect added, removed or rewritten files."""
    listing = [filesystem.qualify_path(spark, folder), *sorted(map(tuple, files))]
    return hashlib.sha256(repr(listing).encode()).hexdigest()


def relative_path_sql(
    spark: SparkSession, folder: str, uri: str = "_metadata.file_path"
) -> str:
    """Build a SQL expression that converts a file URI to a path relative to `folder`."""
    prefix = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    decoded_uri = (
        f"IF(contains({uri}, '%'), url_decode(replace({uri}, '+', '%2B')), {uri})"
    )
    # Slice as binary: a string substr would count the URI's characters twice for every row.
    return f"STRING(substr(BINARY({decoded_uri}), {len(prefix.encode()) + 1}))"


def read_csv(
    spark: SparkSession, folder: str, patterns: Sequence[str], dialect: Dialect = COMMA
) -> DataFrame:
    """Read the CSV files that match any of the patterns; see `read_files`."""
    return read_files(spark, folder, list_files(spark, folder, patterns), dialect)


def read_files(
    spark: SparkSession,
    folder: str,
    files: Sequence[ListedFile],
    dialect: Dialect = COMMA,
) -> DataFrame:
    """Read the listed files into one string column per header field, plus `_source_file`.

    Raises `MalformedCsvError` listing any files whose header differs from the first file's. A
    record with misplaced quotes or the wrong field count raises an error no later than when the
    DataFrame is evaluated.
    """
    paths = [file.path for file in files]
    if not paths:
        raise MissingSourcesError(f"{folder} has no matching file")
    header = _read_header(_read_lines(spark, folder, paths[:1]), dialect, paths[0])
    parser_by_path = _choose_parsers(
        _read_lines(spark, folder, paths), folder, header, dialect
    )
    if invalid_paths := [path for path in paths if parser_by_path.get(path) is None]:
        raise MalformedCsvError(
            f"These files lack the header {header}: {', '.join(invalid_paths)}"
        )

    dfs = []
    if plain_paths := [path for path in paths if parser_by_path[path] == "plain"]:
        records_df = spark.read.csv(
            _build_escaped_globs(folder, plain_paths),
            schema=StructType([StructField(name, StringType()) for name in header]),
            sep=dialect.delimiter,
            escape='"',
            header=True,
            mode="FAILFAST",
        )
        source_file_sql = f"{relative_path_sql(spark, folder)} AS {SOURCE_FILE}"
        dfs.append(records_df.selectExpr("*", source_file_sql))
    if fallback_paths := [path for path in paths if parser_by_path[path] == "lines"]:
        records_df = _assemble_records(
            _relativize_file_paths(folder, _read_lines(spark, folder, fallback_paths)),
            dialect,
        )
        dfs.append(_split_records(records_df, header, dialect))
    return union_all(dfs)


def _build_escaped_globs(folder: str, paths: Sequence[str]) -> list[str]:
    return [filesystem.escape_glob(f"{folder}/{path}") for path in paths]


def _read_lines(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(
        _build_escaped_globs(folder, paths), lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _relativize_file_paths(folder: str, df: DataFrame) -> DataFrame:
    """Convert the URI in the `file` column to a path relative to `folder`."""
    return df.withColumn(
        "file", F.expr(relative_path_sql(df.sparkSession, folder, "file"))
    )


def _choose_parsers(
    lines_df: DataFrame, folder: str, header: list[str], dialect: Dialect
) -> dict[str, str | None]:
    """Map each non-blank file to a parser, `plain` or `lines`, or to None on a header mismatch.

    Only the first line of a multi-line header is checked here; `_split_records` validates the rest.
    """
    header_prefix = literal(header[0].partition("\n")[0].partition('"')[0])
    starts_header_sql = (
        f"""(startswith(line, {header_prefix}) OR startswith(line, '"' || {header_prefix})) """
        f"AND line RLIKE {literal(dialect.first_line_pattern(header))}"
    )
    blocks_df = (
        lines_df.filter(_NON_EMPTY_LINE_SQL)
        .selectExpr("*", "monotonically_increasing_id() AS number")
        .groupBy("file", "block")
        .agg(
            F.expr(f"bool_and({_is_plain_record_sql(dialect)}) AS plain"),
            F.expr(
                f"min(number) <=> min(IF({starts_header_sql}, number, NULL)) AS headed"
            ),
        )
    )
    parser_sql = (
        "IF(min_by(headed, block), IF(bool_and(plain), 'plain', 'lines'), NULL)"
    )
    return dict(
        _relativize_file_paths(folder, blocks_df)
        .groupBy("file")
        .agg(F.expr(parser_sql))
        .collect()
    )


def _read_header(lines_df: DataFrame, dialect: Dialect, path: str) -> list[str]:
    """Parse column names from a file's first record, reading lines until its quotes balance."""
    line_limit, header = 8, None
    while header is None:
        first_lines = [row.line for row in lines_df.select("line").head(line_limit)]
        header = dialect.first_record("".join(f"{line}\n" for line in first_lines))
        if header == [] or header is None and len(first_lines) < line_limit:
            raise MalformedCsvError(f"{path} does not start with a readable header")
        line_limit *= 16
    # Spark cannot store two columns whose names differ only in case.
    names = [name.lower() for name in (*header, *LINEAGE)]
    if "" in names or len(set(names)) < len(names):
        raise MalformedCsvError(
            f"{path} has an empty, repeated or reserved name in {header}"
        )
    return header


def _is_plain_record_sql(dialect: Dialect) -> str:
    """Build a SQL predicate for single-line records that Spark's CSV reader parses correctly.

    That reader ends a record at a bare CR, skips whitespace-only lines and treats NUL specially.
    Lines that start with a visible character and contain no quotes skip regex evaluation.
    """
    return (
        r"(line >= '!' OR line RLIKE r'\A[\t-\f ]*+[^\x00- ]') "
        rf"AND NOT contains(line, '\u0000') AND NOT contains({_STRIP_CR_SQL}, '\r') "
        f"AND is_valid_utf8(line) AND {dialect.well_quoted_sql(_STRIP_CR_SQL)}"
    )


def _raise_error_sql(reason: str) -> str:
    return f"raise_error('Malformed CSV in ' || file || {literal(': ' + reason)})"


def _assemble_records(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Reassemble multi-line records, returning `file`, `is_header` and the record text, `line`."""
    # Validate each line independently by adding the quotes that open or close on other lines.
    prefix_sql = """IF(toggles % 2 = toggle, '', '"')"""
    suffix_sql = r"""IF(toggles % 2 = 0, '\n', '"')"""
    well_quoted_sql = dialect.well_quoted_sql(
        f"concat({prefix_sql}, line, {suffix_sql})"
    )
    is_valid_sql = f"is_valid_utf8(line) AND {well_quoted_sql}"
    validated_line_sql = f"IF({is_valid_sql}, line, {_raise_error_sql('a stray quote or invalid UTF-8')})"
    simple_df, mixed_df = (
        df.withColumn("line", F.expr(validated_line_sql))
        for df in _track_quote_state(lines_df)
    )
    materialized_df = materialize(mixed_df)

    is_single_line_sql = "toggle = 0 AND toggles % 2 = 0"
    single_line_df = simple_df.unionByName(
        materialized_df.filter(is_single_line_sql)
    ).select("file", "is_header", "line")
    multiline_df = (
        materialized_df.filter(f"NOT ({is_single_line_sql})")
        .groupBy("file", F.expr("(toggles + 1) DIV 2"))
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.expr("sort_array(collect_list(struct(block, number, line))) AS parts"),
        )
        .selectExpr("file", "is_header", r"array_join(parts.line, '\n') AS line")
    )
    return single_line_df.unionByName(multiline_df)


def _track_quote_state(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each line's `number`, `toggle`, per-file running total `toggles`, and `is_header`.

    A line with an odd number of quotes toggles between outside and inside a quoted field. Toggles
    are summed per file segment and then within each segment, so no task needs a whole file. The
    lines are materialized first because Spark may split a file differently on each scan.

    Returns two DataFrames: lines from segments with only single-line records, which need no
    sorting, and lines from the remaining segments.
    """
    numbered_df = materialize(
        lines_df.selectExpr(
            "*",
            "monotonically_increasing_id() AS number",
            """(octet_length(line) - octet_length(replace(line, '"'))) % 2 AS toggle""",
        )
    ).selectExpr("*", f"number DIV {_LINES_PER_SEGMENT} AS segment")
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("block", "segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments_df = (
        numbered_df.groupBy(_SEGMENT_COLUMNS)
        .agg(
            F.sum("toggle").alias("toggles"),
            F.expr(f"min(number) FILTER (WHERE {_NON_EMPTY_LINE_SQL}) AS first_number"),
        )
        .withColumns(
            {
                "in_file": F.sum("toggles").over(file_window),
                "before": F.sum("toggles").over(preceding_window),
                "started": F.count("first_number").over(preceding_window),
            }
        )
        .selectExpr(
            *_SEGMENT_COLUMNS,
            f"IF(in_file % 2 = 0, nvl(before, 0), {_raise_error_sql('an unclosed quote')}) AS before",
            "toggles > 0 OR nvl(before, 0) % 2 = 1 AS tangled",
            "IF(started = 0, first_number, NULL) AS header_number",
        )
    )
    segment_window = Window.partitionBy(_SEGMENT_COLUMNS).orderBy("number")
    running_window = segment_window.rowsBetween(Window.unboundedPreceding, 0)
    joined_df = numbered_df.join(materialize(segments_df), _SEGMENT_COLUMNS)
    joined_df = joined_df.withColumn("is_header", F.expr("number <=> header_number"))
    cumulative_toggles = F.col("before") + F.sum("toggle").over(running_window)
    return (
        joined_df.filter("NOT tangled").withColumn("toggles", F.col("before")),
        joined_df.filter("tangled").withColumn("toggles", cumulative_toggles),
    )


def _split_records(
    records_df: DataFrame, header: list[str], dialect: Dialect
) -> DataFrame:
    names_sql = f"transform(fields, field -> {dialect.value_sql('field')})"
    is_data_sql = (
        f"CASE WHEN size(fields) <> {len(header)} "
        f"THEN {_raise_error_sql(f'a record does not have {len(header)} fields')} "
        f"WHEN NOT is_header THEN true "
        f"WHEN {names_sql} = array({', '.join(map(literal, header))}) THEN false "
        f"ELSE {_raise_error_sql(f'the header is not {header}')} END"
    )
    # explode drops empty lines and blocks predicate pushdown, which would split every record again.
    fields_sql = f"explode(IF({_NON_EMPTY_LINE_SQL}, array({dialect.fields_sql(_STRIP_CR_SQL)}), NULL)) AS fields"
    value_exprs = [
        dialect.value_sql(f"fields[{index}]") for index in range(len(header))
    ]
    return (
        records_df.selectExpr("file", "is_header", fields_sql)
        .filter(is_data_sql)
        .selectExpr(*value_exprs, "file")
        .toDF(*header, SOURCE_FILE)
    )


def write_csv(df: DataFrame, folder: str, dialect: Dialect = COMMA) -> None:
    """Write a DataFrame to a new folder as CSV files with headers.

    The data round-trips through `read_csv`, except for the distinction between null and the empty
    string.
    """
    df.write.csv(
        str(folder),
        sep=dialect.delimiter,
        escape='"',
        header=True,
        # Without quotes, a null in a single-column table is an empty line, which is skipped on read.
        quoteAll=len(df.columns) == 1,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
