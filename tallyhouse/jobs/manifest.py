"""Maintain a `sha256sum`-compatible checksum manifest of the source CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.groups import rank_within_groups
from tallyhouse.sources.digests import digest_folder
from tallyhouse.sources.filesystem import escape_glob, exists
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

MANIFEST = "manifest"

# As in `sha256sum`, a path containing a newline is escaped and its line starts with a backslash.
_MANIFEST_LINE_SQL = r"""IF(contains(file_path, '\n'),
    '\\' || sha256 || '  ' || replace(replace(file_path, '\\', '\\\\'), '\n', '\\n'),
    sha256 || '  ' || file_path)"""
_MANIFEST_FILE_PATH_SQL = r"""IF(startswith(value, '\\'),
    array_join(transform(split(substr(value, 68), r'\\\\'), s -> replace(s, '\\n', '\n')), '\\'),
    substr(value, 67))"""


class BadManifestError(ValueError):
    """Raised when a manifest is missing or contains malformed or duplicate entries."""


def write_manifest(warehouse: Warehouse, files: DataFrame | str) -> DataFrame:
    """Overwrite the manifest and return each entry's `position`, `file_path` and `sha256`.

    `files` is a DataFrame of source files or a folder path. Files matching `*.csv` are listed by
    path in byte order. The manifest is written in parallel as part files, which preserve that
    order when concatenated by file name.
    """
    # Materialize first: sorting samples its input, which would otherwise hash every file twice.
    checksums_df = materialize(_compute_checksums(warehouse.spark, files))
    entries_df = rank_within_groups(checksums_df, ["file_path"]).select(
        "position", "file_path", "sha256"
    )
    with warehouse.store(MANIFEST).publishing() as snapshot:
        lines_df = entries_df.orderBy("position").selectExpr(
            f"{_MANIFEST_LINE_SQL} AS value"
        )
        snapshot.write(MANIFEST, lines_df, "text")
    return entries_df


def get_manifest_folder(warehouse: Warehouse) -> str:
    """Return the folder containing the current manifest's part files."""
    (folder,) = warehouse.store(MANIFEST).current().paths(MANIFEST)
    return folder


def read_manifest(spark: SparkSession, manifest_path: str) -> DataFrame:
    """Parse a manifest file or folder of part files into `file_path` and `sha256` columns."""
    if not exists(spark, manifest_path):
        raise BadManifestError(f"There is no manifest at {manifest_path}")
    entries_df = spark.read.text(escape_glob(manifest_path), lineSep="\n").selectExpr(
        f"{_MANIFEST_FILE_PATH_SQL} AS file_path",
        r"regexp_extract(value, r'(?s)\A\\?([0-9a-f]{64})  .', 1) AS sha256",
        "value",
    )
    duplicates_df = (
        entries_df.groupBy("file_path").count().filter("count > 1").select("file_path")
    )
    if (
        invalid_entry := entries_df.filter("sha256 = ''")
        .select("value")
        .union(duplicates_df)
        .first()
    ):
        raise BadManifestError(
            f"{manifest_path} has a malformed or repeated entry: {invalid_entry[0]!r}"
        )
    return entries_df.drop("value")


def verify_manifest(
    spark: SparkSession, manifest_path: str, files: DataFrame | str
) -> DataFrame:
    """Return each `file_path` that differs from the manifest, with its type of `change`.

    The change is `added`, `removed` or `changed`. `expected_sha256` is null for added files and
    `actual_sha256` is null for removed files.
    """
    expected_df = read_manifest(spark, manifest_path).toDF(
        "file_path", "expected_sha256"
    )
    actual_df = _compute_checksums(spark, files).toDF("file_path", "actual_sha256")
    change_type_sql = """CASE WHEN expected_sha256 IS NULL THEN 'added'
        WHEN actual_sha256 IS NULL THEN 'removed' ELSE 'changed' END AS change"""
    return (
        expected_df.join(actual_df, "file_path", "full")
        .filter("expected_sha256 IS DISTINCT FROM actual_sha256")
        .select(
            "file_path", F.expr(change_type_sql), "expected_sha256", "actual_sha256"
        )
    )


def _compute_checksums(spark: SparkSession, files: DataFrame | str) -> DataFrame:
    if not isinstance(files, DataFrame):
        return digest_folder(spark, files, ".csv")
    csv_files_df = files.filter("endswith(file_path, '.csv')")
    return csv_files_df.selectExpr("file_path", "sha2(file_text, 256) AS sha256")
