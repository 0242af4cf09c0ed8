"""Compute SHA-256 digests of the files in a folder.

Every file is read using the session's storage configuration, so its size and name affect only
where it is hashed, not whether it can be hashed.
"""

import hashlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import create_literal_df, union_all
from tallyhouse.session import run_concurrently, copy_session
from tallyhouse.sources.csv_files import relative_path_sql
from tallyhouse.sources.filesystem import escape_glob, compute_file_digest, match_files
from tallyhouse.sources.scratch import materialize

MAX_BYTES_IN_MEMORY = 64 * 2**20

_EMPTY_FILE_DIGEST = hashlib.sha256().hexdigest()
_SCHEMA = "file_path STRING, sha256 STRING"
_NO_SPLIT_PARTITION_BYTES = 2**50


def digest_folder(
    spark: SparkSession,
    folder: str,
    suffix: str,
    max_bytes_in_memory: int = MAX_BYTES_IN_MEMORY,
) -> DataFrame:
    """Return the relative `file_path` and `sha256` of each file with the suffix, recursively.

    Small files are hashed in memory as binary columns; larger ones are streamed, one task per file.
    Spark readers skip empty files and names that start with a dot or an underscore, so those files
    are taken from the listing and hashed on the driver.
    """
    empty_file_rows = []
    hidden_paths = []
    scan_paths = {escape_glob(folder)}
    for file in match_files(spark, folder):
        if not file.path.endswith(suffix):
            continue
        if not file.size:
            empty_file_rows.append((file.path, _EMPTY_FILE_DIGEST))
        elif file.is_hidden:
            hidden_paths.append(file.path)
        elif any(name.startswith(("_", ".")) for name in file.path.split("/")):
            # Spark skips hidden folders when listing, but reads a file in one if given its path.
            scan_paths.add(escape_glob(f"{folder}/{file.path}"))
    hidden_digests = run_concurrently(
        spark, lambda path: compute_file_digest(spark, f"{folder}/{path}"), hidden_paths
    )

    read_options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*{escape_glob(suffix)}",
    }
    file_path_sql = f"{relative_path_sql(spark, folder)} AS file_path"
    small_files_df = spark.read.load(
        sorted(scan_paths), format="binaryFile", **read_options
    )
    small_files_df = small_files_df.filter(
        f"length BETWEEN 1 AND {max_bytes_in_memory}"
    )
    large_files_df = _create_no_split_session(spark).read.text(
        sorted(scan_paths), lineSep="\n", **read_options
    )
    large_files_df = large_files_df.filter(
        f"_metadata.file_size > {max_bytes_in_memory}"
    )
    digest_dfs = [
        create_literal_df(
            spark,
            [*empty_file_rows, *zip(hidden_paths, hidden_digests, strict=True)],
            _SCHEMA,
        ),
        small_files_df.selectExpr(file_path_sql, "sha2(content, 256) AS sha256"),
        _digest_lines(
            large_files_df.selectExpr(
                file_path_sql, "_metadata.file_size", "binary(value)"
            )
        ),
    ]
    return union_all(digest_dfs).distinct()


def _create_no_split_session(spark: SparkSession) -> SparkSession:
    """Copy the session and its configuration, disabling splits so each file is read by one task."""
    session = copy_session(spark)
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        session.conf.set(f"spark.sql.files.{setting}", _NO_SPLIT_PARTITION_BYTES)
    return session


def _digest_lines(lines_df: DataFrame) -> DataFrame:
    """Hash files incrementally from rows of (path, file size, line bytes).

    The text reader strips the byte order mark (BOM) and does not report a trailing newline. Each
    file is therefore hashed with and without a BOM, and its size determines which were present.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for (path, remaining_bytes), file_rows in groupby(rows, itemgetter(0, 1)):
            hashers = (hashlib.sha256(), hashlib.sha256(BOM_UTF8))
            separator = b""
            for *_, line in file_rows:
                remaining_bytes -= len(separator) + len(line)
                for hasher in hashers:
                    hasher.update(separator + line)
                separator = b"\n"
            has_bom, has_trailing_newline = divmod(remaining_bytes, len(BOM_UTF8))
            hashers[has_bom].update(b"\n" * has_trailing_newline)
            yield pa.record_batch(
                {"file_path": [path], "sha256": [hashers[has_bom].hexdigest()]}
            )

    # Materialize here so the scan runs in the session that has file splitting disabled.
    return materialize(lines_df.mapInArrow(hash_partition, _SCHEMA))
