"""Column helpers and vectorised Arrow UDFs that run on batches of bounded size."""

import io
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import quoted
from tallyhouse.session import default_setting
from tallyhouse.sources.filesystem import qualify_path, write_bytes
from tallyhouse.sources.scratch import create_scratch_folder

BATCH_SIZE = 1 << 21
_ROW_OVERHEAD = 256
_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = f"{_PACKAGE.name}-modules.zip"
_SHIP_PACKAGE_LOCK = Lock()


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def ship_package(spark: SparkSession) -> None:
    """Make the library importable in tasks, whether or not the executors have it installed."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not _PACKAGE.is_dir() or any(
            file.endswith(_ARCHIVE) for file in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for file in _PACKAGE.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_PACKAGE.parent).as_posix(), file.read_bytes()
                )
        path = f"{create_scratch_folder(spark, 'code')}/{_ARCHIVE}"
        write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(qualify_path(spark, path))


def iter_bounded_slices(values: pa.Array, size: int = BATCH_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `size` text bytes or list items, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = (
        length_func(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD
    )
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // size, prepend=-1))
    for start, end in pairwise([*starts, len(values)]):
        yield values[start:end]


def map_batches(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = BATCH_SIZE,
) -> Column:
    """Apply `function` to bounded slices of `column`, returning a column of `return_type`."""
    ship_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, iter_bounded_slices(batch, size))

    return F.arrow_udf(apply, return_type)(column)


def map_to_longs(column: Column, function: Callable[[pa.Array], pa.Array]) -> Column:
    """Like `map_batches`, for a function that returns one long per input value.

    `map_batches` uses an iterator UDF, so Spark starts a Python worker per column in each task.
    These scalar UDF columns share one worker, and any common input is sent only once.
    """
    ship_package(SparkSession.active())

    def apply(batch: pa.Array) -> pa.Array:
        return pa.chunked_array(
            map(function, iter_bounded_slices(batch)), pa.int64()
        ).combine_chunks()

    return F.arrow_udf(apply, "long")(column)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to about `BATCH_SIZE` bytes."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_SIZE)
    )


def map_groups(
    groups: GroupedData, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `function` to each group, returning rows with `schema`. Groups must fit in memory."""
    ship_package(groups.session)

    def apply(group: pa.Table) -> pa.Table:
        return function(group)

    return groups.applyInArrow(apply, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_list_array(lengths: np.ndarray, items: pa.Array | np.ndarray) -> pa.ListArray:
    """Split `items` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), items
    )
