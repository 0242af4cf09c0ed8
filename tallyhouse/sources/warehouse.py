"""Warehouse folder layout and raw table readers."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.frames import Tables
from tallyhouse.functions.lineage import loaded_before
from tallyhouse.session import run_concurrently
from tallyhouse.sources.filesystem import escape_glob, list_names
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.snapshots import NotPublishedError, SnapshotStore

RAW_PREFIX = "raw_"
TABLE_SUFFIX = ".parquet"


@dataclass(frozen=True)
class Warehouse:
    """The root folder for all job output."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Open the warehouse at `root`, or create a temporary one deleted on application exit."""
        return cls(
            spark,
            (
                str(root).rstrip("/")
                if root
                else create_scratch_folder(spark, "warehouse")
            ),
        )

    @property
    def raw(self) -> SnapshotStore:
        """The store for the raw tables, which each load replaces atomically."""
        return self.store("raw")

    def staged(self, model: str) -> SnapshotStore:
        """Return the store for a staging model and its rejected rows."""
        return self.store(f"staging/{model}")

    def staged_models(self) -> list[str]:
        """List the names of the published staging models."""
        names = list_names(self.spark, f"{self.root}/staging")
        return [name for name in names if self.staged(name).latest()]

    def store(self, name: str) -> SnapshotStore:
        """Return the named store, whose tables are published atomically."""
        return SnapshotStore(self.spark, f"{self.root}/{name}")

    def stores(self) -> list[SnapshotStore]:
        """List all stores with a published snapshot: raw, standalone, staging and streaming."""
        names = [
            pattern.format(name)
            for pattern in ("{}", "staging/{}", "streams/{}/tables")
            for name in list_names(
                self.spark, f"{self.root}/{pattern.partition('{')[0]}"
            )
        ]
        return [store for store in map(self.store, names) if store.latest()]

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a standalone table and return the stored table."""
        return self.store(name).publish(name, df)


class _RawTables(dict[str, DataFrame]):
    def __missing__(self, name: str) -> DataFrame:
        raise NotPublishedError(f"There is no raw table {name} at that location")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at `<folder>/<name>.parquet`."""
    return spark.read.parquet(escape_glob(f"{folder}/{name}{TABLE_SUFFIX}"))


def read_tables(spark: SparkSession, folder: str, *names: str) -> Tables:
    """Read the given tables from `folder`, keyed by name."""
    dfs = run_concurrently(spark, lambda name: read_table(spark, folder, name), names)
    return dict(zip(names, dfs, strict=True))


def read_raw(spark: SparkSession, location: str, *names: str) -> Tables:
    """Read the raw tables at `location`, keyed by source name and optionally filtered to `names`.

    The location is a folder of `raw_<source>.parquet` tables or, failing that, a loaded warehouse.
    """
    source_names = [
        entry.removeprefix(RAW_PREFIX).removesuffix(TABLE_SUFFIX)
        for entry in list_names(spark, location)
        if entry.startswith(RAW_PREFIX) and entry.endswith(TABLE_SUFFIX)
    ]
    snapshot = None if source_names else Warehouse.at(spark, location).raw.latest()

    def read_raw_table(name: str) -> DataFrame:
        return (
            snapshot.read(name)
            if snapshot
            else read_table(spark, location, RAW_PREFIX + name)
        )

    selected_names = [
        name
        for name in (snapshot.tables if snapshot else source_names)
        if not names or name in names
    ]
    return _RawTables(
        zip(
            selected_names,
            run_concurrently(spark, read_raw_table, selected_names),
            strict=True,
        )
    )


def read_raw_for_columns(
    spark: SparkSession, location: str, columns: Iterable[tuple[str, str]]
) -> Tables:
    """Read the raw tables referenced by the (table, column) pairs."""
    return read_raw(spark, location, *{table for table, _ in columns})


def as_of(tables: Tables, cutoff: datetime) -> Tables:
    """Filter the raw tables to rows loaded strictly before `cutoff`."""
    condition = loaded_before(cutoff)
    return {name: df.filter(condition) for name, df in tables.items()}
