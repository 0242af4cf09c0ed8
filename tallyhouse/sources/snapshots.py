"""Publish multiple Parquet tables atomically.

A job writes to a new folder that is invisible to readers, then adds a small versioned commit file
listing each table's folders. Readers use the highest version. A failed or interrupted job therefore
leaves the published data unchanged, and the next run needs no cleanup. A store supports one writer
at a time; a concurrent writer fails when it finds its version already committed.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.frames import create_literal_df
from tallyhouse.session import run_concurrently, default_setting
from tallyhouse.sources import filesystem

_COMMITS_DIR = "_commits"
_TABLE_PARTITION_COLUMN = "_table"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class NotPublishedError(LookupError):
    """Nothing has been published at a location yet."""


@dataclass(frozen=True)
class StoredTable:
    """A table's data folders (relative to the store root), schema and file format."""

    folders: list[str]
    schema: dict[str, Any]
    file_format: str = "parquet"


@dataclass
class Snapshot:
    """A consistent set of tables that stays readable after newer snapshots are published."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, StoredTable]
    properties: dict[str, Any]
    published_at: datetime | None

    @property
    def folders(self) -> set[str]:
        """The top-level data folders referenced by this snapshot, each written by one job."""
        return {
            folder.split("/")[0]
            for table in self.tables.values()
            for folder in table.folders
        }

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's data folders, oldest first."""
        return [f"{self.root}/{folder}" for folder in self.tables[name].folders]

    def read(self, name: str, *, skip_folders: int = 0) -> DataFrame:
        """Read a table, skipping its oldest `skip_folders` data folders."""
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        paths = [
            filesystem.escape_glob(path) for path in self.paths(name)[skip_folders:]
        ]
        if not paths:
            return create_literal_df(self.spark, [], schema.toNullable())
        return self.spark.read.load(paths, format=table.file_format, schema=schema)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables, keyed by name."""
        return dict(
            zip(
                self.tables,
                run_concurrently(self.spark, self.read, self.tables),
                strict=True,
            )
        )


@dataclass
class PendingSnapshot(Snapshot):
    """An uncommitted snapshot. Different tables may be written from different threads."""

    folder: filesystem.ManagedFolder

    def write(self, name: str, df: DataFrame, file_format: str = "parquet") -> None:
        """Append a DataFrame to a table."""
        df.write.save(f"{self.folder.path}/{name}", format=file_format)
        self._add(name, [name], df.schema, file_format)

    def write_split(
        self, df: DataFrame, target_table: Column, columns: Mapping[str, Sequence[str]]
    ) -> None:
        """Append each row to the table named by `target_table`, in a single pass over `df`.

        `columns` maps each table name to the columns of `df` that belong to it.
        """
        split_folder = f"{next(iter(columns))}.split"
        path = f"{self.folder.path}/{split_folder}"
        routed_df = df.withColumn(_TABLE_PARTITION_COLUMN, target_table)
        unused_columns = set(df.columns).difference(*columns.values())
        # One concurrent writer per table lets Spark skip sorting by the partition column.
        with default_setting(
            df.sparkSession, _MAX_FILE_WRITERS_CONF, str(len(columns) + 1)
        ):
            routed_df.drop(*unused_columns).write.partitionBy(
                _TABLE_PARTITION_COLUMN
            ).parquet(path)
        entries = filesystem.list_names(self.spark, path)
        for name, table_columns in columns.items():
            folders = [
                f"{split_folder}/{entry}"
                for entry in entries
                if entry == f"{_TABLE_PARTITION_COLUMN}={name}"
            ]
            self._add(
                name,
                folders,
                StructType([df.schema[column] for column in table_columns]),
            )

    def replace(self, name: str, df: DataFrame, *, keep_folders: int = 0) -> DataFrame:
        """Overwrite a table with `df` and return the stored table.

        `df` may read from the same table. The oldest `keep_folders` data folders are retained.
        """
        subfolder = f"{name}.new"
        df.write.parquet(f"{self.folder.path}/{subfolder}")
        self.clear(name, keep_folders=keep_folders)
        self._add(name, [subfolder], df.schema)
        return self.read(name)

    def clear(self, name: str, *, keep_folders: int = 0) -> None:
        """Logically truncate a table in this snapshot. No files are deleted."""
        if table := self.tables.get(name):
            self.tables[name] = replace(table, folders=table.folders[:keep_folders])

    def _add(
        self,
        name: str,
        subfolders: list[str],
        schema: StructType,
        file_format: str = "parquet",
    ) -> None:
        existing_folders = self.tables[name].folders if name in self.tables else []
        new_folders = [f"{self.folder.name}/{subfolder}" for subfolder in subfolders]
        self.tables[name] = StoredTable(
            existing_folders + new_folders, schema.jsonValue(), file_format
        )


@dataclass(frozen=True)
class SnapshotStore:
    """A folder of versioned snapshots."""

    spark: SparkSession
    root: str

    def latest(self) -> Snapshot | None:
        """Return the latest published snapshot, or None if there is none.

        Versions are contiguous, so an exponential search finds the latest in O(log n) lookups.
        """

        def is_uncommitted(version: int) -> bool:
            return not filesystem.exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )
        return self.version(latest_version) if latest_version else None

    def version(self, version: int) -> Snapshot:
        """Load a snapshot by version. Its tables can be read until it expires."""
        commit = json.loads(
            filesystem.read_text(self.spark, self._commit_path(version))
        )
        tables = {
            name: StoredTable(**table) for name, table in commit["tables"].items()
        }
        published_at = (
            datetime.fromisoformat(commit["published_at"])
            if "published_at" in commit
            else None
        )
        return Snapshot(
            self.spark, self.root, version, tables, commit["properties"], published_at
        )

    def current(self) -> Snapshot:
        """Return the latest published snapshot. Raises `NotPublishedError` if there is none."""
        snapshot = self.latest()
        if snapshot is None:
            raise NotPublishedError(f"Nothing has been published at {self.root}")
        return snapshot

    @contextmanager
    def publishing(
        self, *, append: bool = False, at: datetime | None = None
    ) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot and commit it only if the block exits without an error.

        The snapshot starts empty or, with `append`, as a copy of the current snapshot. Its publish
        timestamp is the time the block exits, unless overridden by `at` for a backfill.
        """
        previous = self.latest()
        base = previous if append else None
        pending = PendingSnapshot(
            self.spark,
            self.root,
            version=previous.version + 1 if previous else 1,
            tables=dict(base.tables) if base else {},
            properties=dict(base.properties) if base else {},
            published_at=None,
            folder=filesystem.ManagedFolder(self.spark, self.root, "data"),
        )
        try:
            yield pending
        except Exception:
            pending.folder.discard()
            raise
        pending.published_at = at or datetime.now(UTC)
        commit = {
            "version": pending.version,
            "published_at": pending.published_at.isoformat(),
            "tables": {
                name: asdict(pending.tables[name]) for name in sorted(pending.tables)
            },
            "properties": pending.properties,
        }
        filesystem.write_text(
            self.spark, self._commit_path(pending.version), json.dumps(commit)
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the store's contents with a single table and return the stored table."""
        with self.publishing() as pending:
            pending.write(name, df)
        return pending.read(name)

    def superseded(self) -> list[str]:
        """List the folders not referenced by the current snapshot, for a retention job to expire.

        They are never deleted here because a reader or an in-progress writer may be using them.
        """
        snapshot = self.latest()
        referenced_folders = {_COMMITS_DIR, *(snapshot.folders if snapshot else ())}
        names = filesystem.list_names(self.spark, self.root)
        return [
            f"{self.root}/{name}" for name in names if name not in referenced_folders
        ]

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/{_COMMITS_DIR}/{version:012d}.json"
