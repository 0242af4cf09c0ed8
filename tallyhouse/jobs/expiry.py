"""Expire table versions that have been superseded for longer than a retention period.

The library only deletes folders created by the current process, so a long-running job, such as a
stream or scheduler, cleans up its own superseded versions. Folders from earlier processes are
reported as due for removal, so external storage tools know exactly what is safe to delete.
"""

from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

from tallyhouse.sources.filesystem import ManagedFolder, list_names, size_in_bytes
from tallyhouse.sources.snapshots import Snapshot, SnapshotStore
from tallyhouse.sources.warehouse import Warehouse


class ExpiredFolder(NamedTuple):
    """A folder referenced only by expired versions, either removed or still due for removal."""

    path: str
    size_in_bytes: int
    removed: bool


def get_version_states(
    store: SnapshotStore, retention: timedelta, as_of: datetime
) -> Iterator[tuple[Snapshot, str]]:
    """Yield each snapshot, oldest first, with its state: `expired`, `retained` or `current`.

    A version expires once its successor is older than `retention`, regardless of its own age.
    """
    current = store.current()
    for snapshot, successor in pairwise(
        map(store.version, range(1, current.version + 1))
    ):
        is_expired = (
            successor.published_at and as_of - successor.published_at > retention
        )
        yield snapshot, "expired" if is_expired else "retained"
    yield current, "current"


def expire_versions(
    warehouse: Warehouse, retention: timedelta, as_of: datetime | None = None
) -> list[ExpiredFolder]:
    """Delete or report the folders of expired versions of raw, staged, stream and other tables.

    Folders referenced by a current or retained version are preserved, as are incomplete writes,
    unmanaged files and the profiling history. The job is safe to interrupt and rerun at any time.
    """
    if retention < timedelta(0):
        raise ValueError("The retention period cannot be negative")
    spark = warehouse.spark
    as_of = as_of or datetime.now(UTC)
    results = []
    for store in warehouse.stores():
        expired, retained = set(), set()
        for snapshot, state in get_version_states(store, retention, as_of):
            (expired if state == "expired" else retained).update(snapshot.folders)
        for name in sorted(
            (expired - retained).intersection(list_names(spark, store.root))
        ):
            path = f"{store.root}/{name}"
            size = size_in_bytes(spark, path)
            managed_folder = ManagedFolder.made_at(path)
            if managed_folder:
                managed_folder.discard()
            results.append(
                ExpiredFolder(path, size, removed=managed_folder is not None)
            )
    return results
