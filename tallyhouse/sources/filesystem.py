"""File listing and small-file I/O for any file system that Spark can access."""

import re
from collections.abc import Iterator
from typing import ClassVar, NamedTuple, Self
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class ListedFile(NamedTuple):
    """A file's relative path, size and modification time."""

    path: str
    size: int
    modified: int

    @property
    def is_hidden(self) -> bool:
        """Whether Spark's readers skip the file, even when given its explicit path."""
        return self.path.rpartition("/")[2].startswith(("_", "."))


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, as Spark reports it for input files."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def match_files(
    spark: SparkSession, folder: str, pattern: str = "*"
) -> Iterator[ListedFile]:
    """Yield files matching a glob under `folder`, recursing into matching folders.

    Hidden files are included.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    prefix = qualify_path(spark, folder).rstrip("/") + "/"

    def walk(statuses: JavaObject) -> Iterator[ListedFile]:
        for status in statuses:
            path = status.getPath()
            if status.isDirectory():
                yield from walk(filesystem.listStatus(path))
            else:
                relative_path = path.toString().removeprefix(prefix)
                yield ListedFile(
                    relative_path, status.getLen(), status.getModificationTime()
                )

    if matches := filesystem.globStatus(hadoop_path):
        yield from walk(matches)


def compute_file_digest(spark: SparkSession, path: str) -> str:
    """Compute the SHA-256 hex digest of a file of any size by streaming it on the driver."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return spark._jvm.org.apache.commons.codec.digest.DigestUtils.sha256Hex(stream)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding dotfiles, or [] if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
    paths = _get_hadoop_class(spark, "fs.FileUtil").stat2Paths(
        filesystem.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith("."))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, *, replace: bool = False
) -> None:
    """Write a small UTF-8 file; see `write_bytes`."""
    write_bytes(spark, path, text.encode("utf-8"), replace=replace)


def write_bytes(
    spark: SparkSession, path: str, content: bytes, *, replace: bool = False
) -> None:
    """Write a small file via a hidden temp file and rename, so readers never see a partial write.

    Raises `FileExistsError` if the file exists, unless `replace` is set.
    """
    filesystem, target_path = _resolve_hadoop_path(spark, path)
    temp_path = _get_hadoop_class(spark, "fs.Path")(
        target_path.getParent(), f".pending-{uuid4().hex}"
    )
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not filesystem.exists(target_path) and filesystem.rename(temp_path, target_path):
        return
    try:
        if not replace:
            raise FileExistsError(path)
        _rename_with_overwrite(spark, filesystem, temp_path, target_path)
    finally:
        filesystem.delete(temp_path, False)


def _rename_with_overwrite(
    spark: SparkSession,
    filesystem: JavaObject,
    source_path: JavaObject,
    target_path: JavaObject,
) -> None:
    rename_enum = _get_hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _get_hadoop_class(spark, "fs.FileContext")
    file_context = file_context_class.getFileContext(
        filesystem.getUri(), filesystem.getConf()
    )
    file_context.rename(source_path, target_path, options)


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that the library ever deletes."""

    _made: ClassVar[dict[str, Self]] = {}

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._filesystem, self._location = _resolve_hadoop_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._made[self.path] = self

    @classmethod
    def made_at(cls, path: str) -> Self | None:
        """Return the folder this process created at `path`, or None if unknown or discarded."""
        return cls._made.get(path)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._filesystem.delete(self._location, True)
        self._made.pop(self.path, None)

    def discard_at_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._filesystem.deleteOnExit(self._location)
