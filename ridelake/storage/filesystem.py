"""Helpers for listing, moving and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """A file or folder found by :func:`glob`."""

    path: str
    modified_millis: int

    def segment(self, levels_up: int = 0) -> str:
        """Return the base name of the entry, or of its ancestor ``levels_up`` levels above."""
        return self.path.split("/")[-1 - levels_up]

    def partition_value(self, levels_up: int = 0) -> str:
        """Return the value of a ``column=value`` path segment."""
        return self.segment(levels_up).partition("=")[2]


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Add the scheme and authority to a path, so the catalog does not resolve it against its own location."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points and return its percent-encoded URI."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path exists and is a file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the files and folders matching a glob pattern, sorted by path."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    entries = [
        FileEntry(status.getPath().toString(), status.getModificationTime())
        for status in statuses
    ]
    return sorted(entries, key=lambda entry: entry.path)


def list_visible_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List a folder's entries, excluding names starting with ``_`` or ``.``, which Spark treats as hidden."""
    return glob(spark, f"{folder}/[^_.]*")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating parent folders as needed. The target must not exist."""
    (fs, source_path), (_, target_path) = get_fs_and_path(
        spark, source
    ), get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path) and not fs.exists(hadoop_path):
        raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
