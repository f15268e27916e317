"""Replace folders by writing to staging and then promoting, so a failed write leaves existing data intact.

Replaced folders are not deleted. They are archived under ``_replaced``, which Spark ignores, so a bad load can be
rolled back. Archive retention is up to the storage owner.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ridelake.storage import filesystem

_READY = "_READY"


@contextmanager
def staging_folder(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a hidden staging path under ``root`` and delete it on exit unless partitions are pending promotion."""
    folder = f"{root}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        if not _list_pending_partitions(spark, folder):
            fs, hadoop_path = filesystem.get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def promote_staged_folders(
    spark: SparkSession, staging_path: str, root: str, names: Iterable[str]
) -> None:
    """Move folders from ``staging_path`` to the same relative path under ``root``, archiving any they replace."""
    archive_id = _generate_timestamp_id()
    for name in names:
        archive_folders(spark, root, [name], archive_id)
        filesystem.move(spark, f"{staging_path}/{name}", f"{root}/{name}")


def archive_folders(
    spark: SparkSession, root: str, names: Iterable[str], archive_id: str | None = None
) -> None:
    """Move the named subfolders of ``root`` to ``_replaced/<archive_id>``, skipping any that do not exist."""
    archive_path = f"{root}/_replaced/{archive_id or _generate_timestamp_id()}"
    for name in names:
        if filesystem.exists(spark, f"{root}/{name}"):
            filesystem.move(spark, f"{root}/{name}", f"{archive_path}/{name}")


def rewrite_partitions(
    spark: SparkSession, table_path: str, write_fn: Callable[[str], None]
) -> None:
    """Replace partitions with the output of ``write_fn``, which reads them and writes to the given staging path.

    Rows are written only once. If promotion is interrupted, :func:`recover_rewrites` completes it.
    """
    with staging_folder(spark, table_path) as staging_path:
        write_fn(staging_path)
        filesystem.touch(spark, f"{staging_path}/{_READY}")
        promote_staged_folders(
            spark,
            staging_path,
            table_path,
            _list_pending_partitions(spark, staging_path),
        )


def find_interrupted_rewrites(
    spark: SparkSession, table_path: str
) -> dict[str, list[str]]:
    """Map the staging folder of each rewrite interrupted during promotion to its pending partitions."""
    folders = (
        entry.path for entry in filesystem.glob(spark, f"{table_path}/_staging-*")
    )
    return {
        folder: partitions
        for folder in folders
        if (partitions := _list_pending_partitions(spark, folder))
    }


def recover_rewrites(spark: SparkSession, table_path: str) -> None:
    """Promote the pending partitions of interrupted rewrites. Call this before reading the table."""
    for staging_path, partitions in find_interrupted_rewrites(
        spark, table_path
    ).items():
        promote_staged_folders(spark, staging_path, table_path, partitions)


def _list_pending_partitions(spark: SparkSession, staging_path: str) -> list[str]:
    is_ready = filesystem.exists(spark, f"{staging_path}/{_READY}")
    return (
        [
            entry.segment()
            for entry in filesystem.list_visible_entries(spark, staging_path)
        ]
        if is_ready
        else []
    )


def _generate_timestamp_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
