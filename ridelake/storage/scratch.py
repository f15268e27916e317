"""Scratch space that every executor can reach, inside the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import is_local
from ridelake.storage import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path that is cleaned up when the application exits."""
    return f"{_create_application_folder(spark, _get_shared_folder(spark))}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the ``with`` block exits."""
    folder = scratch_folder(spark, purpose)
    fs, hadoop_path = filesystem.get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer
    accurate size statistics, so a join broadcasts the result if it fits under
    ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles it with skew handling.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "step")
    df.write.parquet(folder)
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _MATERIALIZED_PATHS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _MATERIALIZED_PATHS.pop(df, None):
            fs, hadoop_path = filesystem.get_fs_and_path(df.sparkSession, folder)
            fs.delete(hadoop_path, True)


def advance_state(current_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next state of an iterative computation and release the current one."""
    next_df = materialize(next_df)
    release(current_df)
    return next_df


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` wrapper whose results are released when the ``with`` block exits."""
    materialized_dfs = []

    def materialize_temp(df: DataFrame) -> DataFrame:
        materialized_dfs.append(materialized_df := materialize(df))
        return materialized_df

    try:
        yield materialize_temp
    finally:
        release(*materialized_dfs)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _create_application_folder(spark: SparkSession, shared_folder: str) -> str:
    """Create a per-application subfolder of ``shared_folder``. Only the subfolder is deleted on exit."""
    fs, hadoop_path = filesystem.get_fs_and_path(
        spark, f"{shared_folder}/ridelake-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()
