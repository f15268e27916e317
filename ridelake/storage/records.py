"""Small JSON metadata records stored alongside job data, such as a table's definition or lineage.

A record is a folder of numbered versions. Each version is written to a hidden temporary file and then renamed, so
readers see either the old or the new version, never a partial write.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from ridelake.storage import filesystem


def read_record(spark: SparkSession, folder: str) -> Any:
    """Return the latest version of a record, or ``None`` if it has never been written."""
    versions = filesystem.glob(spark, f"{folder}/[0-9]*.json")
    return (
        json.loads(filesystem.read_text(spark, versions[-1].path)) if versions else None
    )


def write_record(spark: SparkSession, folder: str, value: Any) -> None:
    """Write ``value`` as the next version of a record."""
    versions = filesystem.glob(spark, f"{folder}/[0-9]*.json")
    next_version = (
        int(versions[-1].segment().removesuffix(".json")) + 1 if versions else 1
    )
    filesystem.write_text_if_absent(
        spark, f"{folder}/{next_version:08d}.json", json.dumps(value)
    )
