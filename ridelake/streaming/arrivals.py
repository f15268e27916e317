"""Streaming file source for the raw area.

Spark tracks processed files by path. Re-landing a month with identical content keeps its paths unchanged.
Different content would be ingested in addition to the old data, so a job that has already seen the month fails
instead. Land corrections in the corrections folder, where they have a revision number.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridelake.schemas import HV
from ridelake.session import override_conf
from ridelake.storage import filesystem
from ridelake.storage.raw_area import CORRECTIONS_TABLE, RawArea
from ridelake.storage.records import read_record, write_record


class ReplacedMonthError(RuntimeError):
    """Raised when an already ingested month is re-landed with different content."""


@dataclass(frozen=True)
class IncrementalFileSource:
    """Incremental source of high-volume files in a raw area, tracked by a single job's checkpoint.

    ``files_per_batch`` splits a large backlog into separately committed micro-batches. ``state_partitions`` sets the
    state store partition count (default: the session's shuffle partitions) for the lifetime of the checkpoint.
    """

    spark: SparkSession
    raw_root: str
    checkpoint: str
    files_per_batch: int | None = None
    state_partitions: int | None = None

    def trips(self) -> DataFrame:
        """Stream the originally published rows with the fixed schema and their ``source_month``."""
        return self._watch(HV.name).select(
            _extract_partition_value("source_month"), *HV.columns
        )

    def revisions(self) -> DataFrame:
        """Stream original files (``revision`` 0) together with their corrections."""
        revision = F.coalesce(
            _extract_partition_value("revision").cast("long"), F.lit(0)
        ).alias("revision")
        return self._watch(HV.name, CORRECTIONS_TABLE).select(
            _extract_partition_value("source_month"), revision, *HV.columns
        )

    def drain(self, writer: DataStreamWriter) -> None:
        """Process all available files, then stop. Raise :class:`ReplacedMonthError` to avoid counting a month twice."""
        self._note_landings()
        conf_overrides = (
            {"spark.sql.shuffle.partitions": self.state_partitions}
            if self.state_partitions
            else {}
        )
        with override_conf(self.spark, conf_overrides):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()
        self._note_landings()

    def claim(self, target: str) -> None:
        """Record this checkpoint as the table's owner, or raise if another owns it. The query must have started."""
        query_id = json.loads(
            filesystem.read_text(self.spark, f"{self.checkpoint}/metadata")
        )["id"]
        if (owner_id := read_record(self.spark, f"{target}/_stream")) is None:
            write_record(self.spark, f"{target}/_stream", query_id)
        elif owner_id != query_id:
            raise ValueError(f"{target} was filled from another checkpoint")

    def _note_landings(self) -> None:
        record_path = f"{self.checkpoint}/landings"
        recorded = read_record(self.spark, record_path) or {}
        current = RawArea(self.spark, self.raw_root).landings(HV)
        if replaced_months := [
            month
            for month, landing in current.items()
            if recorded.get(month, landing) != landing
        ]:
            raise ReplacedMonthError(
                f"{', '.join(replaced_months)} changed after this stream took it in; start it over with a new checkpoint"
                " and target, and land later changes as corrections"
            )
        if current.keys() - recorded.keys():
            write_record(self.spark, record_path, recorded | current)

    def _watch(self, *folders: str) -> DataFrame:
        """Stream from the folders using a glob pattern, so they do not have to exist yet."""
        reader = self.spark.readStream.schema(HV.schema).option(
            "recursiveFileLookup", True
        )
        # By default, Spark ignores files more than a week older than the newest, which could skip a backfill.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.raw_root}/{{{','.join(folders)}}}")


def _extract_partition_value(name: str) -> Column:
    """Extract a partition value from the file path. Partition discovery does not work on an initially empty folder."""
    return F.nullif(
        F.regexp_extract("_metadata.file_path", f"/{name}=([^/]+)/", 1), F.lit("")
    ).alias(name)
