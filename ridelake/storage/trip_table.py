"""The cumulative table of high-volume trips.

::

    <table>/source_month=2019-01/pickup_date=2018-12-31/*.parquet
    <table>/source_month=2019-01/_REVISION_0_<origin>
    <table>/_loaded/months/2019-01

A monthly file also contains pickups from other months. Overwriting by pickup date alone would delete rows
loaded from other files, so the table is partitioned by source month first. Each month is staged and then
promoted as a unit. Its marker file signals a complete load and records the current revision and origin.
SQL cannot read hidden marker files, so loaded months are also listed in a manifest for use in views.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_dataframe
from ridelake.periods import validate_month
from ridelake.schemas import DATE, HV, LONG, TEXT, build_schema
from ridelake.storage import filesystem
from ridelake.storage.formats import FileFormat, resolve_table_format
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    rebalance,
    read_or_empty,
    with_pickup_date,
)
from ridelake.storage.swap import (
    staging_folder,
    find_interrupted_rewrites,
    promote_staged_folders,
)

_REVISION_MARKER_PREFIX = "_REVISION_"


@dataclass(frozen=True)
class TripTable:
    """The cumulative trip table at ``path``. ``storage`` defaults to its existing format, or Parquet if it is new."""

    spark: SparkSession
    path: str
    storage: FileFormat | None = None

    def create(self) -> None:
        """Create an empty table if the path does not exist. An empty data file lets SQL infer the schema."""
        if not filesystem.exists(self.spark, self.path):
            empty_df = create_local_dataframe(
                self.spark, [], build_schema(HV.schema, revision=LONG)
            )
            storage = resolve_table_format(self.spark, self.path, self.storage)
            storage.write(
                empty_df.write,
                f"{self.path}/source_month=none/{PICKUP_DATE}=1970-01-01",
            )
            storage.record_for(self.spark, self.path)
            filesystem.make_folder(self.spark, self._listing)

    def versions(self, month_glob: str = "*") -> dict[str, str]:
        """Map each fully loaded month to a version string that changes whenever its data changes."""
        markers = filesystem.glob(
            self.spark,
            f"{self.path}/source_month={month_glob}/{_REVISION_MARKER_PREFIX}*",
        )
        return {
            marker.partition_value(1): marker.segment().removeprefix(
                _REVISION_MARKER_PREFIX
            )
            for marker in markers
        }

    def revisions(self, month_glob: str = "*") -> dict[str, int]:
        """Map each fully loaded month to its current revision."""
        return {
            month: int(version.partition("_")[0])
            for month, version in self.versions(month_glob).items()
        }

    def revision(self, month: str) -> int | None:
        """Return the month's current revision, or ``None`` if it is not fully loaded."""
        return self.revisions(validate_month(month)).get(month)

    def origin(self, month: str) -> str:
        """Return the month's source identifier, or an empty string if it is not fully loaded."""
        return self.versions(validate_month(month)).get(month, "").partition("_")[2]

    def replace_month(
        self,
        month: str,
        trips_df: DataFrame,
        revision: int = 0,
        origin: str | None = None,
    ) -> None:
        """Overwrite the entire month, dropping dates absent from ``trips_df``. A failed write changes nothing."""
        partition = f"source_month={validate_month(month)}"
        storage = resolve_table_format(self.spark, self.path, self.storage)
        df = with_pickup_date(
            trips_df.select(*HV.columns, F.lit(revision).cast("long").alias("revision"))
        )
        with staging_folder(self.spark, self.path) as staging_path:
            storage.write(
                rebalance(df, PICKUP_DATE).write.partitionBy(PICKUP_DATE),
                f"{staging_path}/{partition}",
            )
            filesystem.touch(
                self.spark,
                f"{staging_path}/{partition}/{_REVISION_MARKER_PREFIX}{revision}_{origin or uuid.uuid4().hex}",
            )
            storage.record_for(self.spark, self.path)
            filesystem.write_text_if_absent(
                self.spark, f"{self._listing}/{month}", month
            )
            promote_staged_folders(self.spark, staging_path, self.path, [partition])

    def read(self) -> DataFrame:
        """Read trips from fully loaded months, including ``revision``, ``source_month`` and ``pickup_date``."""
        if find_interrupted_rewrites(self.spark, f"{self.path}/source_month=*"):
            raise RuntimeError(
                f"a compaction of {self.path} has not finished; run it again"
            )
        schema = build_schema(
            HV.schema, revision=LONG, source_month=TEXT, pickup_date=DATE
        )
        return read_or_empty(self.spark, self.path, schema).filter(
            F.col("source_month").isin(list(self.versions()))
        )

    def query(self) -> str:
        """Return SQL selecting the months fully loaded at query time, or all rows if there is no manifest.

        Unlike a catalog table, a view over this query needs no partition repair after each load.
        """
        if (storage := resolve_table_format(self.spark, self.path)).is_text:
            raise ValueError(
                f"a view would have to guess the types of {self.path}, which is stored as {storage.name}"
            )
        base_query = f"SELECT * FROM {storage.name}.{self._in_sql(self.path)}"
        if not filesystem.exists(self.spark, self._listing):
            return base_query
        return f"{base_query} WHERE source_month IN (SELECT value FROM text.{self._in_sql(self._listing)})"

    @property
    def _listing(self) -> str:
        return f"{self.path}/_loaded/months"

    def _in_sql(self, path: str) -> str:
        return "`" + filesystem.qualify_path(self.spark, path).replace("`", "``") + "`"
