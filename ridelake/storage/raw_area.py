"""The raw area, which stores source data as published, using the same layout for all services.

::

    <raw root>/<service>/year_folder=2019/source_month=2019-01/*.parquet
    <raw root>/hv_reissues/source_month=2019-01/revision=1/*.parquet

Streaming queries track files by path, so landing a month again with identical content leaves its files untouched.
If the content differs, the month gets a new ``_LANDING_`` marker so that streams can detect the change.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.operators.checksums import fingerprint
from ridelake.operators.frames import create_local_dataframe, union_all
from ridelake.periods import validate_month
from ridelake.schemas import HV, HV_REISSUES, TEXT, Service, build_schema
from ridelake.session import run_concurrently
from ridelake.sources.dataset import list_source_months
from ridelake.sources.parquet import conform, read_conformed, read_with_merged_schema
from ridelake.storage import filesystem
from ridelake.storage.partitioned import read_or_empty
from ridelake.storage.swap import staging_folder, promote_staged_folders

RAW_PARTITION_SCHEMA = build_schema(year_folder=TEXT, source_month=TEXT)
CORRECTIONS_TABLE = "hv_reissues"

# The month whose file is used to sample a service's schema.
SAMPLE_MONTH = "2019-01"

# Row groups cannot be split across tasks, so keep them small to parallelize single-month loads.
_ROW_GROUP_BYTES = 8 * 1024 * 1024
_LANDING_MARKER_PREFIX = "_LANDING_"


@dataclass(frozen=True)
class RawArea:
    """Reads and writes the raw area under a root folder."""

    spark: SparkSession
    root: str

    @property
    def corrections_folder(self) -> str:
        """The folder containing corrected high-volume files."""
        return f"{self.root}/{CORRECTIONS_TABLE}"

    def service_folder(self, service: Service) -> str:
        """Return the base folder of a service's monthly partitions."""
        return f"{self.root}/{service.name}"

    def month_folder(self, service: Service, month: str) -> str:
        """Return the partition folder for one month."""
        year = validate_month(month)[:4]
        return f"{self.service_folder(service)}/year_folder={year}/source_month={month}"

    def months(self, service: Service) -> list[str]:
        """List the landed months in ascending order."""
        folders = filesystem.glob(
            self.spark, f"{self.service_folder(service)}/year_folder=*/source_month=*"
        )
        return [folder.partition_value() for folder in folders]

    def landings(self, service: Service) -> dict[str, str]:
        """Map each month to its landing marker, which changes whenever a landing replaces the month's files."""
        markers = filesystem.glob(
            self.spark,
            f"{self.service_folder(service)}/year_folder=*/*=*/{_LANDING_MARKER_PREFIX}*",
        )
        return dict.fromkeys(self.months(service), "") | {
            marker.partition_value(1): marker.segment() for marker in markers
        }

    def listing_digest(self, service: Service, month: str) -> str:
        """Return a hash of a month's file listing that changes when any file is added, removed or rewritten."""
        files = filesystem.list_visible_entries(
            self.spark, self.month_folder(service, month)
        )
        return sha256(
            repr([(file.path, file.modified_millis) for file in files]).encode()
        ).hexdigest()[:32]

    def put(self, service: Service, df: DataFrame) -> None:
        """Split ``df`` by ``source_month`` and land the months with :meth:`put_months`."""
        monthly_dfs = {
            month: df.filter(F.col("source_month") == month)
            for month in list_source_months(df)
        }
        self.put_months(service, monthly_dfs)

    def put_months(
        self, service: Service, monthly_dfs: Mapping[str, DataFrame]
    ) -> None:
        """Land monthly data, preserving each month's schema. If any month is unreadable, nothing is landed."""
        incoming = {
            self.month_folder(service, month): df.drop(*RAW_PARTITION_SCHEMA.names)
            for month, df in monthly_dfs.items()
        }
        is_landed = run_concurrently(
            self.spark, lambda folder: self._holds(folder, incoming[folder]), incoming
        )
        self._write(
            {
                folder: incoming[folder]
                for folder, unchanged in zip(incoming, is_landed, strict=True)
                if not unchanged
            }
        )

    def put_correction(self, month: str, revision: int, df: DataFrame) -> None:
        """Land a corrected file. Revisions are immutable, so an existing revision is skipped."""
        if revision < 1:
            raise ValueError("revision 0 is the file as first published")
        if not filesystem.exists(
            self.spark, folder := self._correction_folder(month, revision)
        ):
            self._write({folder: conform(df, HV.schema)})

    def stored_schema(self, service: Service, month: str) -> StructType:
        """Return the schema that a month was published with."""
        return read_with_merged_schema(
            self.spark, self.month_folder(service, month)
        ).schema

    def read_month(self, service: Service, month: str) -> DataFrame:
        """Read one month, conformed to the service's schema, without listing or reading other months."""
        return read_conformed(
            self.spark, self.month_folder(service, month), service.schema
        )

    def read_correction(self, month: str, revision: int) -> DataFrame:
        """Read one corrected file."""
        return self.spark.read.schema(HV.schema).parquet(
            self._correction_folder(month, revision)
        )

    def read_corrections(self) -> DataFrame:
        """Read all landed corrections, with their ``source_month`` and ``revision``."""
        return read_or_empty(self.spark, self.corrections_folder, HV_REISSUES)

    def read(self, service: Service) -> DataFrame:
        """Read all months, conformed to the service's schema, with ``year_folder`` and ``source_month``."""
        schema = build_schema(service.schema, RAW_PARTITION_SCHEMA)
        base = self.service_folder(service)
        monthly_dfs = run_concurrently(
            self.spark,
            lambda month: read_conformed(
                self.spark, self.month_folder(service, month), schema, base
            ),
            self.months(service),
        )
        return (
            union_all(monthly_dfs)
            if monthly_dfs
            else create_local_dataframe(self.spark, [], schema)
        )

    def _correction_folder(self, month: str, revision: int) -> str:
        return f"{self.corrections_folder}/source_month={validate_month(month)}/revision={revision:d}"

    def _holds(self, folder: str, df: DataFrame) -> bool:
        """Return whether a folder has exactly the same columns and rows as ``df``.

        Corrupt files count as a mismatch, so landing the data again repairs them.
        """
        if not filesystem.exists(self.spark, folder):
            return False
        try:
            existing_fingerprint = fingerprint(
                read_with_merged_schema(self.spark, folder)
            )
        except (Py4JJavaError, PySparkException):
            return False
        return existing_fingerprint == fingerprint(df)

    def _write(self, dfs_by_folder: Mapping[str, DataFrame]) -> None:
        """Write all folders to staging and promote them only after every write has succeeded."""
        dfs = {
            folder.removeprefix(f"{self.root}/"): df
            for folder, df in dfs_by_folder.items()
        }
        with staging_folder(self.spark, self.root) as staging:

            def write_to_staging(subpath: str) -> None:
                dfs[subpath].write.option(
                    "parquet.block.size", _ROW_GROUP_BYTES
                ).parquet(f"{staging}/{subpath}")
                filesystem.touch(
                    self.spark,
                    f"{staging}/{subpath}/{_LANDING_MARKER_PREFIX}{uuid.uuid4().hex}",
                )

            run_concurrently(self.spark, write_to_staging, dfs)
            promote_staged_folders(self.spark, staging, self.root, dfs)
