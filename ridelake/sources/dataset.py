"""Access to a dataset folder containing one consolidated Parquet table per feed, plus the lookup and log tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake import schemas
from ridelake.schemas import HV, SERVICES, Service


@dataclass(frozen=True)
class Dataset:
    """Reads the tables at ``<folder>/<name>.parquet`` with fixed schemas. Each table may be a file or a folder."""

    spark: SparkSession
    folder: str

    def source(self, service: Service) -> str:
        """Return the path of a service's table, for use as the source of a landing job."""
        return f"{self.folder}/{service.name}_trips.parquet"

    def rows(self, service: Service) -> DataFrame:
        """Read all published rows of a service, each with the ``source_month`` of its file."""
        return self._read(
            f"{service.name}_trips",
            schemas.build_schema(schemas.SOURCE_MONTH, service.schema),
        )

    def feeds(self, *services: Service) -> dict[Service, DataFrame]:
        """Return a DataFrame for each given service, defaulting to all four."""
        return {service: self.rows(service) for service in services or SERVICES}

    def months(self, service: Service) -> list[str]:
        """List a service's published months in ascending order."""
        return list_source_months(self.rows(service))

    def corrections(self) -> list[tuple[str, int]]:
        """List the month and revision of every corrected file in ascending order."""
        return sorted(
            map(
                tuple,
                self.reissues.select("source_month", "revision").distinct().collect(),
            )
        )

    @property
    def corrections_source(self) -> str:
        """The path of the corrections table."""
        return f"{self.folder}/hv_reissues.parquet"

    @property
    def hv(self) -> DataFrame:
        """The high-volume rows as originally published."""
        return self.rows(HV)

    @property
    def reissues(self) -> DataFrame:
        """Rows from corrected high-volume files. Each file is identified by ``source_month`` and ``revision``."""
        return self._read("hv_reissues", schemas.HV_REISSUES)

    @property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return self._read("zone_lookup", schemas.ZONE_LOOKUP)

    @property
    def file_columns(self) -> DataFrame:
        """The published schema of each monthly file."""
        return self._read("file_columns", schemas.FILE_COLUMNS)

    @property
    def load_runs(self) -> DataFrame:
        """The scheduler's log of load attempts."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def list_source_months(df: DataFrame) -> list[str]:
    """List the distinct ``source_month`` values in ascending order."""
    return sorted(month for (month,) in df.select("source_month").distinct().collect())
