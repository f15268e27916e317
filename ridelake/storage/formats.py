"""Table file formats and their read/write options."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ridelake.storage.records import read_record, write_record

# By default, text formats truncate timestamps to milliseconds, and CSV trims whitespace and conflates null with "".
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": _MICROSECOND_TIMESTAMP_OPTIONS
    | _PRESERVE_WHITESPACE_OPTIONS
    | {"header": "true", "escape": '"', "multiLine": "true", "nullValue": r"\N"},
}


@dataclass(frozen=True)
class FileFormat:
    """A file format that Spark can write. The caller's ``options`` override the lossless defaults."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_text(self) -> bool:
        """Whether this is a text format with no embedded column types."""
        return self.name.lower() in _LOSSLESS_OPTIONS

    @property
    def settings(self) -> dict[str, str]:
        """The effective read and write options, including defaults."""
        return {**_LOSSLESS_OPTIONS.get(self.name.lower(), {}), **self.options}

    def write(self, writer: DataFrameWriter, path: str) -> None:
        """Save the writer's data to ``path`` in this format."""
        writer.format(self.name).options(**self.settings).save(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read files in this format with an explicit schema to avoid type inference."""
        return (
            spark.read.format(self.name)
            .options(**self.settings)
            .schema(schema)
            .load(path)
        )

    def record_for(self, spark: SparkSession, table: str) -> None:
        """Save this format in the table's metadata for later loads and reads, unless one is already recorded."""
        if read_record(spark, f"{table}/_format") is None:
            write_record(spark, f"{table}/_format", asdict(self))


PARQUET = FileFormat()


def resolve_table_format(
    spark: SparkSession, table: str, requested_format: FileFormat | None = None
) -> FileFormat:
    """Return the format recorded by the table's first load, falling back to ``requested_format``, then Parquet.

    Raises ``ValueError`` if the requested and recorded formats differ, since a table cannot mix formats.
    """
    metadata = read_record(spark, f"{table}/_format")
    resolved_format = (
        FileFormat(**metadata) if metadata else requested_format or PARQUET
    )
    if requested_format not in (None, resolved_format):
        raise ValueError(
            f"{table} is stored as {resolved_format} and cannot take {requested_format}"
        )
    return resolved_format
