"""Named tables and views in one catalog database, with their files and definitions under one root folder."""

from __future__ import annotations

import atexit
import json
import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.storage import filesystem
from ridelake.storage.formats import PARQUET, FileFormat
from ridelake.storage.partitioned import rebalance
from ridelake.storage.records import read_record, write_record
from ridelake.storage.scratch import scratch_folder
from ridelake.storage.swap import archive_folders

DEFAULT_DATABASE = "ridelake"

log = logging.getLogger(__name__)


class TableExistsError(RuntimeError):
    """Raised when a table already exists and must not be overwritten."""


@dataclass(frozen=True)
class TableDescription:
    """Catalog comments for a table or view and its columns."""

    summary: str = ""
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _RelationDefinition:
    """The DDL following the name in a ``CREATE`` statement. Tables also have a ``slot`` or an external ``path``."""

    clauses: str
    slot: str | None = None
    path: str | None = None
    is_partitioned: bool = False
    reads: list[str] = field(default_factory=list)


class Warehouse:
    """A database whose tables are replaced in full, and only after a successful build.

    Each table has two blue/green slots, ``<root>/<name>/a`` and ``b``. A build writes to the inactive
    slot and then points the table at it. A failed build leaves the published table unchanged, and
    in-flight queries on the previous build can finish.

    Definitions are also persisted under the root, so a later session can restore all tables and views,
    including partitions, buckets and descriptions, from that path without a metastore.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        stored_database = read_record(spark, f"{self.root}/_database")
        self.database = _validate_name(database or stored_database or DEFAULT_DATABASE)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.root)}"
        )
        if stored_database is None:
            write_record(spark, f"{self.root}/_database", self.database)
        for folder in filesystem.glob(spark, f"{self.root}/*/_definition"):
            self._attach(folder.segment(1))

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is dropped when the application exits."""
        warehouse = cls(
            spark,
            scratch_folder(spark, "warehouse"),
            f"ridelake_scratch_{uuid.uuid4().hex[:12]}",
        )
        atexit.register(_drop_scratch_databases, spark, warehouse.database)
        return warehouse

    def for_trials(self) -> Warehouse:
        """Return the ``<database>_trial`` warehouse for testing builds without affecting published tables."""
        return Warehouse(
            self.spark, f"{self.root}/trial-builds", f"{self.database}_trial"
        )

    def close(self) -> None:
        """Unregister this warehouse's tables and views, keeping files and definitions so it can be reopened."""
        for name in self.names():
            if self.location(name):
                self._release(name)
            elif self._definition(name):
                self.spark.sql(f"DROP VIEW {self.full_name(name)}")

    def full_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"{self.database}.{_validate_name(name)}"

    def has(self, name: str) -> bool:
        """Return whether a table or view exists."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def table(self, name: str) -> DataFrame:
        """Read a table or view."""
        return self.spark.table(self.full_name(name))

    def table_by_splits(self, name: str) -> DataFrame:
        """Read a table's files in even splits. A bucketed scan uses one task per bucket, regardless of skew."""
        return self.spark.read.schema(self.table(name).schema).parquet(
            self.location(name)
        )

    def location(self, name: str) -> str | None:
        """Return a table's data path, or ``None`` for a view or an unknown name."""
        definition = self._definition(name)
        return definition and self._folder(name, definition)

    def describe(self, name: str) -> dict:
        """Return catalog metadata for a table or view, such as its ``type``, ``comment`` and ``columns``."""
        if not self.has(name):
            return {}
        (row,) = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.full_name(name)} AS JSON"
        ).collect()
        return json.loads(row[0])

    def sql(self, query: str) -> DataFrame:
        """Run SQL, resolving unqualified names against this warehouse's database."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def names(self, prefix: str = "") -> list[str]:
        """List the table and view names that start with ``prefix``."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(
            row.tableName
            for row in tables
            if row.namespace and row.tableName.startswith(prefix)
        )

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        description: TableDescription = TableDescription(),
        storage: FileFormat = PARQUET,
    ) -> None:
        """Create or replace a table, including all of its partitions."""
        writer = (
            rebalance(df, partition_by).write.partitionBy(partition_by)
            if partition_by
            else df.write
        )
        slot = self._free_slot(name)
        storage.write(
            writer.mode("overwrite").option("partitionOverwriteMode", "static"),
            f"{self.root}/{name}/{slot}",
        )
        clauses = _build_table_clauses(
            df.schema, [partition_by] if partition_by else [], description, storage
        )
        self._define(
            name, _RelationDefinition(clauses, slot, is_partitioned=bool(partition_by))
        )

    @contextmanager
    def replacing_table(
        self,
        name: str,
        schema: StructType,
        partition_by: str,
        description: TableDescription = TableDescription(),
    ) -> Iterator[str]:
        """Yield an empty folder for Parquet partitions and publish it as the table if the ``with`` block succeeds."""
        slot = self._free_slot(name)
        archive_folders(self.spark, f"{self.root}/{name}", [slot])
        filesystem.make_folder(self.spark, folder := f"{self.root}/{name}/{slot}")
        yield folder
        self._define(
            name,
            _RelationDefinition(
                _build_table_clauses(schema, [partition_by], description),
                slot,
                is_partitioned=True,
            ),
        )

    def replace_bucketed_table(
        self, name: str, df: DataFrame, bucket_key: str, num_buckets: int
    ) -> None:
        """Create or replace a table bucketed and sorted by ``bucket_key``.

        Point lookups read a single bucket, and joins and aggregations on the key avoid a shuffle. A
        skewed key is written by multiple tasks, producing multiple files in its bucket.
        """
        slot = self._free_slot(name)
        staging_table = f"pending__{name}"
        writer = (
            rebalance(df, bucket_key)
            .write.bucketBy(num_buckets, bucket_key)
            .sortBy(bucket_key)
        )
        # Spark only supports bucketed writes through the catalog.
        writer.saveAsTable(
            self.full_name(staging_table),
            "parquet",
            "overwrite",
            path=f"{self.root}/{name}/{slot}",
        )
        self._release(staging_table)
        bucket_clause = f"CLUSTERED BY (`{bucket_key}`) SORTED BY (`{bucket_key}`) INTO {num_buckets:d} BUCKETS"
        self._define(
            name,
            _RelationDefinition(
                f"{_build_table_clauses(df.schema)} {bucket_clause}", slot
            ),
        )

    def create_table(
        self, name: str, df: DataFrame, storage: FileFormat = PARQUET
    ) -> None:
        """Create a table. If it already exists, raise :class:`TableExistsError` without modifying it."""
        if self.has(name):
            raise TableExistsError(f"{self.full_name(name)} exists already")
        self.replace_table(name, df, storage=storage)

    def sync_partitions(self, name: str) -> None:
        """Sync the catalog with partitions that were added, replaced or removed in the table's folder."""
        self.spark.sql(f"REPAIR TABLE {self.full_name(name)} SYNC PARTITIONS")

    def replace_view(
        self,
        name: str,
        query: str,
        reads: Sequence[str] = (),
        description: TableDescription = TableDescription(),
    ) -> None:
        """Create or replace a view. ``reads`` lists the dependencies that ``query`` references by unqualified name."""
        columns = self.sql(query).columns if description.columns else []
        column_ddl = ", ".join(
            f"`{column}`{_build_comment_clause(description.columns.get(column))}"
            for column in columns
        )
        clauses = f"{column_ddl and f'({column_ddl})'}{_build_comment_clause(description.summary)} WITH SCHEMA TYPE EVOLUTION AS {query}"
        self._define(name, _RelationDefinition(clauses, reads=list(reads)))

    def register_external(
        self, name: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
    ) -> None:
        """Register Parquet files as an external table without copying them. Dropping the table keeps the files.

        Columns missing from a file are read as null, and columns not in the schema are ignored.
        """
        clauses = _build_table_clauses(schema, partition_by)
        folder = filesystem.qualify_path(self.spark, path)
        self._define(
            name,
            _RelationDefinition(
                clauses, path=folder, is_partitioned=bool(partition_by)
            ),
        )

    def _definition(self, name: str) -> _RelationDefinition | None:
        record = read_record(
            self.spark, f"{self.root}/{_validate_name(name)}/_definition"
        )
        return record and _RelationDefinition(**record)

    def _folder(self, name: str, definition: _RelationDefinition) -> str | None:
        return (
            f"{self.root}/{name}/{definition.slot}"
            if definition.slot
            else definition.path
        )

    def _free_slot(self, name: str) -> str:
        return "b" if (self.location(name) or "").endswith("/a") else "a"

    def _define(self, name: str, definition: _RelationDefinition) -> None:
        previous = self._definition(name)
        can_set_location = (
            previous
            and previous.clauses == definition.clauses
            and not definition.is_partitioned
        )
        if can_set_location and definition.slot and self.has(name):
            # Use a single catalog operation so the table stays visible to readers.
            location = _quote_sql_string(self._folder(name, definition))
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} SET LOCATION {location}"
            )
        else:
            self._register(name, definition)
        if definition != previous:
            write_record(
                self.spark, f"{self.root}/{name}/_definition", asdict(definition)
            )

    def _register(self, name: str, definition: _RelationDefinition) -> None:
        folder = self._folder(name, definition)
        if folder is None:
            self.sql(
                f"CREATE OR REPLACE VIEW {self.full_name(name)} {definition.clauses}"
            )
            return
        # Use a staging name until all partitions are registered in the catalog.
        staging_table = f"pending__{name}"
        self._release(staging_table)
        self.spark.sql(
            f"CREATE TABLE {self.full_name(staging_table)} {definition.clauses} LOCATION {_quote_sql_string(folder)}"
        )
        if definition.is_partitioned:
            self.sync_partitions(staging_table)
        self._release(name)
        self.spark.sql(
            f"ALTER TABLE {self.full_name(staging_table)} RENAME TO {self.full_name(name)}"
        )

    def _attach(self, name: str) -> None:
        """Register a stored definition that is missing from the catalog, starting with its dependencies."""
        if self.has(name) or not (definition := self._definition(name)):
            return
        for dependency in definition.reads:
            self._attach(dependency)
        try:
            self._register(name, definition)
        except AnalysisException as error:
            log.warning(
                "%s is left out until it is published again: %s",
                name,
                error.getMessage(),
            )

    def _release(self, name: str) -> None:
        """Drop a table from the catalog. Only external tables are allowed, since their files are preserved."""
        if table_type := self.describe(name).get("type"):
            if table_type != "EXTERNAL":
                raise TableExistsError(
                    f"{self.full_name(name)} exists and is not an external table"
                )
            self.spark.sql(f"DROP TABLE {self.full_name(name)}")


def _build_table_clauses(
    schema: StructType,
    partition_by: Sequence[str] = (),
    description: TableDescription = TableDescription(),
    storage: FileFormat = PARQUET,
) -> str:
    column_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}{_build_comment_clause(description.columns.get(column.name))}"
        for column in schema
    )
    clauses = f"({column_ddl}) USING {storage.name}{_build_comment_clause(description.summary)}"
    if options := ", ".join(
        f"{_quote_sql_string(key)} {_quote_sql_string(str(value))}"
        for key, value in storage.settings.items()
    ):
        clauses += f" OPTIONS ({options})"
    return (
        f"{clauses} PARTITIONED BY ({', '.join(partition_by)})"
        if partition_by
        else clauses
    )


def _build_comment_clause(text: str | None) -> str:
    return f" COMMENT {_quote_sql_string(text)}" if text else ""


def _drop_scratch_databases(spark: SparkSession, database: str) -> None:
    """Drop the scratch databases if a session is still active, so they do not accumulate in a shared metastore."""
    if SparkSession.getActiveSession() is not None:
        for name in (f"{database}_trial", database):
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


def _validate_name(name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"names hold only lower-case letters, digits and underscores: {name!r}"
        )
    return name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
