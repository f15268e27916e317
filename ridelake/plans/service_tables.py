"""Rebuild the yellow, green and fhv tables from their raw directories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridelake.schemas import OTHER_SERVICES, Service, build_schema
from ridelake.session import run_concurrently
from ridelake.sources.parquet import conform
from ridelake.storage.partitioned import PICKUP_DATE, with_pickup_date
from ridelake.storage.raw_area import RAW_PARTITION_SCHEMA, SAMPLE_MONTH, RawArea
from ridelake.storage.warehouse import Warehouse


def register_raw_files(
    warehouse: Warehouse,
    service: Service,
    raw_root: str,
    sample_month: str = SAMPLE_MONTH,
) -> DataFrame:
    """Register an external table over a service's raw files, using the schema of a sample month.

    No data is copied. Columns missing from the sample are ignored, and columns missing from another month
    are null for that month. SQL on this table cannot read a column from a file that stores it in an incompatible type.
    """
    raw_area = RawArea(warehouse.spark, raw_root)
    table_name = f"{service.name}_external"
    schema = build_schema(
        raw_area.stored_schema(service, sample_month), RAW_PARTITION_SCHEMA
    )
    warehouse.register_external(
        table_name, raw_area.service_folder(service), schema, RAW_PARTITION_SCHEMA.names
    )
    return warehouse.table(table_name)


def rebuild_service_tables(
    warehouse: Warehouse,
    raw_root: str,
    services: Sequence[Service] = OTHER_SERVICES,
    sample_month: str = SAMPLE_MONTH,
) -> dict[Service, str]:
    """Rebuild each service's table with its ``kept_schema``, partitioned by that service's pickup date.

    The external table determines the available columns, but each month is read with its own source types.
    Tables are fully overwritten, so no stale partitions remain. Returns the table name for each service.
    """

    def rebuild_table(service: Service) -> str:
        external_columns = {
            column.lower()
            for column in register_raw_files(
                warehouse, service, raw_root, sample_month
            ).columns
        }
        raw_df = RawArea(warehouse.spark, raw_root).read(service)
        conformed_df = conform(
            raw_df.drop(*set(service.columns) - external_columns), service.kept_schema
        )
        table_name = f"{service.name}_trips"
        warehouse.replace_table(
            table_name,
            with_pickup_date(conformed_df, service.pickup),
            partition_by=PICKUP_DATE,
        )
        return table_name

    return dict(
        zip(
            services,
            run_concurrently(warehouse.spark, rebuild_table, services),
            strict=True,
        )
    )
