"""End-to-end pipeline for the yellow, green and fhv feeds, from published files to revenue per zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ridelake.models.revenue import aggregate_service_revenue
from ridelake.plans.landing import land_months
from ridelake.plans.progress import Progress, log_progress
from ridelake.plans.service_tables import rebuild_service_tables
from ridelake.schemas import OTHER_SERVICES, Service
from ridelake.session import run_concurrently
from ridelake.sources.published import list_published_months
from ridelake.storage.raw_area import SAMPLE_MONTH
from ridelake.storage.warehouse import Warehouse

SERVICE_REVENUE = "service_zone_revenue"


def run_services(
    warehouse: Warehouse,
    source: str,
    zones: DataFrame,
    raw_root: str,
    sample_month: str = SAMPLE_MONTH,
    on_progress: Callable[[Progress], None] = log_progress,
) -> DataFrame:
    """Land the yellow, green and fhv files, rebuild their tables, and publish and return their revenue per zone.

    ``source`` is a path template with a ``{service}`` placeholder. Landed files are skipped if unchanged and
    tables are fully overwritten, so rerunning resumes an interrupted run. A failed stage raises an
    exception and leaves the published revenue table unchanged.
    """
    spark = warehouse.spark

    def land_service(service: Service) -> None:
        service_source = source.replace("{service}", service.name)
        land_months(
            spark,
            service,
            list_published_months(spark, service_source),
            service_source,
            raw_root,
        )

    run_concurrently(spark, land_service, OTHER_SERVICES)
    on_progress(Progress("landed"))
    table_names = rebuild_service_tables(
        warehouse, raw_root, OTHER_SERVICES, sample_month
    )
    on_progress(Progress("loaded"))
    service_dfs = {
        service: warehouse.table(name) for service, name in table_names.items()
    }
    warehouse.replace_table(
        SERVICE_REVENUE, aggregate_service_revenue(service_dfs, zones)
    )
    on_progress(Progress("published"))
    return warehouse.table(SERVICE_REVENUE)
