"""Quality gate that validates each monthly taxi batch before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.money import finite
from ridelake.models.zones import with_orphan_flag
from ridelake.operators.frames import alias_columns, sum_or_zero, aggregate_by
from ridelake.schemas import Service
from ridelake.sources.dataset import list_source_months
from ridelake.storage.partitioned import partition_overwriter, read_or_empty
from ridelake.storage.scratch import materialize


def validate_batches(batches: DataFrame, zones: DataFrame) -> DataFrame:
    """Validate each ``source_month`` of a taxi service.

    A pickup zone with no finite ``total_amount`` would have null revenue, so the batch status is ``error``.
    Pickups in zones missing from the lookup only result in ``warn``.
    """
    zone_counts = aggregate_by(
        batches,
        "source_month",
        "pulocationid",
        trips=F.count("*"),
        totals=F.count(finite("total_amount")),
    )
    batch_metrics = aggregate_by(
        with_orphan_flag(zone_counts, zones, "pulocationid", "orphan"),
        "source_month",
        row_count=F.sum("trips"),
        null_revenue_zones=F.count_if(F.col("totals") == 0),
        orphan_pickups=sum_or_zero(F.when(F.col("orphan"), F.col("trips"))),
    )
    status = F.when(F.col("null_revenue_zones") > 0, "error").when(
        F.col("orphan_pickups") > 0, "warn"
    )
    return batch_metrics.withColumn("batch_status", status.otherwise("pass"))


def publish_validated_months(
    service: Service, batches: DataFrame, zones: DataFrame, root: str
) -> DataFrame:
    """Publish each month of a taxi service that has no validation errors, in full and unmodified.

    A failed month leaves previously published data intact and does not block other months. Trips are
    written to ``<root>/<service>`` and validation results to ``<root>/test_report``. Returns the results
    with each month's ``published_rows`` count after the write.
    """
    spark = batches.sparkSession
    table_path = f"{root}/{service.name}"
    results = materialize(
        validate_batches(batches, zones).select(
            *alias_columns(service_type=F.lit(service.name)), "*"
        )
    )
    partition_overwriter(results, "service_type", "source_month").parquet(
        f"{root}/test_report"
    )
    if valid_months := list_source_months(
        results.filter(F.col("batch_status") != "error")
    ):
        partition_overwriter(
            batches.filter(F.col("source_month").isin(valid_months)), "source_month"
        ).parquet(table_path)
    published_counts = aggregate_by(
        read_or_empty(spark, table_path, batches.schema),
        "source_month",
        published_rows=F.count("*"),
    )
    report = results.join(published_counts, "source_month", "left").fillna(
        {"published_rows": 0}
    )
    return report.select(*results.columns, "published_rows")
