"""Load monthly high-volume data into the cumulative table: scheduled loads, backfills and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators.frames import create_local_dataframe, aggregate_by
from ridelake.periods import month_range, shift_month
from ridelake.plans.landing import PUBLICATION_LAG
from ridelake.schemas import HV
from ridelake.session import run_concurrently
from ridelake.sources.dataset import Dataset
from ridelake.sources.parquet import conform, read_conformed
from ridelake.sources.published import read_published
from ridelake.storage.formats import FileFormat, resolve_table_format
from ridelake.storage.partitioned import append_by_date, with_pickup_date
from ridelake.storage.raw_area import RawArea
from ridelake.storage.trip_table import TripTable


def load_month(
    spark: SparkSession,
    month: str,
    raw_root: str,
    target: str,
    storage: FileFormat | None = None,
) -> None:
    """Load one raw month into the cumulative table, partitioned by pickup date.

    Reloading a month overwrites its rows if its raw files have changed, and is otherwise a no-op. A month
    that has since been corrected is not overwritten. The table keeps the file format of its first load.
    """
    raw_area = RawArea(spark, raw_root)
    table = TripTable(spark, target, resolve_table_format(spark, target, storage))
    trips = raw_area.read_month(HV, month)
    source_digest = raw_area.listing_digest(HV, month)
    if not table.revision(month) and table.origin(month) != source_digest:
        table.replace_month(month, trips, origin=source_digest)


def load_months(
    spark: SparkSession,
    months: Sequence[str],
    raw_root: str,
    target: str,
    storage: FileFormat | None = None,
) -> None:
    """Load several raw months. Each commits independently, so completed months survive an interrupted run."""
    run_concurrently(
        spark, lambda month: load_month(spark, month, raw_root, target, storage), months
    )


def load_published(
    dataset: Dataset, target: str, months: Sequence[str] | None = None
) -> TripTable:
    """Load a dataset's high-volume months (all by default) directly into a cumulative table."""
    table = TripTable(dataset.spark, target)
    table.create()
    if months := dataset.months(HV) if months is None else months:
        monthly_dfs = read_published(dataset.spark, dataset.source(HV), months)
        run_concurrently(
            dataset.spark,
            lambda month: table.replace_month(
                month, conform(monthly_dfs[month], HV.schema)
            ),
            monthly_dfs,
        )
    return table


def backfill(
    spark: SparkSession,
    start: str,
    end: str,
    raw_root: str,
    target: str,
    lag: int = PUBLICATION_LAG,
) -> DataFrame:
    """Load only the months in a schedule range that are missing from the cumulative table.

    ``start`` and ``end`` are logical months. A month whose load was interrupted counts as missing. Returns
    each data month's ``outcome``, which is ``unavailable``, ``kept`` or ``loaded``, and its ``row_count``.
    """
    table = TripTable(spark, target)
    landed_months = RawArea(spark, raw_root).months(HV)
    loaded_months = table.revisions()
    outcomes = {
        month: (
            "unavailable"
            if month not in landed_months
            else "kept" if month in loaded_months else "loaded"
        )
        for month in month_range(shift_month(start, -lag), shift_month(end, -lag))
    }
    load_months(
        spark,
        [month for month in outcomes if outcomes[month] == "loaded"],
        raw_root,
        target,
    )

    trips = table.read().filter(
        F.col("source_month").isin([m for m in outcomes if m in landed_months])
    )
    counts = aggregate_by(trips, "source_month", row_count=F.count("*"))
    report = create_local_dataframe(
        spark, outcomes.items(), "source_month string, outcome string"
    )
    return report.join(counts, "source_month", "left").fillna({"row_count": 0})


def apply_corrections(reissues: DataFrame, target: str) -> dict[str, int]:
    """Overwrite months of the cumulative table with corrected files, and return the applied revisions by month.

    ``reissues`` contains complete files, identified by ``source_month`` and ``revision``. Since a file replaces
    its entire month, only the latest revision is written, and only if it is newer than the current one.
    Rows from other source months with the same pickup dates are preserved.
    """
    spark = reissues.sparkSession
    table = TripTable(spark, target)
    current_revisions = table.revisions()
    latest_revisions = aggregate_by(
        reissues, "source_month", revision=F.max("revision")
    ).collect()
    pending = {
        month: revision
        for month, revision in sorted(latest_revisions)
        if revision > current_revisions.get(month, -1)
    }

    def apply_revision(month: str) -> None:
        trips = reissues.filter(
            (F.col("source_month") == month) & (F.col("revision") == pending[month])
        )
        table.replace_month(month, trips, pending[month])

    run_concurrently(spark, apply_revision, pending)
    return pending


def append_file(
    spark: SparkSession,
    path: str,
    target: str,
    month: str | None = None,
    storage: FileFormat | None = None,
) -> None:
    """Append a published file directly to a table partitioned by pickup date, keeping no raw copy.

    This is not idempotent: appending a file twice duplicates its rows. If ``month`` is given, ``path`` is
    a source of monthly files in the form the landing jobs accept.
    """
    if month is None:
        trips = read_conformed(spark, path, HV.schema)
    else:
        trips = conform(read_published(spark, path, [month])[month], HV.schema)
    append_by_date(with_pickup_date(trips), target, storage)
