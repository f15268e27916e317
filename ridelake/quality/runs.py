"""Month coverage and freshness checks based on the scheduler's run log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.clock import (
    lagged_month,
    seconds_between,
    timestamp_ntz_literal,
    year_label,
)
from ridelake.functions.labels import map_values
from ridelake.models.services import Feeds
from ridelake.operators.frames import sum_or_zero, aggregate_by, union_all
from ridelake.schemas import FHV, GREEN, HV, YELLOW

# Maps each scheduled job to the service it loads and its lag in months behind the logical date.
JOBS = {
    "hv_cumulative": (HV, 2),
    "hv_month_table": (HV, 3),
    "hv_direct": (HV, 3),
    "yellow": (YELLOW, 0),
    "green": (GREEN, 0),
    "fhv": (FHV, 0),
}

_SUCCESS_FILTER = "run_state = 'success'"


def with_data_month(runs: DataFrame) -> DataFrame:
    """Filter to runs of known jobs and add the ``data_month`` that each run was scheduled to load."""
    lag_months = map_values(
        "job_name", {job_name: lag for job_name, (_, lag) in JOBS.items()}
    )
    return runs.filter(F.col("job_name").isin(*JOBS)).withColumn(
        "data_month", lagged_month("logical_date", lag_months)
    )


def get_successful_months(runs: DataFrame, job_name: str) -> set[str]:
    """Return the data months for which a job has a successful run."""
    successful_runs = (
        with_data_month(runs)
        .filter(F.col("job_name") == job_name)
        .filter(_SUCCESS_FILTER)
    )
    return {
        month for (month,) in successful_runs.select("data_month").distinct().collect()
    }


def check_month_coverage(runs: DataFrame, feeds: Feeds) -> DataFrame:
    """Classify each job's data months as ``missing``, ``loaded`` (once) or ``repeated`` (loaded more than once)."""
    published_counts = [
        aggregate_by(
            df, F.col("source_month").alias("data_month"), published_rows=F.count("*")
        ).withColumn(
            "job_name",
            F.explode(
                F.lit(
                    [
                        job_name
                        for job_name, (job_service, _) in JOBS.items()
                        if job_service is service
                    ]
                )
            ),
        )
        for service, df in feeds.items()
    ]
    success_count = F.count_if(F.expr(_SUCCESS_FILTER))
    run_order = F.when(F.isnotnull("run_id"), F.struct("started_at", "run_id"))
    return aggregate_by(
        union_all([with_data_month(runs), *published_counts]),
        "job_name",
        "data_month",
        year_folder=year_label("data_month"),
        published_rows=sum_or_zero("published_rows"),
        attempts=F.count("run_id"),
        successes=success_count,
        last_state=F.max_by("run_state", run_order),
        verdict=F.when(success_count == 0, "missing")
        .when(success_count == 1, "loaded")
        .otherwise("repeated"),
    )


def freshness(
    df: DataFrame,
    source_column: str,
    loaded_at: str,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Check that each source's latest load is at most ``max_age`` old at ``as_of``.

    ``source_column`` and ``loaded_at`` are column names. A source with no load is an error. The system
    clock is never read, so the check is reproducible.
    """
    as_of_ts = timestamp_ntz_literal(as_of)
    latest_load_ts = F.max(F.when(F.col(loaded_at) <= as_of_ts, F.col(loaded_at)))
    age_seconds = seconds_between(latest_load_ts, as_of_ts)
    status = F.when(age_seconds <= max_age.total_seconds(), "pass").otherwise("error")
    return aggregate_by(
        df,
        source_column,
        loaded_at=latest_load_ts,
        age_seconds=age_seconds,
        test_status=status,
    )


def check_load_freshness(
    runs: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=6),
    loaded_at: str = "finished_at",
) -> DataFrame:
    """Check that every job in the run log has a successful run within ``max_age`` before ``as_of``."""
    loads = runs.withColumn(
        loaded_at, F.when(F.expr(_SUCCESS_FILTER), F.col(loaded_at))
    )
    return freshness(loads, "job_name", loaded_at, as_of, max_age)
