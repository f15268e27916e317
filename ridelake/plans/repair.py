"""Repair an append-only trip table that has duplicate or missing rows after repeated or failed appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.clock import is_in_dates
from ridelake.operators.checksums import checksum
from ridelake.operators.frames import sum_or_zero, aggregate_by, union_all
from ridelake.schemas import HV
from ridelake.storage import filesystem
from ridelake.storage.partitioned import (
    PICKUP_DATE,
    distinct_dates,
    read_date_partitioned,
    replace_dates,
    with_pickup_date,
)
from ridelake.storage.raw_area import RawArea
from ridelake.storage.scratch import materialize
from ridelake.storage.swap import recover_rewrites


def repair_table(spark: SparkSession, raw_root: str, target: str) -> DataFrame:
    """Make a date-partitioned table match the raw files exactly, rewriting only the partitions that differ.

    Checksums detect mismatches without shuffling trip rows, even when row counts agree; only those partitions get
    a full row comparison. Returns, per date, ``stored_rows``, ``surplus_rows`` and ``missing_rows`` before the repair,
    whether it was ``rewritten``, and its ``row_count`` afterwards. An interrupted repair is safe to rerun.
    """
    raw_area = RawArea(spark, raw_root)
    if filesystem.exists(spark, f"{target}/_spark_metadata"):
        raise ValueError(
            f"{target} belongs to a stream, whose log would hide the mended files"
        )
    if filesystem.exists(spark, target) and not raw_area.months(HV):
        raise FileNotFoundError(
            f"{raw_root} has no high-volume months, so a repair would empty the table"
        )
    recover_rewrites(spark, target)
    raw_df = with_pickup_date(raw_area.read(HV).select(*HV.columns))
    signed_df = raw_df.withColumn("sign", F.lit(-1)).union(
        read_date_partitioned(spark, target, HV.schema).withColumn("sign", F.lit(1))
    )

    checksums_df = materialize(
        aggregate_by(
            signed_df,
            PICKUP_DATE,
            "sign",
            rows=F.count("*"),
            checksum=checksum(HV.columns),
        )
    )
    mismatched_dates = distinct_dates(
        aggregate_by(
            checksums_df, PICKUP_DATE, "rows", "checksum", sides=F.count("*")
        ).filter("sides = 1")
    )
    row_diff_df = aggregate_by(
        signed_df.filter(is_in_dates(PICKUP_DATE, mismatched_dates)),
        PICKUP_DATE,
        *HV.columns,
        excess=F.sum("sign"),
    )
    surplus_count = F.expr("sum(greatest(excess, 0))")
    missing_count = F.expr("sum(greatest(-excess, 0))")
    partition_diff_df = materialize(
        aggregate_by(
            row_diff_df,
            PICKUP_DATE,
            surplus_rows=surplus_count,
            missing_rows=missing_count,
        )
    )
    replace_dates(raw_df, target, mismatched_dates)

    counts_before_df = checksums_df.filter("sign > 0").selectExpr(
        PICKUP_DATE, "rows AS stored_rows"
    )
    counts_after_df = aggregate_by(
        read_date_partitioned(spark, target, HV.schema),
        PICKUP_DATE,
        row_count=F.count("*"),
    )
    return aggregate_by(
        union_all([counts_before_df, partition_diff_df, counts_after_df]),
        PICKUP_DATE,
        **{
            name: sum_or_zero(name)
            for name in ("stored_rows", "surplus_rows", "missing_rows")
        },
        rewritten=F.count("surplus_rows") > 0,
        row_count=sum_or_zero("row_count"),
    )
