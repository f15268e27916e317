"""The zone dimension and zone lookup joins for trips.

These joins use no broadcast hints. The lookup is read from files, so Spark knows its size: it
broadcasts a lookup that fits under ``spark.sql.autoBroadcastJoinThreshold``, as a city's few hundred
zones do, and otherwise uses a shuffle join in which adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.labels import UNKNOWN_LOCATION, green_service_zone

LOOKUP_TYPES = {"locationid": "decimal(38,9)"}


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension from the lookup, relabelling borough service zones as green taxi zones."""
    service_zone = green_service_zone("service_zone").alias("service_zone")
    return lookup.select("locationid", "borough", "zone_name", service_zone)


def places(zones: DataFrame) -> DataFrame:
    """Filter out the placeholder zones for unknown locations."""
    return zones.filter(~F.col("service_zone").eqNullSafe(UNKNOWN_LOCATION))


def with_zone_attributes(
    rows: DataFrame, zones: DataFrame, zone_id_col: str, **attributes: str
) -> DataFrame:
    """Left join zone attributes on ``zone_id_col``, each specified as ``new_name="lookup_column"``.

    Rows with a null or unmatched id are kept with null attributes.
    """
    # Using the same projection for pickup and drop-off lets Spark reuse one broadcast for both joins.
    select_exprs = (f"{column} AS {name}" for name, column in attributes.items())
    lookup = zones.selectExpr("cast(locationid AS bigint) AS zone_key", *select_exprs)
    return rows.join(lookup, F.col(zone_id_col) == F.col("zone_key"), "left").drop(
        "zone_key"
    )


def with_pickup_borough(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_borough`` by looking up ``pulocationid``."""
    return with_zone_attributes(rows, zones, "pulocationid", pickup_borough="borough")


def filter_known_zones(
    rows: DataFrame, zones: DataFrame, *zone_id_cols: str
) -> DataFrame:
    """Keep rows where every column in ``zone_id_cols`` has a match in ``zones``."""
    for zone_id_col in zone_id_cols:
        zone_keys = zones.selectExpr("cast(locationid AS bigint) AS zone_key")
        rows = rows.join(
            zone_keys, F.col(zone_id_col) == F.col("zone_key"), "left_semi"
        )
    return rows


def with_orphan_flag(
    rows: DataFrame, zones: DataFrame, zone_id_col: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true when ``zone_id_col`` is non-null but has no match in ``zones``."""
    joined = with_zone_attributes(rows, zones, zone_id_col, **{flag_col: "locationid"})
    return joined.withColumn(flag_col, F.isnotnull(zone_id_col) & F.isnull(flag_col))
