"""Explicit schemas for the four trip feeds and their lookup and metadata tables.

Every field is nullable. Timestamps are ``timestamp_ntz``: local wall-clock time with no time zone conversion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
CENTS = DecimalType(38, 2)
EXACT = DecimalType(38, 9)


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True, eq=False)
class Service:
    """Schema and column metadata for one feed of monthly trip files.

    ``drifting`` lists the columns with frequent schema drift (type changes between months). They
    are excluded from the service's date-partitioned table.
    """

    name: str
    schema: StructType
    pickup: str = "pickup_datetime"
    dropoff: str = "dropoff_datetime"
    drifting: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return self.name

    @property
    def columns(self) -> list[str]:
        """The column names of a source trip file."""
        return self.schema.fieldNames()

    @property
    def kept_schema(self) -> StructType:
        """The schema of the service's table, excluding the ``drifting`` columns."""
        return StructType(
            [field for field in self.schema if field.name not in self.drifting]
        )


HV = Service(
    "hv",
    build_schema(
        hvfhs_license_num=TEXT,
        dispatching_base_num=TEXT,
        originating_base_num=TEXT,
        request_datetime=TIME,
        on_scene_datetime=TIME,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=LONG,
        dolocationid=LONG,
        trip_miles=DOUBLE,
        trip_time=LONG,
        base_passenger_fare=DOUBLE,
        tolls=DOUBLE,
        bcf=DOUBLE,
        sales_tax=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
        tips=DOUBLE,
        driver_pay=DOUBLE,
        shared_request_flag=TEXT,
        shared_match_flag=TEXT,
        access_a_ride_flag=TEXT,
        wav_request_flag=TEXT,
        wav_match_flag=TEXT,
    ),
)

YELLOW = Service(
    "yellow",
    build_schema(
        vendorid=LONG,
        tpep_pickup_datetime=TIME,
        tpep_dropoff_datetime=TIME,
        passenger_count=LONG,
        trip_distance=DOUBLE,
        ratecodeid=LONG,
        store_and_fwd_flag=TEXT,
        pulocationid=LONG,
        dolocationid=LONG,
        payment_type=LONG,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        congestion_surcharge=DOUBLE,
        airport_fee=DOUBLE,
    ),
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    drifting=("airport_fee",),
)

GREEN = Service(
    "green",
    build_schema(
        vendorid=LONG,
        lpep_pickup_datetime=TIME,
        lpep_dropoff_datetime=TIME,
        store_and_fwd_flag=TEXT,
        ratecodeid=LONG,
        pulocationid=LONG,
        dolocationid=LONG,
        passenger_count=LONG,
        trip_distance=DOUBLE,
        fare_amount=DOUBLE,
        extra=DOUBLE,
        mta_tax=DOUBLE,
        tip_amount=DOUBLE,
        tolls_amount=DOUBLE,
        ehail_fee=DOUBLE,
        improvement_surcharge=DOUBLE,
        total_amount=DOUBLE,
        payment_type=LONG,
        trip_type=LONG,
        congestion_surcharge=DOUBLE,
    ),
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    drifting=("ehail_fee",),
)

FHV = Service(
    "fhv",
    build_schema(
        dispatching_base_num=TEXT,
        pickup_datetime=TIME,
        dropoff_datetime=TIME,
        pulocationid=LONG,
        dolocationid=LONG,
        sr_flag=LONG,
        affiliated_base_number=TEXT,
    ),
    drifting=("pulocationid", "dolocationid", "sr_flag"),
)

TAXIS = (YELLOW, GREEN)
OTHER_SERVICES = (*TAXIS, FHV)
SERVICES = (HV, *OTHER_SERVICES)

# Passenger charge columns for high-volume trips. Driver pay is not a passenger charge.
PASSENGER_CHARGES = (
    "base_passenger_fare",
    "tolls",
    "bcf",
    "sales_tax",
    "congestion_surcharge",
    "airport_fee",
    "tips",
)

SOURCE_MONTH = build_schema(source_month=TEXT)
HV_REISSUES = build_schema(SOURCE_MONTH, build_schema(revision=LONG), HV.schema)
ZONE_LOOKUP = build_schema(
    locationid=LONG, borough=TEXT, zone_name=TEXT, service_zone=TEXT
)
FILE_COLUMNS = build_schema(
    service_type=TEXT, source_month=TEXT, column_label=TEXT, stored_type=TEXT
)
LOAD_RUNS = build_schema(
    run_id=LONG,
    job_name=TEXT,
    logical_date=DATE,
    started_at=TIME,
    finished_at=TIME,
    run_state=TEXT,
)

# The yellow taxi CSV files predate the congestion surcharge and airport fee columns.
YELLOW_CSV = StructType(
    [
        field
        for field in YELLOW.schema
        if field.name not in ("congestion_surcharge", "airport_fee")
    ]
)
