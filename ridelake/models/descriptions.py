"""Table and column descriptions for the published models, and a data dictionary built from the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ridelake.operators.frames import create_local_dataframe
from ridelake.storage.warehouse import TableDescription, Warehouse

_TRIP_COLUMNS = {
    "tripid": "Hash of the base code and pickup time. Trips that leave together share it, so it is not a key.",
    "dispatching_base_num": "Number of the base that sent the car; null if its code could not be read.",
    "originating_base_num": "Number of the base that took the request, or of the dispatching one if none was given.",
    "pickup_locationid": "Id of the zone where the trip began, as reported. The lookup may lack it.",
    "dropoff_locationid": "Id of the zone where the trip ended, as reported. The lookup may lack it.",
    "pickup_borough": "Borough where the trip began; null if the zone id is missing or unlisted.",
    "pickup_zone": "Name of the zone where the trip began; null if its id is missing or unlisted.",
    "dropoff_borough": "Borough where the trip ended; null if the zone id is missing or unlisted.",
    "dropoff_zone": "Name of the zone where the trip ended; null if its id is missing or unlisted.",
    "request_datetime": "Local wall-clock time at which the ride was asked for.",
    "on_scene_datetime": "Local wall-clock time at which the driver arrived. Often not reported.",
    "pickup_datetime": "Local wall-clock time at which the ride started.",
    "dropoff_datetime": "Local wall-clock time at which the ride ended.",
    "trip_miles": "Miles driven with the rider aboard.",
    "trip_time": "Length of the ride in seconds, as reported. It can disagree with the two times.",
    "shared_request_flag": "Y if the rider was willing to share the car. Blank values became N.",
    "shared_match_flag": "Y if another party really rode along. Blank values became N.",
    "access_a_ride_flag": "Y if the ride was run for the transit agency. Blank values became N.",
    "wav_request_flag": "Y if the rider needed room for a wheelchair. Blank values became N.",
    "wav_match_flag": "Y if the car had room for a wheelchair. Blank values became NA, since unknown is not no.",
    "base_passenger_fare": "Dollars charged for the ride itself, without any extras.",
    "tolls": "Dollars passed on to the rider for bridges and tunnels.",
    "black_car_fund": "Dollars levied for the drivers' insurance fund.",
    "sales_tax": "Dollars of tax on the sale.",
    "congestion_surcharge": "Dollars levied for driving in the congested centre.",
    "airport_fee": "Dollars levied for starting or ending at an airport; 0 if none were reported.",
    "tips": "Dollars that the rider gave on top.",
    "driver_pay": "Dollars that the driver earned. This is not a charge to the rider.",
}

STAGED_TRIPS = TableDescription(
    "Every loaded high-volume trip that names a dispatching base, cleaned and typed when it is read.",
    _TRIP_COLUMNS,
)
TRIP_FACT = TableDescription(
    "One row per staged trip with the borough and zone of both its ends. Dashboards read this.",
    _TRIP_COLUMNS,
)
ZONE_DIMENSION = TableDescription(
    "One row per zone id of the lookup, by which trips are placed on the map.",
    {
        "locationid": "The id by which trips refer to the zone. Unique.",
        "borough": "The borough that the zone lies in.",
        "zone_name": "What the zone is called. Several ids may share a name.",
        "service_zone": "Who may pick up street hails there: Yellow Zone, Green Zone, Airports or N/A.",
    },
)

_TYPE_LABELS = {
    "bigint": "integer",
    "int": "integer",
    "timestamp_ntz": "timestamp",
    "timestamp_ltz": "timestamp",
}
_DATA_DICTIONARY_SCHEMA = (
    "model_name string, column_label string, model_kind string, value_kind string, row_count long,"
    " model_description string, column_description string"
)


def data_dictionary(warehouse: Warehouse, models: Sequence[str] = ()) -> DataFrame:
    """Return catalog metadata for each column of ``models``, defaulting to all models with a description.

    Partition columns are excluded.
    """
    entries = []
    for name in models or warehouse.names():
        model = warehouse.describe(name)
        if models or model.get("comment"):
            kind, row_count = (
                "view" if model["type"] == "VIEW" else "table"
            ), warehouse.table(name).count()
            entries += [
                (
                    name,
                    column["name"],
                    kind,
                    _get_type_label(column),
                    row_count,
                    model.get("comment"),
                    column.get("comment"),
                )
                for column in model["columns"]
                if column["name"] not in model.get("partition_columns", ())
            ]
    return create_local_dataframe(warehouse.spark, entries, _DATA_DICTIONARY_SCHEMA)


def _get_type_label(column: dict) -> str:
    return _TYPE_LABELS.get(column["type"]["name"], column["type"]["name"])
