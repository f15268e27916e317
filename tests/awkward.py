"""A small synthetic test dataset that consists mostly of edge cases."""

from __future__ import annotations

import random
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path

from ridelake import schemas
from ridelake.schemas import (
    DOUBLE,
    FHV,
    GREEN,
    HV,
    LONG,
    SERVICES,
    TEXT,
    TIME,
    Service,
    build_schema,
)
from tests.support import at, write_file

MONTHS = ("2018-11", "2019-01", "2019-03")
ZONES = [
    (1, "North", "Harbour", "Boro Zone"),
    (2, "North", "Harbour", "Boro Boro boro"),
    (3, "South", 'The "Boro", Évrane ', "Yellow Zone"),
    (4, "South", "Airfield", "Airports"),
    (5, None, None, None),
    (6, "Unassigned", "NA", "N/A"),
    (7, "Isle", "Unserved strip", "Airports"),
]
ZONE_IDS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 99, -1, None]
BASES = [
    *["B00001"] * 8,
    *[
        "B00002",
        "B00003",
        " b00002 ",
        "BB00003B",
        "B \t-7\n",
        "B+8",
        " B00004",
        "B00005\n",
        "B\x017",
    ],
    *[
        "",
        " ",
        "B",
        "B1.5",
        "B١٢٣٤٥",
        "B9223372036854775808",
        "B9223372036854775807",
        "remark " * 40,
        None,
    ],
]
# Covers both DST transitions, a year boundary and dates far in the past and future.
TIMESTAMPS = [
    "2018-11-04 01:30:00",
    "2018-12-24 18:00:00",
    "2018-12-31 23:59:30",
    "2019-01-02 06:00:00",
    "2019-01-20 10:14:30",
    "2019-03-10 01:59:30",
    "2019-03-10 02:30:00",
    "1969-12-31 23:59:30",
    "2088-01-24 12:00:00",
]
OFFSETS = [0, 0, 0, 0.12, -0.5, 59.999999, 60, 60.000001, -60, 120]
DURATIONS = [600, 600, 600, 660, 661, 3600, 0, -5, 86400, 86400.000001, 9 * 86400]
AMOUNTS = [
    *[2.5, 2.75, 2.6] * 6,
    0.0,
    0.1 + 0.2,
    1.005,
    -2.675,
    0.004,
    500.0,
    9999.995,
    1e17,
    nan,
    inf,
    -inf,
    None,
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all tables of the edge-case dataset to ``output_dir``."""
    rng = random.Random(seed)

    def write_table(name: str, rows: list, schema) -> None:
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows
        ]
        write_file(output_dir / f"{name}.parquet", records, schema)

    trips_by_service = {
        service: _generate_rows(rng, service, 600 if service in (HV, FHV) else 90)
        for service in SERVICES
    }
    trips_by_service[GREEN].append(
        _generate_row(rng, GREEN)
        | {"source_month": "2019-04", "pulocationid": 1, "total_amount": 5.0}
    )
    trips_by_service[GREEN].append(
        _generate_row(rng, GREEN) | {"source_month": "2019-05", "total_amount": nan}
    )
    for service, rows in trips_by_service.items():
        write_table(
            f"{service.name}_trips",
            rows,
            build_schema(schemas.SOURCE_MONTH, service.schema),
        )
    write_table(
        "hv_reissues",
        _generate_reissues(rng, trips_by_service[HV]),
        schemas.HV_REISSUES,
    )
    write_table("zone_lookup", ZONES, schemas.ZONE_LOOKUP)
    write_table("file_columns", _generate_file_columns(rng), schemas.FILE_COLUMNS)
    write_table("load_runs", _generate_runs(rng), schemas.LOAD_RUNS)
    return str(output_dir)


def _generate_row(rng: random.Random, service: Service) -> dict:
    pickup = at(rng.choice(TIMESTAMPS)) + timedelta(seconds=rng.choice(OFFSETS))
    row = {"source_month": rng.choice(MONTHS)}
    for field in service.schema:
        name = field.name
        if field.dataType == TIME:
            offsets = (
                [0] * 10
                if name == service.pickup
                else DURATIONS if name == service.dropoff else OFFSETS
            )
            sign = 1 if name == service.dropoff else -1
            candidates = [
                pickup + sign * timedelta(seconds=offset) for offset in offsets
            ] + [None]
        elif field.dataType == DOUBLE:
            candidates = AMOUNTS
        elif field.dataType == LONG:
            candidates = (
                ZONE_IDS
                if name.endswith("locationid")
                else [1, 2, 600, 900, 0, -3, None]
            )
        elif "base" in name:
            candidates = BASES
        elif "license" in name:
            candidates = [
                "HV0002",
                "HV0003",
                "HV0003",
                "HV0004",
                "HV0005",
                "hv0003",
                "HV0005 ",
                "",
                None,
            ]
        else:
            candidates = ["Y", "Y", "N", "N", "y", " ", "", None]
        row[name] = rng.choice(candidates)
    return row


def _generate_rows(rng: random.Random, service: Service, count: int) -> list[dict]:
    rows = [_generate_row(rng, service) for _ in range(count)]
    duplicates = [
        row | {"source_month": rng.choice(MONTHS)}
        for row in rng.choices(rows[:20], k=count // 10)
    ]
    return rows + duplicates


def _generate_reissues(rng: random.Random, originals: list[dict]) -> list[dict]:
    """Generate two non-consecutive revisions, a month with no original file, and a file with no valid trips."""
    january_rows = [row for row in originals if row["source_month"] == "2019-01"]
    files = {
        ("2019-01", 1): rng.choices(january_rows, k=150),
        ("2019-01", 3): rng.choices(january_rows, k=6) + _generate_rows(rng, HV, 2),
        ("2019-02", 2): _generate_rows(rng, HV, 10),
        ("2019-03", 1): [_generate_row(rng, HV) | {"dispatching_base_num": None}],
    }
    return [
        row | {"source_month": month, "revision": revision}
        for (month, revision), rows in files.items()
        for row in rows
    ]


def _generate_file_columns(rng: random.Random) -> list[tuple]:
    """Generate column metadata that omits the first month and includes a service with no table or sample month."""
    fixed_types = {TEXT: "string", TIME: "timestamp"}
    columns = [
        (
            service.name,
            month,
            field.name,
            fixed_types.get(field.dataType) or rng.choice(["int32", "int64", "double"]),
        )
        for service in SERVICES
        for month in MONTHS[1:]
        for field in service.schema
        if rng.random() < 0.85
    ]
    return [*columns, ("ferry", "2019-03", "fare_amount", "double")]


def _generate_runs(rng: random.Random) -> list[tuple]:
    finish_times = [
        "2019-07-02 09:00:00",
        "2019-07-02 08:59:59.5",
        "2019-07-02 08:59:59",
        "2019-07-02 15:00:01",
    ]
    return [
        (
            run_id,
            rng.choice(
                [
                    "hv_cumulative",
                    "hv_month_table",
                    "hv_direct",
                    "yellow",
                    "green",
                    "Green",
                    "other",
                ]
            ),
            rng.choice(
                [
                    date(2019, 1, 31),
                    date(2019, 3, 1),
                    date(2019, 4, 30),
                    date(2020, 2, 29),
                ]
            ),
            at(rng.choice(["2019-07-01 06:00", "2019-07-02 06:00"])),
            rng.choice([*map(at, finish_times), None]),
            rng.choice(["success", "success", "Success", "failed", "running"]),
        )
        for run_id in range(50)
    ]
