"""Synthetic source tables for tests: individual trips and a small dataset with frequent edge cases."""

from __future__ import annotations

import gzip
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cabstand.ingest.deliveries import FILE_COLUMNS, HEADER_COLUMNS, LINE_COLUMNS
from cabstand.schemas import (
    GREEN,
    LOOKUP_COLUMNS,
    YELLOW,
    ZONE_REVISION_COLUMNS,
    Service,
)

NAN, INF = float("nan"), float("inf")
NOON = datetime(2019, 1, 15, 12)

_DOUBLE_CODE_COLUMNS = dict.fromkeys(
    ("vendorid", "passenger_count", "ratecodeid", "payment_type"), "double"
)
TABLE_SCHEMAS = {
    GREEN.table: GREEN.raw_columns,
    YELLOW.table: YELLOW.raw_columns,
    "green_lake_nanos": {
        **GREEN.columns,
        **dict.fromkeys(GREEN.time_names, "bigint"),
        "file_month": "date",
    },
    "yellow_lake_text": {
        **YELLOW.raw_columns,
        **dict.fromkeys(YELLOW.time_names, "string"),
        **_DOUBLE_CODE_COLUMNS,
    },
    "trip_csv_files": {**FILE_COLUMNS, **HEADER_COLUMNS},
    "trip_csv_lines": LINE_COLUMNS,
    "taxi_zone_revisions": ZONE_REVISION_COLUMNS,
    **LOOKUP_COLUMNS,
}

ZONES = [
    (1, "North", "Harbour", "Core"),
    (2, "South", "Harbour", "Airport"),
    (3, "North", "Unknown Zone", "airport"),
    (4, None, None, None),
    (5, "north", "Harbour ", "Airport"),
    (6, "", 'Café "Zum, Hafen"\nUpper\r\nLevel\\', "NULL"),
]
PAYMENT_TYPES = [(0, "Not stated"), (1, "Card"), (2, None), (5, "Not stated")]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named source table's schema from dicts or tuples in column order."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(folder: Path, **tables: list) -> str:
    """Write every source table as Parquet. By default, lookups hold synthetic rows and other tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"taxi_zone_lookup": ZONES, "payment_type_lookup": PAYMENT_TYPES, **tables}
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_trip(
    pickup: datetime | None = NOON,
    minutes: float | None = 10,
    service: Service = YELLOW,
    **overrides,
) -> dict:
    """Build a raw trip row from valid defaults and apply ``overrides``."""
    dropoff = None if minutes is None else (pickup or NOON) + timedelta(minutes=minutes)
    codes = {
        name: "1" if name in service.text_codes else 1
        for name in ("ratecodeid", "payment_type", "trip_type")
    }
    return {
        **dict(zip(service.time_names, (pickup, dropoff))),
        **codes,
        **{
            "vendorid": 1,
            "pulocationid": 1,
            "dolocationid": 2,
            "passenger_count": 1,
            "store_and_fwd_flag": "N",
        },
        **{
            "trip_distance": 2.0,
            "fare_amount": 9.0,
            "tip_amount": 1.0,
            "total_amount": 10.0,
        },
        "file_month": (pickup or NOON).date().replace(day=1),
        **overrides,
    }


def write_gzip(path: Path, *lines: str, line_break: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        gzip.compress("".join(line + line_break for line in lines).encode())
    )


# Generated trips cluster around day, month and year boundaries, the Unix epoch, and daylight saving transitions.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(2019, 1, 1),
    datetime(2019, 2, 1),
    datetime(2019, 3, 3, 2, 30),
    datetime(2019, 3, 10, 2, 30),
    datetime(2019, 4, 1),
    datetime(2019, 5, 1),
    datetime(2019, 6, 30, 12),
    datetime(2019, 11, 3, 1, 30),
    datetime(2020, 3, 2, 7),
    datetime(2020, 7, 1),
]
_EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    2.5,
    -2.5,
    0.0004,
    -0.0005,
    1.0005,
    2.675,
    0.01,
    500.0,
    123456789012.3455,
    NAN,
    INF,
    -INF,
    None,
]
_EDGE_CASE_CODES = [
    "2",
    " 2 ",
    "1.0",
    "01",
    "+1",
    "2.5",
    "-2.5",
    ".5",
    "1.",
    "1e1",
    "25E-1",
    "1e20",
    "1\n",
    "٢",
    "",
    "1d",
    None,
]


def generate_edge_case_trips(service: Service, count: int, seed: int) -> list[dict]:
    """Generate raw trips with many exact and near duplicates, conflicting versions, reversals, ties, nulls, NaNs and infinities."""
    rng = random.Random(seed)

    def sample_value(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.2 else default

    pickup_column, dropoff_column = service.time_names
    rows: list[dict] = []
    while len(rows) < count:
        base_time = rng.choice(_EDGE_CASE_TIMESTAMPS)
        step = rng.choice([1, 2.5, 150, 300, 900])
        pickup = base_time + timedelta(
            seconds=step * rng.randint(-10, 10), microseconds=sample_value(0, 1, -1)
        )
        minutes = sample_value(
            rng.choice([5, 10, 10 + 5 / 60, 10 + 11 / 60, 30]),
            None,
            0,
            -3,
            1,
            180,
            360,
            1440,
            4321,
        )
        fare = sample_value(rng.choice([9.0, 9.5, 10.0]), *_EDGE_CASE_AMOUNTS)
        row = make_trip(sample_value(pickup, *[pickup] * 5, None), minutes, service)
        row |= {
            name: sample_value(0.0, *_EDGE_CASE_AMOUNTS)
            for name, dtype in service.columns.items()
            if dtype == "double"
        }
        row |= {
            name: sample_value(1, 0, 2, 5, 9, None)
            for name in ("ratecodeid", "payment_type")
        }
        row |= {
            name: sample_value("1", *_EDGE_CASE_CODES) for name in service.text_codes
        }
        row |= {
            "vendorid": sample_value(1, 2, 4, 7, None),
            "pulocationid": sample_value(rng.choice([1, 1, 2]), 3, 4, 5, 99, None),
            "dolocationid": sample_value(
                rng.choice([1, 1, 2]), 3, 4, 5, -1, 2**62, 2**62 + 1, None
            ),
            "passenger_count": sample_value(
                rng.randint(1, 3), 0, -1, 4, 7, 2**62, None
            ),
            "store_and_fwd_flag": sample_value(
                "N", "Y", "y", " Y", "", "Ｎ", "🚕", None
            ),
            "trip_distance": sample_value(2.0, 100.0, *_EDGE_CASE_AMOUNTS),
            "fare_amount": fare,
            "total_amount": sample_value(fare, *_EDGE_CASE_AMOUNTS),
            "file_month": (
                max(base_time, _EDGE_CASE_TIMESTAMPS[1])
                + timedelta(days=sample_value(0, 31, 95, 600))
            )
            .date()
            .replace(day=1),
        }
        rows.append(row)
        while rng.random() < 0.3:
            duplicate_file_month = (
                row["file_month"] + timedelta(days=rng.choice([0, 31, 95]))
            ).replace(day=1)
            changes = [
                {},
                {"total_amount": row["total_amount"] and -row["total_amount"]},
                {"payment_type": None},
                {"congestion_surcharge": rng.choice(_EDGE_CASE_AMOUNTS)},
                {"tip_amount": rng.choice(_EDGE_CASE_AMOUNTS)},
                {"store_and_fwd_flag": rng.choice(["Ｎ", "🚕", None])},
                {dropoff_column: rng.choice([None, row[pickup_column]])},
            ]
            rows.append(
                {**row, **rng.choice(changes), "file_month": duplicate_file_month}
            )
    rng.shuffle(rows)
    return rows


_BIGINT_BOUNDARY_VALUES = ["9223372036854775807.4", "9" * 19]
_INVALID_TIMESTAMPS = ["2019-02-29 10:00:00", "2019-01-01 24:00:00"]
_EDGE_CASE_FIELDS_BY_TYPE = {
    "bigint": [
        "",
        " 2 ",
        "2.0",
        "2.5",
        "-2.5",
        "+1",
        "1.",
        "1e3",
        "٢",
        '"1"',
        "1\t",
        *_BIGINT_BOUNDARY_VALUES,
    ],
    "double": ["", " ", "-0.50", ".5", "NaN", "1e3", "€8", "1" + "0" * 12],
    "string": ["", " y ", '"', "Ｎ"],
    "timestamp_ntz": [
        "",
        "2019-03-10 02:30:00 ",
        *_INVALID_TIMESTAMPS,
        "2019-1-1 1:00:00",
        "0",
    ],
}


def generate_malformed_deliveries(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Generate deliveries with malformed headers and lines. Early arrival times give them precedence for their months."""
    rng = random.Random(seed)
    green_header = ",".join(GREEN.columns)
    yellow_header = ",".join(YELLOW.columns)
    deliveries = [
        (
            "green_tripdata_2019-01.csv.gz",
            " " + " , ".join(reversed(GREEN.columns)).upper(),
        ),
        ("green_tripdata_2019-01.csv.gz", green_header),
        (
            "green_tripdata_2019-02.csv.gz",
            "vendorid,VendorID,,line_id,service,größe,`a.b`,fare_amount,place,order",
        ),
        ("green_tripdata_2019-03.csv.gz", "note"),
        ("green_tripdata_2019-04.csv.gz", yellow_header),
        ("green_tripdata_2019-05.csv.gz", "  "),
        ("green_tripdata_2020-06.csv.gz", None),
        ("yellow_tripdata_2019-01.csv.gz", f"ehail_fee,{yellow_header},trip_type"),
        ("yellow_tripdata_2019-02.csv.gz", ""),
        ("yellow_tripdata_2019-13.csv.gz", yellow_header),
        ("../_yellow: tripdata", yellow_header),
    ]
    files, lines = [], []
    line_ids = iter(rng.sample(range(10**6, 10**7), 2000))
    for file_id, (name, header) in enumerate(deliveries, start=1001):
        files.append((file_id, name, datetime(2018, 1, 1), header))
        columns = [field.strip().lower() for field in (header or "").split(",")]
        dtypes = [
            {**GREEN.columns, **YELLOW.columns}.get(column, "double")
            for column in columns
        ]
        for _ in range(60):
            defaults = {
                "timestamp_ntz": str(NOON + timedelta(hours=rng.randint(0, 900))),
                "string": "N",
            }
            fields = [
                (
                    rng.choice(_EDGE_CASE_FIELDS_BY_TYPE[dtype])
                    if rng.random() < 0.08
                    else defaults.get(dtype, "1")
                )
                for dtype in dtypes
            ]
            line = ",".join(fields)
            lines.append(
                (
                    file_id,
                    next(line_ids),
                    rng.choice([*[line] * 12, line[:30], header, "", "  ", None]),
                )
            )
    return files, lines


def generate_edge_case_tables() -> dict[str, list]:
    """Generate edge-case rows for every source table."""
    rng = random.Random(1)
    nanos = [
        1546301400123456789,
        1552185000000000000,
        -1,
        -1999,
        2**63 - 1,
        -(2**63),
        None,
    ]
    codes = [
        1.0,
        0.5,
        -0.5,
        0.49999999999999994,
        2.5,
        1e20,
        2.0**63,
        -(2.0**63),
        NAN,
        INF,
        None,
    ]
    files, lines = generate_malformed_deliveries(seed=2)
    return {
        GREEN.table: generate_edge_case_trips(GREEN, 700, seed=3),
        YELLOW.table: generate_edge_case_trips(YELLOW, 1500, seed=4),
        "green_lake_nanos": [
            {**row, **{name: rng.choice(nanos) for name in GREEN.time_names}}
            for row in generate_edge_case_trips(YELLOW, 50, seed=5)
        ],
        "yellow_lake_text": [
            {
                **row,
                **{
                    name: rng.choice(
                        [
                            *_EDGE_CASE_FIELDS_BY_TYPE["timestamp_ntz"],
                            "2019-03-10 02:30:00",
                        ]
                    )
                    for name in YELLOW.time_names
                },
                **{name: rng.choice(codes) for name in _DOUBLE_CODE_COLUMNS},
            }
            for row in generate_edge_case_trips(YELLOW, 50, seed=6)
        ],
        "trip_csv_files": files,
        "trip_csv_lines": lines,
        "taxi_zone_lookup": ZONES,
        "payment_type_lookup": PAYMENT_TYPES,
        "taxi_zone_revisions": [
            (1004, 1, date(2019, 4, 1), "South", "New Harbour", "Core"),
            (1003, 1, date(2019, 4, 1), "North", "Overruled", "Core"),
            (1001, 1, date(2019, 11, 3), None, None, None),
            (1002, 99, date(2019, 2, 1), "East", "New Town", "Outer"),
            (1005, 2, date(2030, 1, 1), "South", "Harbour", "Core"),
        ],
    }


def add_edge_case_rows(source_folder: str, folder: Path) -> str:
    """Copy the tables in ``source_folder`` to ``folder``, appending edge-case rows. Lookup rows are upserted by key."""
    for name, rows in generate_edge_case_tables().items():
        edge_cases = make_arrow_table(name, rows)
        source_table = pq.read_table(
            Path(source_folder) / f"{name}.parquet", columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        if name in LOOKUP_COLUMNS:
            source_table = source_table.join(
                edge_cases, edge_cases.column_names[0], join_type="left anti"
            )
        pq.write_table(
            pa.concat_tables([source_table, edge_cases]), folder / f"{name}.parquet"
        )
    return str(folder)
