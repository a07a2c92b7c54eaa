"""Taxi service definitions and source table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

AMOUNT_TYPE = "decimal(18,3)"
AMOUNT_SUM_TYPE = "decimal(38,3)"

GREEN_COLUMNS = {
    "vendorid": "bigint",
    "lpep_pickup_datetime": "timestamp_ntz",
    "lpep_dropoff_datetime": "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "ehail_fee": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "bigint",
    "trip_type": "bigint",
    "congestion_surcharge": "double",
}

YELLOW_COLUMNS = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

ZONE_LABEL_COLUMNS = {"borough": "string", "zone": "string", "service_zone": "string"}

LOOKUP_COLUMNS = {
    "taxi_zone_lookup": {"locationid": "bigint", **ZONE_LABEL_COLUMNS},
    "payment_type_lookup": {"payment_type": "bigint", "description": "string"},
}

ZONE_REVISION_COLUMNS = {
    "revision_id": "bigint",
    "locationid": "bigint",
    "valid_from": "date",
    **ZONE_LABEL_COLUMNS,
}


@dataclass(frozen=True)
class Service:
    """A taxi service and the schema of its trip records."""

    name: str
    time_prefix: str
    columns: Columns = field(compare=False, repr=False)
    text_codes: tuple[str, ...] = ()
    """Code columns stored as strings in the raw table because the service's meters send them as free text."""

    @property
    def label(self) -> str:
        """The ``service_type`` value used in the warehouse."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    @property
    def raw_columns(self) -> Columns:
        """The schema of the service's raw table."""
        return {
            **self.columns,
            **dict.fromkeys(self.text_codes, "string"),
            "file_month": "date",
        }

    @property
    def pickup_time(self) -> str:
        """The service-specific name of the pickup timestamp column."""
        return f"{self.time_prefix}_pickup_datetime"

    @property
    def time_names(self) -> dict[str, str]:
        """A mapping from the service-specific pickup and dropoff timestamp columns to their standard names."""
        return {
            f"{self.time_prefix}_{name}": name
            for name in ("pickup_datetime", "dropoff_datetime")
        }


GREEN = Service(
    "green",
    "lpep",
    GREEN_COLUMNS,
    text_codes=("ratecodeid", "trip_type", "payment_type"),
)
YELLOW = Service("yellow", "tpep", YELLOW_COLUMNS)
SERVICES = (GREEN, YELLOW)
SERVICES_BY_NAME = {service.name: service for service in SERVICES}


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
