"""Data tests that run on every warehouse build."""

from cabstand.models.revenue import REPORT_GRAIN
from cabstand.models.trips import ROUTE_KEY
from cabstand.quality.data_tests import (
    AcceptedValues,
    NotNull,
    Relationships,
    Unique,
    UniqueCombination,
)
from cabstand.schemas import SERVICES

REQUIRED_TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "pickup_datetime",
    "total_amount",
)

_REQUIRED_COLUMNS = {
    "payment_type_lookup": ("payment_type",),
    "stg_green_trips": ("vendor_id", "pickup_datetime"),
    "stg_yellow_trips": ("vendor_id", "pickup_datetime"),
    "trips_deduplicated": REQUIRED_TRIP_COLUMNS,
    "fct_trips": REQUIRED_TRIP_COLUMNS,
    "dim_zones": ("location_id",),
    "dim_vendors": ("vendor_id",),
    "monthly_zone_revenue": (
        *REPORT_GRAIN,
        "revenue_monthly_total_amount",
        "total_monthly_trips",
    ),
}

_UNIQUE_KEYS = {
    "payment_type_lookup": "payment_type",
    "trips_deduplicated": "trip_id",
    "fct_trips": "trip_id",
    "dim_zones": "location_id",
    "dim_vendors": "vendor_id",
}

WAREHOUSE_TESTS = (
    *(
        NotNull(model, column)
        for model, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(Unique(model, column) for model, column in _UNIQUE_KEYS.items()),
    *(
        AcceptedValues(
            model, "service_type", tuple(service.label for service in SERVICES)
        )
        for model in ("trips_deduplicated", "fct_trips", "monthly_zone_revenue")
    ),
    *(
        Relationships("fct_trips", column, "dim_zones", "location_id")
        for column in ROUTE_KEY
    ),
    UniqueCombination("monthly_zone_revenue", ",".join(REPORT_GRAIN)),
)
