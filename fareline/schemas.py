"""Column layouts of the raw trip tables and of the staged and core models.

Raw tables keep the names the monthly files use; staged models rename them to
lower-case snake case.  ``ServiceSpec`` captures what differs between the green
and yellow taxi services so one staging function serves both.
"""

from __future__ import annotations

from dataclasses import dataclass

MONEY = "decimal(38,9)"

# Money columns of a staged taxi trip, in output order.
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Staged green and yellow trips, 22 columns in output order.
STAGED_TAXI_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description", "congestion_surcharge",
]

# Staged FHV trips, 8 columns in output order.
STAGED_FHV_COLUMNS = [
    "tripid", "pickup_locationid", "dropoff_locationid", "pickup_datetime",
    "dropoff_datetime", "sr_flag", "dispatching_base_num", "affiliated_base_number",
]

# Zone dimension.
ZONE_COLUMNS = ["locationid", "borough", "zone", "service_zone"]

# Trip fact: keys and zone attributes, then the staged columns from pickup time on.
FACT_TRIP_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
] + STAGED_TAXI_COLUMNS[STAGED_TAXI_COLUMNS.index("pickup_datetime"):]

FACT_FHV_COLUMNS = [
    "tripid", "service_type", "sr_flag",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime", "dispatching_base_num", "affiliated_base_number",
]

# Monthly zone revenue: the sums are named revenue_monthly_<column>, except fare.
REVENUE_SUMS = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
]
REVENUE_COLUMNS = (
    ["revenue_zone", "revenue_month", "service_type"]
    + [name for name, _ in REVENUE_SUMS]
    + ["total_monthly_trips", "avg_monthly_passenger_count", "avg_monthly_trip_distance"]
)

# Raw column order of the three trip tables as the monthly files write them.
GREEN_RAW_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge",
]
YELLOW_RAW_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
FHV_RAW_COLUMNS = [
    "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PULocationID",
    "DOLocationID", "SR_Flag", "Affiliated_base_number",
]


@dataclass(frozen=True)
class ServiceSpec:
    """What differs between the green and yellow taxi services."""

    service_type: str       # tag written into the facts: 'Green' or 'Yellow'
    table: str              # raw table name
    pickup: str             # raw pickup timestamp column
    dropoff: str            # raw dropoff timestamp column
    has_trip_type: bool     # green records trip type; yellow is always a street hail (1)
    has_ehail_fee: bool     # green records the e-hail fee; yellow's is 0


GREEN = ServiceSpec("Green", "green_tripdata", "lpep_pickup_datetime",
                    "lpep_dropoff_datetime", True, True)
YELLOW = ServiceSpec("Yellow", "yellow_tripdata", "tpep_pickup_datetime",
                     "tpep_dropoff_datetime", False, False)

# Trip tables with the names of their pickup and dropoff columns, used by the
# reports that read all three raw tables the same way.
RAW_TRIP_TABLES = [
    ("Green", "green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
    ("Yellow", "yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
    ("FHV", "fhv_tripdata", "pickup_datetime", "dropOff_datetime"),
]


def column_named(columns: list[str], name: str) -> str:
    """The column of ``columns`` called ``name``, compared without case.

    Months of FHV data spell the dropoff column ``dropOff_datetime`` or
    ``dropoff_datetime``; this keeps jobs correct in case-sensitive sessions.
    """
    for column in columns:
        if column.lower() == name.lower():
            return column
    raise KeyError(f"no column {name!r} in {columns}")
