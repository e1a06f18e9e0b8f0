"""Trip data schemas and domain constants for the taxi service."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Trip record fields, in the order the meters send them. Timestamps are wall-clock
# values without a time zone, so results do not depend on the session time zone.
TRIP_SCHEMA = _build_schema(
    medallion=StringType(),
    hack_license=StringType(),
    vendor_id=StringType(),
    rate_code=IntegerType(),
    store_and_fwd_flag=StringType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_time_in_secs=IntegerType(),
    trip_distance=DoubleType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
)

FEED_SCHEMA = StructType(
    [*_build_schema(message_id=LongType(), sent_at=TimestampNTZType()), *TRIP_SCHEMA]
)

EXCLUSION_SCHEMA = _build_schema(hack_license=StringType())

LINE_SCHEMA = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

ESTIMATE_SCHEMA = _build_schema(
    estimate_id=LongType(),
    estimator=StringType(),
    estimated_at=TimestampNTZType(),
    estimated_secs=DoubleType(),
    actual_secs=IntegerType(),
    estimated_rate_code=IntegerType(),
    actual_rate_code=IntegerType(),
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Natural key shared by all versions of a trip, since a cab starts only one trip at a time.
TRIP_KEY = ("medallion", "pickup_datetime")

PICKUP_POINT = ("pickup_longitude", "pickup_latitude")
DROPOFF_POINT = ("dropoff_longitude", "dropoff_latitude")

# Tariff names by rate code.
TARIFFS = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group",
}

# Bounding box of the service area in degrees (inclusive).
SERVICE_LATITUDES = (40.49, 40.91)
SERVICE_LONGITUDES = (-74.25, -73.70)

# The first and last pickup hour of the evening rush: 17:00:00 through 19:59:59.
RUSH_HOURS = (17, 19)
