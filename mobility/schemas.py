"""Input table schemas and column groups shared across the library.

Timestamps are local city times without a time zone. Months are integers in ``yyyymm`` format.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
ROUTE_KEYS = ("pulocationid", "dolocationid")

# Lineage column holding the path of the file a stored trip was ingested from.
SOURCE_FILE = "source_file"

# The trip columns needed to answer requests.
REPORT_COLUMNS = (
    "file_month",
    PICKUP_TIME,
    *ROUTE_KEYS,
    "trip_distance",
    "total_amount",
)

# The components of the total amount charged to a rider.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# The daily weather variables, in the order returned by the weather service.
WEATHER_VARIABLES = (
    "temperature_2m_max",
    "temperature_2m_min",
    "temperature_2m_mean",
    "daylight_duration",
    "sunshine_duration",
    "precipitation_sum",
    "precipitation_hours",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
)
TEMPERATURE_VARIABLES = WEATHER_VARIABLES[:3]


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns``."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


READINGS = schema(**dict.fromkeys(WEATHER_VARIABLES, FloatType()))

TRIPS = schema(
    file_month=IntegerType(),
    vendorid=LongType(),
    tpep_pickup_datetime=TimestampNTZType(),
    tpep_dropoff_datetime=TimestampNTZType(),
    passenger_count=LongType(),
    trip_distance=DoubleType(),
    ratecodeid=LongType(),
    store_and_fwd_flag=StringType(),
    pulocationid=LongType(),
    dolocationid=LongType(),
    payment_type=LongType(),
    fare_amount=DoubleType(),
    extra=DoubleType(),
    mta_tax=DoubleType(),
    tip_amount=DoubleType(),
    tolls_amount=DoubleType(),
    improvement_surcharge=DoubleType(),
    total_amount=DoubleType(),
    congestion_surcharge=DoubleType(),
    airport_fee=DoubleType(),
)

TRIP_DELIVERIES = schema(TRIPS, delivery_no=IntegerType())

ZONES = schema(
    zone_id=LongType(),
    zone_name=StringType(),
    district=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    location_id=LongType(),
)

REQUESTS = schema(
    request_id=LongType(),
    received_at=TimestampNTZType(),
    date=StringType(),
    puid=StringType(),
    doid=StringType(),
    max_distance=StringType(),
)

WEATHER_SERIES = schema(
    response_id=LongType(),
    location_id=LongType(),
    fetched_at=TimestampNTZType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    start_epoch=LongType(),
    end_epoch=LongType(),
    interval_s=IntegerType(),
    utc_offset_s=IntegerType(),
    variables=ArrayType(ArrayType(FloatType())),
)

DAILY_WEATHER = schema(schema(load_seq=LongType(), date=DateType()), READINGS)

LOCATION_WEATHER = schema(
    schema(load_seq=LongType(), location_id=LongType(), date=DateType()), READINGS
)
