"""Input schemas. All timestamps are wall-clock times without a time zone."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return `schema` without the named fields."""
    return StructType([field for field in schema if field.name not in names])


OFFENSE_TIME = "offense_date_datetime"
CRIME_TYPE = "agency_crimetype_id"

# Default year for reports and model evaluation.
REPORT_YEAR = 2022

# Fields requested from the source API. All arrive as strings; `location` is a JSON string.
SOURCE_FIELDS = (
    "crime_id",
    "offense_date",
    "agency_crimetype_id",
    "city",
    "state",
    "coord1",
    "coord2",
    "masked_address",
    "location",
    "category",
)

RAW_INCIDENT = build_schema(**dict.fromkeys(SOURCE_FIELDS, StringType()))

# One cleaned offense. `coord1` is the latitude and `coord2` the longitude.
INCIDENT = build_schema(
    crime_id=StringType(),
    offense_date=StringType(),
    agency_crimetype_id=StringType(),
    city=StringType(),
    state=StringType(),
    masked_address=StringType(),
    category=StringType(),
    coord1=DoubleType(),
    coord2=DoubleType(),
    location=MapType(StringType(), StringType()),
    offense_date_datetime=TimestampNTZType(),
)

# An offense from the snapshot's last quarter that is not included in the snapshot.
RECENT_INCIDENT = StructType([*build_schema(record_id=LongType()), *INCIDENT])

# One change event delivered by the update feed. `change_kind` is 'add', 'correct' or 'withdraw'.
UPDATE = StructType(
    [
        *build_schema(
            update_id=LongType(),
            published_at=TimestampNTZType(),
            change_kind=StringType(),
        ),
        *INCIDENT,
    ]
)

# One response from the paginated API. Later responses for the same page have higher IDs.
RESPONSE = build_schema(
    response_id=LongType(),
    page_no=LongType(),
    attempt=IntegerType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    body=StringType(),
)

# One line of a raw JSON Lines file.
LINE = build_schema(line_id=LongType(), file_name=StringType(), payload=StringType())

TRACT = build_schema(
    tract_id=LongType(),
    district=StringType(),
    population=LongType(),
    boundary=ArrayType(build_schema(lat=DoubleType(), lon=DoubleType())),
)

INDICATOR = build_schema(
    reading_id=LongType(),
    series_name=StringType(),
    period_start=DateType(),
    published_on=DateType(),
    reading=DoubleType(),
)
