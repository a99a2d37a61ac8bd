"""Schemas of the tables that the library reads and writes. All columns are nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SALES = _build_schema(
    month=_TEXT,
    town=_TEXT,
    flat_type=_TEXT,
    block=_TEXT,
    street_name=_TEXT,
    storey_range=_TEXT,
    floor_area_sqm=_DOUBLE,
    flat_model=_TEXT,
    lease_commence_date=_INT,
    remaining_lease=_TEXT,
    resale_price=_DOUBLE,
)

PRICE_ALERTS = StructType(
    [*RAW_SALES, *_build_schema(mean_price=_DOUBLE, std_price=_DOUBLE, z_score=_DOUBLE)]
)

DELIVERED_LINES = _build_schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)

RESALE_FACT = _build_schema(
    transaction_id=_LONG,
    time_id=_LONG,
    location_id=_LONG,
    flat_id=_LONG,
    lease_id=_LONG,
    resale_price=_DOUBLE,
)
DIM_LOCATION = _build_schema(
    location_id=_LONG, town=_TEXT, street_name=_TEXT, block=_TEXT
)
DIM_FLAT = _build_schema(
    flat_id=_LONG,
    flat_type=_TEXT,
    flat_model=_TEXT,
    storey_range=_TEXT,
    floor_area_sqm=_DOUBLE,
)
DIM_LEASE = _build_schema(
    lease_id=_LONG, lease_commence_date=_INT, remaining_lease=_TEXT
)
DIM_TIME = _build_schema(
    time_id=_LONG, month=_TEXT, year=_INT, month_num=_INT, quarter=_INT
)

PRICE_ESTIMATES = _build_schema(
    model=_TEXT, town=_TEXT, flat_type=_TEXT, resale_price=_DOUBLE, prediction=_DOUBLE
)

METRICS_LOG = _build_schema(
    run_id=_TEXT, created_at_utc=_TEXT, model=_TEXT, metric=_TEXT, value=_DOUBLE
)

SCORING_ROWS = _build_schema(
    row_id=_LONG,
    town=_TEXT,
    flat_type=_TEXT,
    floor_area_sqm=_DOUBLE,
    flat_model=_TEXT,
    lease_commence_date=_INT,
    resale_price=_DOUBLE,
    transaction_year=_INT,
    transaction_month=_INT,
    remaining_lease_months=_LONG,
    flat_age=_INT,
    storey_avg=_DOUBLE,
)
