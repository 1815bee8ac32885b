"""Schemas for all records that the jobs read or write. Timestamps are UTC and stored without a time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class EventSpec:
    """An event type definition: its folder and topic name, schema, key column and event-time column."""

    name: str
    schema: StructType
    key: str
    time: str


SALES = EventSpec(
    "sales",
    record(
        transaction_id=STRING,
        product_id=STRING,
        event_time=TIMESTAMP_NTZ,
        quantity=INT,
        unit_price=INT,
        store_id=STRING,
    ),
    key="transaction_id",
    time="event_time",
)
INVENTORY = EventSpec(
    "inventory",
    record(
        inventory_id=STRING,
        product_id=STRING,
        event_time=TIMESTAMP_NTZ,
        quantity_change=INT,
        store_id=STRING,
    ),
    key="inventory_id",
    time="event_time",
)
BOOKINGS = EventSpec(
    "bookings",
    record(
        booking_id=STRING,
        customer_id=STRING,
        flight_id=STRING,
        booking_time=TIMESTAMP_NTZ,
        origin=STRING,
        destination=STRING,
        price=FLOAT,
    ),
    key="booking_id",
    time="booking_time",
)
PAYMENTS = EventSpec(
    "payments",
    record(
        payment_id=STRING,
        booking_id=STRING,
        payment_time=TIMESTAMP_NTZ,
        payment_method=STRING,
        payment_status=STRING,
    ),
    key="payment_id",
    time="payment_time",
)
# A booking joined to one of its payments.
MATCH = record(
    BOOKINGS.schema,
    payment_id=STRING,
    payment_time=TIMESTAMP_NTZ,
    payment_method=STRING,
    payment_status=STRING,
)

PRODUCT = record(
    product_id=STRING,
    name=STRING,
    category=STRING,
    base_price=BIGINT,
    supplier_id=STRING,
)
STORE = record(store_id=STRING, location=STRING, size=BIGINT, manager=STRING)
AIRPORT = record(
    airport_code=STRING, airport_name=STRING, latitude=DOUBLE, longitude=DOUBLE
)
PRODUCT_VERSION = record(
    id=BIGINT,
    name=STRING,
    category=STRING,
    price=DecimalType(5, 2),
    last_update=TIMESTAMP_NTZ,
)
DIAGNOSIS_CODE = record(
    diagnosis_code=STRING, disease=STRING, treatment=STRING, doctor=STRING
)
DIAGNOSIS = record(
    patient_id=STRING,
    hospital_id=STRING,
    diagnosis_code=STRING,
    disease=STRING,
    diagnosis_date=DATE,
    treatment=STRING,
    doctor=STRING,
)
PAGE = record(page_id=BIGINT, url=STRING, html=STRING)

MESSAGE = record(
    message_id=BIGINT, published_at=TIMESTAMP_NTZ, message_key=BINARY, payload=BINARY
)
ENVELOPE = record(
    MESSAGE,
    event_timestamp=TIMESTAMP_NTZ,
    attributes=MapType(STRING, ArrayType(BINARY)),
)
CAPTURED_LINE = record(
    line_id=BIGINT,
    folder=STRING,
    file_name=STRING,
    arrived_at=TIMESTAMP_NTZ,
    line_no=INT,
    line_text=STRING,
)
