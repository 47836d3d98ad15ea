"""Schemas for the four datasets, and their accepted status values."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


ORDER = _build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    item_id=LongType(),
    quantity=IntegerType(),
    price=StringType(),
    status=StringType(),
    order_ts=StringType(),
    note=StringType(),
)
INVENTORY = _build_schema(
    item_id=LongType(),
    name=StringType(),
    category=StringType(),
    warehouse=StringType(),
    stock_level=IntegerType(),
    last_update=StringType(),
)
STATUS_EVENT = _build_schema(
    order_id=LongType(), courier_id=StringType(), status=StringType(), ts=StringType()
)
PING = _build_schema(
    courier_id=StringType(), lat=DoubleType(), lon=DoubleType(), ts=StringType()
)

DATASETS = {
    "orders": ORDER,
    "inventory": INVENTORY,
    "status": STATUS_EVENT,
    "gps": PING,
}

MESSAGE = _build_schema(
    message_id=LongType(), publish_time=TimestampType(), payload=BinaryType()
)

# Canonical status -> accepted aliases. Orders and events intentionally use separate mappings:
# "complete" is terminal only for orders, and "completed" only for events.
ORDER_STATUSES = {
    "delivered": ("delivered", "complete"),
    "cancelled": ("cancelled", "canceled"),
    "pending": ("pending", "in progress", "processing"),
}
EVENT_STATUSES = {
    "picked_up": ("picked_up", "pickup", "collected"),
    "in_transit": ("in_transit", "on_the_way", "shipped"),
    "delivered": ("delivered", "completed"),
    "cancelled": ("cancelled", "canceled"),
}
UNKNOWN_STATUS = "unknown"
TEST_STATUS = "test"

# Tie-breaker for events in the same second: the status listed later is treated as more recent.
EVENT_SEQUENCE = (UNKNOWN_STATUS, *EVENT_STATUSES)
CLOSING_STATUSES = ("delivered", "cancelled")
