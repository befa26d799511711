"""Explicit schemas for the lake's tables. No job infers the schema of order data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def pick(schema: StructType, *names: str) -> StructType:
    """Select the named columns from ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *build_schema(**columns)])


# Operational store tables.
CUSTOMERS = build_schema(customer_id=LongType(), name=StringType(), email=StringType())
PRODUCTS = build_schema(
    product_id=LongType(),
    product_name=StringType(),
    category=StringType(),
    price=DoubleType(),
)
ORDERS = build_schema(
    order_id=LongType(),
    order_date=TimestampNTZType(),
    customer_id=LongType(),
    product_id=LongType(),
    qty=LongType(),
    unit_price=DoubleType(),
    order_total=DoubleType(),
    status=StringType(),
)

# An order denormalized with its customer and product, used by both raw extracts and bronze.
EXTRACT = build_schema(
    order_id=LongType(),
    order_date=DateType(),
    customer_id=LongType(),
    customer_name=StringType(),
    customer_email=StringType(),
    product_id=LongType(),
    product_name=StringType(),
    category=StringType(),
    qty=LongType(),
    unit_price=DoubleType(),
    order_total=DoubleType(),
    status=StringType(),
)
RAW_LINES = build_schema(line_id=LongType(), extract_day=DateType(), line=StringType())
REJECTS = build_schema(
    line_id=LongType(), line=StringType(), reason=StringType(), field_name=StringType()
)
RAW_FILES = build_schema(
    file_id=LongType(), extract_day=DateType(), content=BinaryType()
)
# Row provenance: the source file and line in the day's raw directory. Null for rows read from a table.
ORIGIN = build_schema(source_file=StringType(), line_no=LongType())

# Silver star schema.
FACT_ORDERS = pick(EXTRACT, *ORDERS.names)
STORED_FACTS = extend_schema(FACT_ORDERS, extract_day=DateType())
DIM_CUSTOMER = pick(EXTRACT, "customer_id", "customer_name", "customer_email")
DIM_PRODUCT = pick(EXTRACT, "product_id", "product_name", "category")

# Streaming change feeds.
ORDER_VERSIONS = extend_schema(ORDERS, recorded_at=TimestampNTZType())
BRONZE_ROWS = extend_schema(EXTRACT, extract_day=DateType())

# File ingestion.
REQUESTS = build_schema(
    request_id=LongType(),
    requested_at=TimestampNTZType(),
    url=StringType(),
    source_id=StringType(),
    run_date=DateType(),
    force=BooleanType(),
)
RECORDED_RESPONSES = build_schema(
    url=StringType(),
    http_status=IntegerType(),
    wait_ms=IntegerType(),
    body=BinaryType(),
)
LANDED_FILES = build_schema(
    out_path=StringType(), modified_at=TimestampNTZType(), content=BinaryType()
)
MANIFEST = build_schema(
    run_ts=StringType(),
    source_type=StringType(),
    source_id=StringType(),
    input_url=StringType(),
    out_path=StringType(),
    rows=LongType(),
    bytes=LongType(),
    checksum=StringType(),
    status=StringType(),
    note=StringType(),
)
