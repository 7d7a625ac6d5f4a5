"""Explicit schemas for the inputs and persisted outputs.

Monetary values are always decimals, so sums, ties and ranks do not depend on the order in which
rows are aggregated. Timestamps are in the shop's local time, with no time zone.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillwise.errors import MissingColumnsError

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(14, 4)
MONEY = DecimalType(38, 4)

DIMENSIONS = ("recency", "frequency", "monetary")


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by additional nullable columns."""
    base_fields = [field for base in base_schemas for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


def require_columns(
    df: DataFrame, column_names: Iterable[str], dataset_name: str
) -> None:
    """Raise `MissingColumnsError` if `df` is missing any of `column_names`."""
    missing = [name for name in column_names if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"Missing from {dataset_name}: column {', '.join(missing)}."
        )


INVOICE_LINES = schema(
    invoice_id=TEXT,
    product_id=TEXT,
    description=TEXT,
    quantity=LONG,
    invoice_ts=TIMESTAMP,
    unit_price=PRICE,
    customer_id=LONG,
    country=TEXT,
)
INVOICE_FEED = schema(schema(line_id=LONG, posted_ts=TIMESTAMP), INVOICE_LINES)
EXPORT_LINES = schema(file_name=TEXT, raw_line=TEXT)
EXPORT_ARCHIVE = schema(schema(record_id=LONG), EXPORT_LINES)
EVENTS = schema(
    event_id=LONG, ts=TIMESTAMP, user_id=LONG, event_type=TEXT, value=DOUBLE
)

TRANSACTIONS = schema(INVOICE_LINES, line_total=MONEY)
POSTED_TRANSACTIONS = schema(schema(line_id=LONG), TRANSACTIONS)
METRICS = schema(customer_id=LONG, recency=LONG, frequency=LONG, monetary=MONEY)
RFM = schema(METRICS, r_score=INT, f_score=INT, m_score=INT, rfm_code=TEXT)
SEGMENTS = schema(RFM, cluster=INT, segment=TEXT)
PREDICTIONS = schema(
    METRICS, churned=INT, churn_prediction=INT, churn_probability=DOUBLE
)
IMPORTANCE = schema(feature=TEXT, importance=DOUBLE, importance_rank=INT)
