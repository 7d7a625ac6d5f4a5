"""Typed Parquet inputs: the invoice extract, the posted feed and shop events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tillwise import files, schemas
from tillwise.functions.fields import parse_price, parse_timestamp, parse_whole_number

# Maps source system column names to internal names, in export field order.
SOURCE_NAMES = {
    "InvoiceNo": "invoice_id",
    "StockCode": "product_id",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

_TEXT_PARSERS = {
    schemas.LONG: parse_whole_number,
    schemas.PRICE: parse_price,
    schemas.TIMESTAMP: parse_timestamp,
}


def parse_text(text: Column, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for unparseable values."""
    parser = _TEXT_PARSERS.get(data_type)
    return parser(text) if parser else text.try_cast(data_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, input_name: str = "the input"
) -> DataFrame:
    """Cast the columns in `schema` to their declared types, leaving other columns unchanged.

    Values that cannot be cast, such as a NaN price or an invalid date, become null.
    """
    schemas.require_columns(df, schema.names, input_name)
    casts = {
        field.name: _cast_column(df.schema[field.name], field.dataType)
        for field in schema
        if df.schema[field.name].dataType != field.dataType
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, rename `SOURCE_NAMES` columns, and conform to `schema`.

    Raises:
        MissingInputError: `path` does not exist.
        UnreadableInputError: The input is not Parquet, or lacks a column of `schema`.
    """
    files.require_path(spark, path)
    with files.reading(path):
        df = spark.read.parquet(path)
    if not SOURCE_NAMES.keys().isdisjoint(df.columns):
        df = df.withColumnsRenamed(SOURCE_NAMES)
    return conform_to_schema(df, schema, path)


def select_purchase_events(events: DataFrame) -> DataFrame:
    """Map valid purchase events to transaction columns, treating each event as one invoice."""
    value = F.col("value")
    is_purchase = (F.col("event_type") == "purchase") & F.col("user_id").isNotNull()
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return events.where(is_purchase & (value > 0) & (value < float("inf"))).select(
        F.col("user_id").alias("customer_id"),
        F.col("event_id").alias("invoice_id"),
        F.col("ts").alias("invoice_ts"),
        value.alias("line_total"),
    )


def _cast_column(field: StructField, dtype: DataType) -> Column:
    value = F.col(field.name)
    return (
        parse_text(value, dtype)
        if field.dataType == schemas.TEXT
        else value.try_cast(dtype)
    )
