"""Running totals over the invoice feed. There is no watermark, so late data updates its group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days, month_start
from tillwise.operators.cleaning import rejection_reason
from tillwise.schemas import DATE, LONG, MONEY, TEXT, TIMESTAMP, schema
from tillwise.streaming.copies import deduplicate_stream, deduplicate_valid_lines
from tillwise.streaming.job import AggregateJob

_VALIDATION_OUTCOMES = ("no_customer", "bad_quantity", "bad_price", "valid_lines")
_QUALITY_COUNTS = ("deliveries", "line_count", *_VALIDATION_OUTCOMES, "undated", "late")


class FeedQuality(AggregateJob):
    """Counts deliveries, distinct lines, and invalid, undated or late lines per posting day."""

    table_name = "daily_quality"
    keys = ("posted_day",)
    schema = schema(posted_day=DATE, **dict.fromkeys(_QUALITY_COUNTS, LONG))

    def changes(self, stream: DataFrame) -> DataFrame:
        posted_day = F.to_date("posted_ts").alias("posted_day")
        validation_results = stream.select(
            posted_day,
            "line_id",
            F.coalesce(rejection_reason(), F.lit("valid_lines")).alias("verdict"),
            F.col("invoice_ts").isNull().alias("undated"),
            (F.col("posted_ts") - F.col("invoice_ts") > days(1)).alias("late"),
        )
        # Each delivery adds a row with only `posted_day`; each distinct line also adds a full row.
        return (
            deduplicate_stream(validation_results, ["line_id"])
            .unionByName(stream.select(posted_day), allowMissingColumns=True)
            .groupBy("posted_day")
            .agg(
                F.count_if(F.col("verdict").isNull()).alias("deliveries"),
                F.count("verdict").alias("line_count"),
                *[
                    F.count_if(F.col("verdict") == name).alias(name)
                    for name in _VALIDATION_OUTCOMES
                ],
                *[F.count_if(name).alias(name) for name in ("undated", "late")],
            )
        )


class MonthlyRevenue(AggregateJob):
    """Aggregates valid line count and revenue by purchase month and country."""

    table_name = "monthly_revenue"
    keys = ("month", "country")
    schema = schema(month=DATE, country=TEXT, line_count=LONG, revenue=MONEY)

    def changes(self, stream: DataFrame) -> DataFrame:
        lines_with_keys = stream.dropna(subset=["invoice_ts", "country"])
        return (
            deduplicate_valid_lines(
                lines_with_keys, "invoice_ts", "country", "line_total"
            )
            .groupBy(month_start("invoice_ts").alias("month"), "country")
            .agg(F.count("*").alias("line_count"), F.sum("line_total").alias("revenue"))
        )


class OrderValues(AggregateJob):
    """Aggregates line count, value and time range per invoice, including late-arriving lines."""

    table_name = "order_values"
    keys = ("invoice_id",)
    schema = schema(
        invoice_id=TEXT,
        line_count=LONG,
        order_value=MONEY,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
    )

    def changes(self, stream: DataFrame) -> DataFrame:
        lines_with_keys = stream.dropna(subset="invoice_id")
        return (
            deduplicate_valid_lines(
                lines_with_keys, "invoice_id", "invoice_ts", "line_total"
            )
            .groupBy("invoice_id")
            .agg(
                F.count("*").alias("line_count"),
                F.sum("line_total").alias("order_value"),
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
            )
        )
