"""Customer metrics updated incrementally from a stream of purchases.

The tables store only metrics that depend on a customer's own purchases. Any purchase can change
recency for all customers, so it is derived at read time and a batch upserts only its own customers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.errors import MissingInputError
from tillwise.models.segmentation import SegmentModel
from tillwise.operators.cleaning import valid_lines
from tillwise.operators.rfm import with_recency
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import DOUBLE, LONG, MONEY, TEXT, TIMESTAMP, schema
from tillwise.sources.landing import read_parquet_stream
from tillwise.sources.tables import select_purchase_events
from tillwise.sources.versions import current_version, releasing
from tillwise.streaming.copies import deduplicate_stream, deduplicate_valid_lines
from tillwise.streaming.job import AggregateJob

_PURCHASES_SCHEMA = schema(
    customer_id=LONG, invoice_id=TEXT, invoice_ts=TIMESTAMP, line_total=MONEY
)
_HISTORY = "past_purchases"
_COUNTS_SCHEMA = schema(customer_id=LONG, last_ts=TIMESTAMP, frequency=LONG)


def running_totals(purchases: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Aggregate each customer's last purchase time, total spend and distinct invoice count.

    Invoices are counted from `invoice_lines`. Deduplication state is keyed by customer and invoice
    rather than stored as a set per customer, so each state row has a fixed size.
    """
    keys = ["customer_id", "invoice_id"]
    invoices = deduplicate_stream(invoice_lines.select(keys).dropna(), keys)
    return (
        purchases.select("customer_id", "invoice_ts", "line_total")
        .unionByName(invoices, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count("invoice_id").alias("frequency"),
            F.sum("line_total").alias("monetary"),
        )
    )


class _CustomerMetrics(AggregateJob):
    table_name = "customer_totals"
    keys = ("customer_id",)

    def read(self) -> DataFrame:
        metrics = with_recency(checkpoint(super().read()))
        return metrics.select(
            "customer_id", "last_ts", "recency", "frequency", "monetary"
        )


class EventMetrics(_CustomerMetrics):
    """Computes recency, frequency and monetary value (RFM) from a stream of shop events."""

    schema = schema(_COUNTS_SCHEMA, monetary=DOUBLE)

    def changes(self, stream: DataFrame) -> DataFrame:
        purchases = select_purchase_events(stream)
        return running_totals(purchases, purchases)


class CustomerSegments(_CustomerMetrics):
    """Computes RFM from historical and live purchases and assigns segments with a frozen model."""

    schema = schema(_COUNTS_SCHEMA, monetary=MONEY)

    def __init__(self, spark: SparkSession, folder: str, model: SegmentModel):
        super().__init__(spark, folder)
        self.model = model

    def seed(self, transactions: DataFrame) -> "CustomerSegments":
        """Save historical transactions, one row per customer and invoice, unless already seeded.

        They are read as a second streaming source, so the first micro-batch loads them into state.
        """
        if current_version(self.spark, self.folder, _HISTORY) is None:
            purchases = transactions.groupBy("customer_id", "invoice_id").agg(
                F.max("invoice_ts").alias("invoice_ts"),
                F.sum("line_total").alias("line_total"),
            )
            with releasing(self.spark, self.folder) as release:
                purchases.to(_PURCHASES_SCHEMA).write.parquet(
                    release.new_version(_HISTORY)
                )
        return self

    def changes(self, stream: DataFrame) -> DataFrame:
        history_path = current_version(self.spark, self.folder, _HISTORY)
        if history_path is None:
            raise MissingInputError(
                f"No past purchases in {self.folder}. Seed the job first."
            )
        history = read_parquet_stream(self.spark, history_path, _PURCHASES_SCHEMA)
        purchases = deduplicate_valid_lines(stream, *_PURCHASES_SCHEMA.names).drop(
            "line_id"
        )
        # Duplicates do not affect the distinct invoice count, so no per-line state is needed here.
        invoice_lines = valid_lines(stream).select(_PURCHASES_SCHEMA.names)
        return running_totals(
            purchases.unionByName(history), invoice_lines.unionByName(history)
        )

    def read(self) -> DataFrame:
        return super().read().withColumn("segment", self.model.segment())
