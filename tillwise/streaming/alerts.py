"""Churn alerts updated incrementally from the invoice feed."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days, timestamp_literal
from tillwise.operators.cleaning import valid_lines
from tillwise.plans.materialize import persisted
from tillwise.schemas import BOOLEAN, LONG, TIMESTAMP, schema
from tillwise.settings import DEFAULTS
from tillwise.sources.batch_table import BatchTable
from tillwise.streaming.job import StreamJob

NUM_BUCKETS = 16

_SLOT_KEYS = ["customer_id", "slot"]
_SLOT_SCHEMA = schema(
    customer_id=LONG,
    slot=LONG,
    bucket=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    returned_ts=TIMESTAMP,
    is_alert=BOOLEAN,
)


class ChurnAlerts(StreamJob):
    """Produces one alert per purchase that is followed by `churn_days` of inactivity.

    Event time is split into tumbling windows (slots) of `churn_days`. A gap that long cannot fit
    inside a slot, so only the first and last purchase per customer and slot are stored, regardless
    of purchase volume. Late data can only extend a slot's time range or add a slot, and duplicate
    deliveries have no effect.

    The event-time clock is the maximum purchase timestamp across all customers and is saved in each
    batch's metadata. A batch re-evaluates its own customers and those whose churn cutoff the clock
    has just passed. The table is clustered by slot and customer hash bucket, so reads are pruned to
    the slots the cutoff has crossed and the buckets of the affected customers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, churn_days: int = DEFAULTS.churn_days
    ):
        super().__init__(spark, folder)
        self.churn_days = churn_days
        self._slots = BatchTable(
            spark,
            f"{folder}/alerts",
            _SLOT_SCHEMA,
            _SLOT_KEYS,
            cluster_by=["slot", "bucket"],
        )

    def seed(self, transactions: DataFrame) -> "ChurnAlerts":
        """Bootstrap from historical transactions, unless a batch has already been committed."""
        if self._slots.next_batch() == 0:
            self._review(transactions, 0)
        return self

    def changes(self, stream: DataFrame) -> DataFrame:
        return valid_lines(stream).select("customer_id", "invoice_ts")

    def save(self, batch_df: DataFrame, batch_id: int) -> None:
        self._review(batch_df, batch_id + 1)

    def read(self) -> DataFrame:
        return (
            self._slots.read()
            .where("is_alert")
            .select(
                "customer_id",
                F.col("last_ts").alias("last_purchase_ts"),
                (F.col("last_ts") + days(self.churn_days)).alias("churned_ts"),
                "returned_ts",
            )
        )

    def _review(self, purchases: DataFrame, batch_id: int) -> None:
        snapshot = self._slots.before(batch_id)
        saved_clock = (snapshot.note() or {}).get("clock")
        prev_clock = saved_clock and datetime.fromisoformat(saved_clock)
        with persisted(self._to_slots(purchases)) as incoming:
            max_ts_by_bucket = dict(
                incoming.groupBy("bucket").agg(F.max("last_ts")).collect()
            )
            clock = max(
                filter(None, [prev_clock, *max_ts_by_bucket.values()]), default=None
            )
            customers, buckets = incoming.select("customer_id"), set(max_ts_by_bucket)
            if prev_clock and clock > prev_clock:
                due = self._just_due(snapshot, prev_clock, clock)
                customers = customers.union(due.select("customer_id"))
                if len(buckets) < NUM_BUCKETS:
                    buckets |= {
                        row.bucket for row in due.select("bucket").distinct().collect()
                    }
            existing = snapshot.lookup(
                customers.distinct(), F.col("bucket").isin(buckets)
            )
            updates = self._with_alerts(
                existing.select(incoming.columns).union(incoming), clock
            )
            self._slots.upsert(updates, batch_id, {"clock": clock})

    def _just_due(
        self, snapshot: BatchTable, prev_clock: datetime, clock: datetime
    ) -> DataFrame:
        """Return candidate slots whose churn cutoff falls between `prev_clock` and `clock`."""
        cutoffs = [ts - timedelta(self.churn_days) for ts in (prev_clock, clock)]
        slot_bounds = [
            (ts.date() - date(1970, 1, 1)).days // self.churn_days for ts in cutoffs
        ]
        is_due = F.col("last_ts").between(*map(timestamp_literal, cutoffs))
        return snapshot.history().where(F.col("slot").between(*slot_bounds) & is_due)

    def _with_alerts(self, slots: DataFrame, clock: datetime | None) -> DataFrame:
        """Merge existing and new slots, and flag those followed by `churn_days` of inactivity."""
        merged = slots.groupBy(*_SLOT_KEYS, "bucket").agg(
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
        )
        returned_ts = F.lead("first_ts").over(
            Window.partitionBy("customer_id").orderBy("slot")
        )
        inactive_until = F.coalesce(returned_ts, timestamp_literal(clock))
        is_alert = F.col("last_ts") + days(self.churn_days) <= inactive_until
        return merged.withColumns({"returned_ts": returned_ts, "is_alert": is_alert})

    def _to_slots(self, purchases: DataFrame) -> DataFrame:
        slot = F.floor(F.unix_date(F.to_date("invoice_ts")) / self.churn_days).alias(
            "slot"
        )
        return (
            purchases.where(F.col("invoice_ts").isNotNull())
            .groupBy("customer_id", slot)
            .agg(
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
            )
            .withColumn("bucket", F.pmod(F.xxhash64("customer_id"), F.lit(NUM_BUCKETS)))
        )
