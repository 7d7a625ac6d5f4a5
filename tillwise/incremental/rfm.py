"""An incremental RFM table, computed by reading each ledger batch once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.incremental.ledger import Ledger
from tillwise.operators.quintiles import score_customers
from tillwise.operators.rfm import with_recency
from tillwise.plans.materialize import checkpoint
from tillwise.plans.sizing import small_tasks
from tillwise.sources.batch_table import BatchTable

_PURCHASE_KEY = ["customer_id", "invoice_id"]
_AGGREGATES_SCHEMA = schemas.schema(
    last_ts=schemas.TIMESTAMP, frequency=schemas.LONG, monetary=schemas.MONEY
)
_PURCHASES_SCHEMA = schemas.schema(
    _AGGREGATES_SCHEMA, customer_id=schemas.LONG, invoice_id=schemas.TEXT
)
_TOTALS_SCHEMA = schemas.schema(
    _AGGREGATES_SCHEMA, customer_id=schemas.LONG, is_new=schemas.BOOLEAN
)
_SCORES_SCHEMA = schemas.schema(schemas.RFM, is_new=schemas.BOOLEAN)


class IncrementalRfm:
    """Maintains per-customer totals and the RFM table derived from them.

    Each batch upserts totals only for its own customers. Recency and scores can change for every
    customer, so they are recomputed from the totals, which have far fewer rows than the ledger.
    """

    def __init__(self, ledger: Ledger):
        spark, folder = ledger.spark, ledger.folder
        self._ledger = ledger
        self._purchases = BatchTable(
            spark, f"{folder}/customer_invoices", _PURCHASES_SCHEMA
        )
        self._totals = BatchTable(
            spark, f"{folder}/customer_totals", _TOTALS_SCHEMA, ["customer_id"]
        )
        self._scores = BatchTable(spark, f"{folder}/rfm", _SCORES_SCHEMA)

    def absorb(self) -> None:
        """Upsert customer totals from each unprocessed ledger batch."""
        for batch_id in range(self._totals.next_batch(), self._ledger.next_batch()):
            with small_tasks(self._ledger.transactions()):
                self._upsert(batch_id)

    def catch_up(self) -> None:
        """Apply pending batches with `absorb`, then recompute and save the RFM table if stale."""
        self.absorb()
        next_batch_id = self._totals.next_batch()
        if self._scores.next_batch() < next_batch_id:
            with small_tasks(self._totals.history()):
                metrics_df = with_recency(checkpoint(self._totals.read()))
                self._scores.overwrite(score_customers(metrics_df), next_batch_id - 1)

    def read(self) -> DataFrame:
        """Read the RFM table. `is_new` flags customers absent from the ledger's first batch."""
        return self._scores.read()

    def _upsert(self, batch_id: int) -> None:
        self._purchases.append(self._new_purchases(batch_id), batch_id)
        deltas_df = self._purchases.read_batch(batch_id).withColumn(
            "is_new", F.lit(batch_id > 0)
        )
        previous_df = self._totals.before(batch_id).lookup(
            deltas_df.select("customer_id").distinct()
        )
        totals_df = (
            previous_df.unionByName(deltas_df.drop("invoice_id"))
            .groupBy("customer_id")
            .agg(
                F.max("last_ts").alias("last_ts"),
                F.sum("frequency").alias("frequency"),
                F.sum("monetary").alias("monetary"),
                F.every("is_new").alias("is_new"),
            )
        )
        self._totals.upsert(totals_df, batch_id)

    def _new_purchases(self, batch_id: int) -> DataFrame:
        """Aggregate a batch by customer and invoice. Only new invoices count towards frequency."""
        lines_df = self._ledger.added_in(batch_id)
        purchases_df = lines_df.groupBy(_PURCHASE_KEY).agg(
            F.max("invoice_ts").alias("last_ts"), F.sum("line_total").alias("monetary")
        )
        # Invoice IDs mostly increase over time, so a range filter skips most earlier files.
        min_id, max_id = lines_df.agg(F.min("invoice_id"), F.max("invoice_id")).first()
        was_counted = (F.col("frequency") == 1) & F.col("invoice_id").between(
            min_id, max_id
        )
        counted_df = self._purchases.before(batch_id).read().where(was_counted)
        joined_df = purchases_df.join(
            counted_df.select(*_PURCHASE_KEY, "frequency"), _PURCHASE_KEY, "left"
        )
        is_new_invoice = F.col("invoice_id").isNotNull() & F.col("frequency").isNull()
        return joined_df.withColumn("frequency", is_new_invoice.cast("long"))
