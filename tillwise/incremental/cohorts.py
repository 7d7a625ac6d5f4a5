"""Incremental cohort retention counts, computed by reading each ledger batch once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillwise import schemas
from tillwise.functions.dates import month_label, month_start, calendar_months_between
from tillwise.incremental.ledger import Ledger
from tillwise.operators import cohorts
from tillwise.plans.sizing import small_tasks
from tillwise.sources.batch_table import BatchTable

_COHORT_PERIOD_KEY = ["cohort_month", "period"]
_MONTHS_TYPE = ArrayType(schemas.DATE)
_ACTIVITY_SCHEMA = schemas.schema(
    customer_id=schemas.LONG,
    months=_MONTHS_TYPE,
    months_before=_MONTHS_TYPE,
    changed_in=schemas.LONG,
)
_RETENTION_SCHEMA = schemas.schema(
    cohort_month=schemas.TEXT,
    period=schemas.INT,
    active=schemas.LONG,
    cohort_size=schemas.LONG,
    retention_pct=schemas.DOUBLE,
)


class IncrementalCohorts:
    """Maintains each customer's active months and the retention table aggregated from them.

    When a customer's months change, their old counts are retracted and their new ones are added.
    A late-arriving line with an earlier first purchase therefore moves them to an older cohort.
    """

    def __init__(self, ledger: Ledger):
        spark, folder = ledger.spark, ledger.folder
        self._ledger = ledger
        self._activity = BatchTable(
            spark, f"{folder}/customer_months", _ACTIVITY_SCHEMA, ["customer_id"]
        )
        self._retention = BatchTable(spark, f"{folder}/retention", _RETENTION_SCHEMA)

    def absorb(self) -> None:
        """Update the counts from each unprocessed ledger batch."""
        for batch_id in range(self._retention.next_batch(), self._ledger.next_batch()):
            with small_tasks(self._ledger.transactions()):
                self._update(batch_id)

    def catch_up(self) -> None:
        """Apply pending batches with `absorb`; the retention table needs no further processing."""
        self.absorb()

    def read(self) -> DataFrame:
        """Read the retention table, with one row per cohort and period with active customers."""
        return self._retention.read()

    def members(self) -> DataFrame:
        """Return the `cohort_month` of each customer with at least one non-null `invoice_ts`."""
        cohort_month = month_label(F.array_min("months")).alias("cohort_month")
        return self._activity.read().select("customer_id", cohort_month)

    def restatement(self, batch_id: int = 0) -> DataFrame:
        """Return the retention table with `active_before`, the active count as of `batch_id`."""
        snapshot_df = self._retention.read_batch(batch_id).selectExpr(
            *_COHORT_PERIOD_KEY, "active AS active_before"
        )
        joined_df = snapshot_df.join(
            self.read().select(*_COHORT_PERIOD_KEY, "active"),
            _COHORT_PERIOD_KEY,
            "full",
        ).fillna(0)
        return cohorts.retention(joined_df)

    def _update(self, batch_id: int) -> None:
        self._activity.upsert(self._changed_customers(batch_id), batch_id)
        changed_df = self._activity.read_batch(batch_id).where(
            F.col("changed_in") == batch_id
        )
        deltas_df = _compute_retention_deltas(changed_df, "months", 1).union(
            _compute_retention_deltas(changed_df, "months_before", -1)
        )
        previous_df = self._retention.before(batch_id).read().select(deltas_df.columns)
        counts_df = (
            previous_df.union(deltas_df)
            .groupBy(_COHORT_PERIOD_KEY)
            .agg(F.sum("active").alias("active"))
        )
        self._retention.overwrite(
            cohorts.retention(counts_df.where(F.col("active") > 0)), batch_id
        )

    def _changed_customers(self, batch_id: int) -> DataFrame:
        """Return customers with a new active month. Arrays stay small, at one entry per month."""
        dated_df = self._ledger.added_in(batch_id).where(
            F.col("invoice_ts").isNotNull()
        )
        activity_df = dated_df.select(
            "customer_id", month_start("invoice_ts").alias("month")
        ).distinct()
        batch_months_df = activity_df.groupBy("customer_id").agg(
            F.collect_list("month").alias("seen")
        )
        previous_df = self._activity.before(batch_id).lookup(
            activity_df.select("customer_id")
        )
        previous_months = F.coalesce("months", F.array().cast(_MONTHS_TYPE))
        merged_df = batch_months_df.join(
            previous_df, "customer_id", "left"
        ).withColumns(
            {
                "months": F.array_union(previous_months, "seen"),
                "months_before": previous_months,
            }
        )
        has_new_months = F.size("months") > F.size("months_before")
        return merged_df.where(has_new_months).withColumn("changed_in", F.lit(batch_id))


def _compute_retention_deltas(
    customers_df: DataFrame, months_col: str, sign: int
) -> DataFrame:
    """Explode each customer's months into (cohort, period) rows with `active` set to `sign`."""
    activity_df = customers_df.select(
        F.array_min(months_col).alias("cohort"), F.explode(months_col).alias("month")
    )
    return activity_df.select(
        month_label("cohort").alias("cohort_month"),
        calendar_months_between("cohort", "month").alias("period"),
        F.lit(sign).alias("active"),
    )
