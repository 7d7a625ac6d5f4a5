"""Month-end customer snapshots and month-over-month changes.

Lines are first aggregated to one row per customer and month. Every window partition is therefore
bounded by the number of months, however many lines a customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.dates import month_start
from tillwise.operators.rfm import recency
from tillwise.plans.materialize import checkpoint, create_small_df

NEW_CUSTOMER = "New"

_CALENDAR = schemas.schema(
    step=schemas.INT, month=schemas.DATE, latest_ts=schemas.TIMESTAMP
)


def compute_monthly_metrics(transactions: DataFrame) -> DataFrame:
    """Compute RFM metrics for every customer seen to date, as of each month that has sales.

    The input is scanned once for all months. Lines with a null timestamp are ignored.
    """
    activity = checkpoint(_monthly_activity(transactions))
    months = sorted(activity.groupBy("month").agg(F.max("last_ts")).collect())
    calendar_rows = [(index, *month) for index, month in enumerate(months)]
    calendar = F.broadcast(
        create_small_df(transactions.sparkSession, calendar_rows, _CALENDAR)
    )

    # Forward-fill a customer's totals from each active month until just before their next one.
    customer_window = Window.partitionBy("customer_id").orderBy("step")
    running_totals = activity.join(calendar, "month").select(
        "customer_id",
        "last_ts",
        F.sum("new_invoices").over(customer_window).alias("frequency"),
        F.sum("amount").over(customer_window).alias("monetary"),
        F.sequence(
            "step", F.lead("step", 1, len(months)).over(customer_window) - 1
        ).alias("steps"),
    )
    snapshots = running_totals.withColumn("step", F.explode("steps")).join(
        calendar, "step"
    )
    return snapshots.select(
        F.col("month").alias("as_of_month"),
        "customer_id",
        recency(F.col("latest_ts")).alias("recency"),
        "frequency",
        "monetary",
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Aggregate customer counts and spend by month, previous segment and current `segment`."""
    transitions = history.select(
        "as_of_month",
        _previous_month_value("segment", NEW_CUSTOMER).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        "monetary",
    )
    return transitions.groupBy("as_of_month", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("monetary").alias("monetary")
    )


def churn_trend(history: DataFrame) -> DataFrame:
    """Compute the monthly churn rate and the counts of newly churned and won-back customers."""
    changes = history.withColumn(
        "change", F.col("churned") - _previous_month_value("churned", 0)
    )
    return changes.groupBy("as_of_month").agg(
        F.count("*").alias("customers"),
        F.sum("churned").alias("churned_customers"),
        F.avg("churned").alias("churn_rate"),
        F.count_if(F.col("change") > 0).alias("newly_churned"),
        F.count_if(F.col("change") < 0).alias("won_back"),
    )


def _previous_month_value(column: str, default: str | int) -> Column:
    return F.lag(column, 1, default).over(
        Window.partitionBy("customer_id").orderBy("as_of_month")
    )


def _monthly_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate last purchase time, spend and first-seen invoice count per customer and month."""
    invoices = (
        transactions.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", "invoice_id", month_start("invoice_ts").alias("month"))
        .agg(F.max("invoice_ts").alias("last_ts"), F.sum("line_total").alias("amount"))
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id", "invoice_id"))
    is_new = F.col("invoice_id").isNotNull() & (F.col("month") == first_month)
    return (
        invoices.withColumn("is_new", is_new)
        .groupBy("customer_id", "month")
        .agg(
            F.max("last_ts").alias("last_ts"),
            F.count_if("is_new").alias("new_invoices"),
            F.sum("amount").alias("amount"),
        )
    )
