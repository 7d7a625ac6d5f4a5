"""Revenue, orders and active customers over time and by country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start
from tillwise.functions.numbers import as_double, mean_money, ratio, sum_or_zero
from tillwise.plans.calendar import fill_months
from tillwise.plans.materialize import checkpoint
from tillwise.plans.ranking import rank_rows, tile, top_rows


def overview(transactions: DataFrame) -> DataFrame:
    """Return one row of KPIs: customers, revenue, invoices, average order value and date range."""
    purchases = transactions.groupBy("customer_id", "invoice_id").agg(
        F.sum("line_total").alias("amount"),
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
    )
    totals = purchases.agg(
        *_kpi_aggregates(),
        F.to_date(F.min("first_ts")).alias("first_date"),
        F.to_date(F.max("last_ts")).alias("last_date"),
    )
    return totals.select(
        "customers", "revenue", "invoices", "avg_order_value", "first_date", "last_date"
    )


def overview_by_country_and_month(transactions: DataFrame) -> DataFrame:
    """Compute the `overview` KPIs per country and month, per country, per month and overall."""
    month = month_start("invoice_ts").alias("month")
    purchases = transactions.groupBy("country", month, "customer_id", "invoice_id").agg(
        F.sum("line_total").alias("amount")
    )
    level = F.get(
        F.lit(["country_month", "country", "month", "all"]), F.grouping_id().cast("int")
    )
    is_unknown = [
        (F.grouping(name) == 0) & F.col(name).isNull() for name in ("country", "month")
    ]
    cube_df = purchases.cube("country", "month").agg(
        level.alias("level"),
        (is_unknown[0] | is_unknown[1]).alias("is_unknown"),
        *_kpi_aggregates(),
    )
    return cube_df.where(~F.col("is_unknown")).select(
        "level",
        "country",
        "month",
        "customers",
        "invoices",
        "revenue",
        "avg_order_value",
    )


def top_countries(transactions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` countries by revenue."""
    valid_df = transactions.where(F.col("country").isNotNull())
    country_revenue = valid_df.groupBy("country").agg(
        F.sum("line_total").alias("revenue")
    )
    return top_rows(
        country_revenue, limit, [F.desc("revenue"), "country"], "revenue_rank"
    )


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Compute monthly revenue from the first sale to the last, filling missing months with 0."""
    valid_df = transactions.where(F.col("invoice_ts").isNotNull())
    by_month = valid_df.groupBy(month_start("invoice_ts").alias("month"))
    return fill_months(by_month.agg(F.sum("line_total").alias("revenue")), ["revenue"])


def compute_revenue_concentration(transactions: DataFrame) -> DataFrame:
    """Compute revenue and its cumulative share by customer percentile, highest spend first."""
    spend_df = transactions.groupBy("customer_id").agg(
        F.sum("line_total").alias("spend")
    )
    ranked_df = rank_rows(spend_df, [F.desc("spend"), "customer_id"])
    percentiles_df = ranked_df.groupBy(tile(100).alias("top_percent")).agg(
        F.count("*").alias("customers"),
        F.sum("spend").alias("revenue"),
        F.min("spend").alias("min_spend"),
    )
    # Unpartitioned windows are safe here: there are at most 100 rows.
    running_total = F.sum("revenue").over(Window.orderBy("top_percent"))
    total = F.sum("revenue").over(Window.partitionBy())
    return percentiles_df.withColumn("cumulative_share", ratio(running_total, total))


def order_value_quantiles(
    transactions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2500,
) -> DataFrame:
    """Compute the mean and quantiles of order value for each month and for `all` orders.

    Quantiles are approximated with mergeable sketches, with a relative rank error of at most
    `1 / accuracy`.
    """
    orders = (
        transactions.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.sum("line_total").alias("value"), F.min("invoice_ts").alias("first_ts"))
    )
    scopes = F.explode(F.array(F.lit("all"), month_label("first_ts"))).alias("scope")
    # A null placeholder row keeps the `all` scope in the result when there are no orders.
    placeholder_df = transactions.sparkSession.sql(
        "SELECT 'all' AS scope, NULL AS value"
    )
    scoped_df = (
        orders.select(scopes, "value")
        .dropna(subset="scope")
        .unionByName(placeholder_df)
    )
    probabilities = [pct / 100 for pct in percentiles]
    stats_df = scoped_df.groupBy("scope").agg(
        F.count("value").alias("invoices"),
        mean_money("value").alias("avg_order_value"),
        F.percentile_approx(as_double("value"), probabilities, accuracy).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        f"p{pct}": F.get("quantiles", i) for i, pct in enumerate(percentiles)
    }
    return stats_df.withColumns(quantile_cols).drop("quantiles")


def estimate_active_customers(
    transactions: DataFrame,
    window_days: Sequence[int] = (1, 30, 90),
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct customers per day over each trailing window in `window_days`.

    Each day is aggregated into a HyperLogLog sketch with `2 ** precision` registers, and each
    window is the union of its daily sketches. The default precision has a 0.8% standard error.
    """
    valid_df = transactions.where(F.col("invoice_ts").isNotNull())
    sketch = F.hll_sketch_agg("customer_id", precision).alias("sketch")
    daily_df = checkpoint(
        valid_df.groupBy(F.to_date("invoice_ts").alias("sale_day")).agg(sketch)
    )
    calendar_df = daily_df.agg(
        F.explode(F.sequence(F.min("sale_day"), F.max("sale_day"))).alias("day")
    )

    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1))).alias(
        "age"
    )
    exploded_df = daily_df.select("*", day_offsets).withColumn(
        "day", F.date_add("sale_day", "age")
    )

    def estimate_distinct(days: int) -> Column:
        merged_sketch = F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        return F.hll_sketch_estimate(merged_sketch).alias(f"active_{days}d")

    # Repartition by day first to avoid merging partially aggregated sketches.
    num_partitions = transactions.sparkSession.sparkContext.defaultParallelism
    estimates_df = (
        exploded_df.repartition(num_partitions, "day")
        .groupBy("day")
        .agg(*map(estimate_distinct, window_days))
    )
    return calendar_df.join(estimates_df, "day", "left").fillna(0)


def _kpi_aggregates() -> list[Column]:
    """Build the KPI aggregates for input with one `amount` row per customer and invoice."""
    invoice_count = F.count_distinct("invoice_id")
    invoiced_revenue = F.sum(F.when(F.col("invoice_id").isNotNull(), F.col("amount")))
    return [
        F.count_distinct("customer_id").alias("customers"),
        invoice_count.alias("invoices"),
        sum_or_zero("amount").alias("revenue"),
        ratio(invoiced_revenue, invoice_count).alias("avg_order_value"),
    ]
