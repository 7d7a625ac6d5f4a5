"""Cohorts: customers grouped by the month of their first purchase, followed month by month.

A `period` counts calendar months since the cohort's month. Lines are reduced to one row per
customer and month before any window, so every window is bound by the calendar.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label, month_start, calendar_months_between
from tillwise.functions.numbers import ratio, round_half_even, sum_or_zero
from tillwise.plans.calendar import fill_months
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint


def with_cohort_columns(transactions: DataFrame) -> DataFrame:
    """Add `invoice_month`, `cohort_month` and `period` to every line.

    The first purchase is joined back, as a window would put a customer's lines in one task.
    """
    first_month = month_start(F.min("invoice_ts")).alias("cohort")
    customers = checkpoint(
        transactions.groupBy("customer_id").agg(
            first_month, F.count("*").alias("count")
        )
    )
    cohorts = customers.select(
        "customer_id", "cohort", month_label("cohort").alias("cohort_month")
    )
    return join_lookup(
        transactions, cohorts, "customer_id", key_counts=customers
    ).select(
        *transactions.columns,
        month_label("invoice_ts").alias("invoice_month"),
        "cohort_month",
        calendar_months_between("cohort", "invoice_ts").alias("period"),
    )


def count_active_customers(transactions: DataFrame) -> DataFrame:
    """Distinct buyers (`active`) per `cohort_month` and `period`, where there are any."""
    return _aggregate_cohort_months(transactions).select(
        *_cohort_period_keys(), "active"
    )


def retention(counts: DataFrame) -> DataFrame:
    """Add `cohort_size` and `retention_pct`, which is null without buyers, to `active_counts`."""
    sized = counts.withColumn("cohort_size", _cohort_size("cohort_month"))
    percent = round_half_even(ratio("active", "cohort_size") * 100, 1)
    return sized.withColumn("retention_pct", F.when(F.col("active") > 0, percent))


def fill_missing_periods(cells: DataFrame, periods: Iterable[int]) -> DataFrame:
    """The stored cells of `retention`, with a null cell for each period that a cohort lacks."""
    period = F.explode(F.lit(list(periods)).cast("array<int>")).alias("period")
    grid = cells.where(F.col("period") == 0).select(
        "cohort_month", period, "cohort_size"
    )
    filled = grid.join(cells.drop("cohort_size"), ["cohort_month", "period"], "left")
    return filled.select(cells.columns)


def to_matrix(cells: DataFrame, periods: Iterable[int]) -> DataFrame:
    """One row per cohort, with the retention of each of `periods` in a column m0, m1 and so on."""
    names = [f"m{period}" for period in periods]
    named = cells.withColumn("name", F.concat(F.lit("m"), "period"))
    return named.groupBy("cohort_month").pivot("name", names).max("retention_pct")


def from_matrix(matrix: DataFrame) -> DataFrame:
    """The filled cells of a matrix, as `cohort_month`, `period` and `retention_pct`."""
    names = [name for name in matrix.columns if name != "cohort_month"]
    row = F.map_from_arrays(F.lit([int(name[1:]) for name in names]), F.array(*names))
    cells = F.explode(row.cast("map<int, double>")).alias("period", "retention_pct")
    return matrix.select("cohort_month", cells).dropna()


def retention_trend(transactions: DataFrame) -> DataFrame:
    """Each cohort's retention beside that of all older cohorts at the same age.

    The latest month is left out: it is unfinished, and would look like a drop.
    """
    last_month = F.max("month").over(Window.partitionBy())
    cells = _build_dense_cohort_months(transactions).withColumn("last", last_month)
    finished = cells.where(
        (cells.month > cells.cohort) & (cells.month < cells.last)
    ).select(*_cohort_period_keys(), "active", "cohort_size")
    by_age = Window.partitionBy("period").orderBy("cohort_month")
    older = by_age.rowsBetween(Window.unboundedPreceding, -1)
    older_active = F.sum("active").over(older)
    older_size = F.sum("cohort_size").over(older)
    active, size = [
        F.col(name).cast("decimal(19,0)") for name in ("active", "cohort_size")
    ]
    return finished.withColumns(
        {
            "retention_pct": ratio(100 * active, size),
            "older_pct": ratio(100 * older_active, older_size),
            "worse": active * older_size < older_active * size,
        }
    )


def revenue_by_age(transactions: DataFrame) -> DataFrame:
    """Each cohort's revenue per period, and its revenue so far per acquired customer."""
    so_far = F.sum("revenue").over(Window.partitionBy("cohort").orderBy("month"))
    return _build_dense_cohort_months(transactions).select(
        *_cohort_period_keys(),
        "cohort_size",
        "revenue",
        ratio(so_far, "cohort_size").alias("cumulative_per_customer"),
    )


def growth_accounting(transactions: DataFrame) -> DataFrame:
    """Each month's buyers split into new, retained and reactivated, and those who lapsed."""
    previous = F.lag("month").over(Window.partitionBy("customer_id").orderBy("month"))
    visits = _aggregate_customer_months(transactions).withColumn(
        "gap", calendar_months_between(previous, "month")
    )
    gap, amount = F.col("gap"), F.col("amount")
    months = visits.groupBy("month").agg(
        F.count("*").alias("active"),
        F.count_if(gap.isNull()).alias("new_customers"),
        F.count_if(gap == 1).alias("retained"),
        F.count_if(gap > 1).alias("reactivated"),
        sum_or_zero(F.when(gap.isNull(), amount)).alias("new_revenue"),
        sum_or_zero(F.when(gap.isNotNull(), amount)).alias("repeat_revenue"),
    )
    lapsed = F.lag("active", 1, 0).over(Window.orderBy("month")) - F.col("retained")
    return fill_months(months, months.columns[1:]).select(
        "month",
        "active",
        "new_customers",
        "retained",
        "reactivated",
        lapsed.alias("lapsed"),
        "new_revenue",
        "repeat_revenue",
    )


def _aggregate_customer_months(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("invoice_ts").isNotNull())
        .groupBy("customer_id", month_start("invoice_ts").alias("month"))
        .agg(F.sum("line_total").alias("amount"))
    )


def _aggregate_cohort_months(transactions: DataFrame) -> DataFrame:
    """Buyers and revenue per `cohort` and `month`, both as dates."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    return (
        _aggregate_customer_months(transactions)
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), F.sum("amount").alias("revenue"))
    )


def _build_dense_cohort_months(transactions: DataFrame) -> DataFrame:
    filled = fill_months(
        _aggregate_cohort_months(transactions), ["active", "revenue"], ["cohort"]
    )
    return filled.withColumn("cohort_size", _cohort_size("cohort"))


def _cohort_size(cohort: str) -> Column:
    """Every member buys in the cohort's own month, so its largest cell is its size."""
    return F.max("active").over(Window.partitionBy(cohort))


def _cohort_period_keys() -> list[Column]:
    return [
        month_label("cohort").alias("cohort_month"),
        calendar_months_between("cohort", "month").alias("period"),
    ]
