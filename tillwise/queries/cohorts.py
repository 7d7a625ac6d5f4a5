"""Cohort and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cohorts
from tillwise.queries.common import query, transactions

FIRST_YEAR = range(13)


@query
def cohort_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its invoice month, cohort month and cohort age in months."""
    columns = ["invoice_id", "product_id", "customer_id", "invoice_ts", "line_total"]
    return cohorts.with_cohort_columns(transactions(spark, data_dir).select(columns))


@query
def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first-year retention matrix: one row per cohort, one column per month of age."""
    retention_df = cohorts.retention(
        cohorts.count_active_customers(transactions(spark, data_dir))
    )
    return cohorts.to_matrix(retention_df, FIRST_YEAR)


@query
def cohort_retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag periods where a cohort has lower retention than older cohorts at the same age."""
    return cohorts.retention_trend(transactions(spark, data_dir))


@query
def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and cumulative revenue per acquired customer by cohort and age."""
    return cohorts.revenue_by_age(transactions(spark, data_dir))


@query
def monthly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly growth into new, retained, reactivated and lapsed customers."""
    return cohorts.growth_accounting(transactions(spark, data_dir))
