"""Queries for revenue, orders and active customers."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import revenue
from tillwise.queries.common import query, transactions


@query
def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview KPIs: customer count, revenue, average order value and date range."""
    return revenue.overview(transactions(spark, data_dir))


@query
def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return revenue.top_countries(transactions(spark, data_dir))


@query
def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per calendar month, zero-filling months without sales."""
    return revenue.monthly_revenue(transactions(spark, data_dir))


@query
def country_month_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overview KPIs by country and month, with subtotals."""
    return revenue.overview_by_country_and_month(transactions(spark, data_dir))


@query
def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative revenue share of the top 1%, 2%, etc. of customers by spend."""
    return revenue.compute_revenue_concentration(transactions(spark, data_dir))


@query
def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per day and over trailing 30- and 90-day windows."""
    return revenue.estimate_active_customers(transactions(spark, data_dir))


@query
def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value, per month and overall."""
    return revenue.order_value_quantiles(transactions(spark, data_dir))
