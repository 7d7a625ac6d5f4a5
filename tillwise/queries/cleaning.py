"""Queries for ingesting, cleaning and auditing invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import audits, cleaning
from tillwise.queries import common
from tillwise.queries.common import query
from tillwise.sources import exports
from tillwise.sources.results import TRANSACTIONS


@query
def ingest_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read export files as typed invoice lines, setting unparseable dates and numbers to null."""
    return common.export_source(spark, data_dir).read(spark)


@query
def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records and report them, along with unparseable values, per file."""
    records = exports.parse_records(common.read_export_archive(spark, data_dir))
    common.create_result_store(spark).publish(
        "malformed_records", exports.select_malformed_lines(records)
    )
    return exports.audit_files(records)


@query
def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions without unknown customers, returns, unpriced lines or rare countries."""
    return common.create_result_store(spark).write(
        TRANSACTIONS, common.transactions(spark, data_dir)
    )


@query
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a quarantine table of rejected lines, each with the cleaning rule it failed."""
    rejected_df = cleaning.rejected_lines(common.invoice_lines(spark, data_dir))
    return common.create_result_store(spark).publish("rejected_lines", rejected_df)


@query
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected line counts and the dates, customers and countries in the cleaned data."""
    lines = common.invoice_lines(spark, data_dir)
    country_counts = cleaning.count_countries(lines)
    return cleaning.quality_report(
        cleaning.clean_lines(lines, countries=country_counts), country_counts
    )


@query
def repeated_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose spend is inflated by exact duplicate lines."""
    return audits.audit_duplicate_lines(common.transactions(spark, data_dir))


@query
def customer_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's returns with their spend."""
    return audits.audit_customer_returns(common.invoice_lines(spark, data_dir))


@query
def country_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelt country names, which split aggregates or cause lines to be rejected."""
    return audits.audit_country_spellings(common.invoice_lines(spark, data_dir))
