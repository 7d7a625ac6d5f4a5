"""Compute sales net of returns from raw invoice lines."""

from pyspark.sql import functions as F

from tillwise import schemas
from tillwise.functions.numbers import sum_or_zero
from tillwise.jobs.preprocess import Source
from tillwise.jobs.reports import Report, collect_as_dict
from tillwise.operators.returns import match_returns
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.results import ResultStore, ResultTable

_CUSTOMER_PRODUCT_SCHEMA = schemas.schema(
    customer_id=schemas.LONG, product_id=schemas.TEXT
)
NET_SALES = ResultTable(
    "net_sales",
    "returns",
    schemas.schema(
        _CUSTOMER_PRODUCT_SCHEMA,
        invoice_ts=schemas.TIMESTAMP,
        invoice_id=schemas.TEXT,
        unit_price=schemas.PRICE,
        quantity=schemas.LONG,
        returned_quantity=schemas.LONG,
        net_total=schemas.MONEY,
    ),
)
UNMATCHED_RETURNS = ResultTable(
    "unmatched_returns",
    "returns",
    schemas.schema(_CUSTOMER_PRODUCT_SCHEMA, unmatched_quantity=schemas.LONG),
)


def run(store: ResultStore, source: Source, settings: Settings = DEFAULTS) -> Report:
    """Match returns to sales, and publish the net sales and unmatched returns tables together."""
    match_result = match_returns(source.read(store.spark), settings.min_country_lines)
    with store.all_or_nothing() as staging:
        sales = staging.write(NET_SALES, match_result.net_sales)
        unmatched = staging.write(UNMATCHED_RETURNS, match_result.unmatched)
    sales_stats = sales.agg(
        F.count("*").alias("sales"),
        F.count_if(F.col("returned_quantity") == F.col("quantity")).alias(
            "cancelled_sales"
        ),
        sum_or_zero("returned_quantity").alias("matched_units"),
    )
    unmatched_stats = unmatched.agg(
        sum_or_zero("unmatched_quantity").alias("unmatched_units")
    )
    return store.write_report(
        "returns", collect_as_dict(sales_stats) | collect_as_dict(unmatched_stats)
    )
