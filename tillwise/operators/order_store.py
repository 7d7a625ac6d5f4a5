"""Compute RFM metrics directly from a normalised order store with TPC-H style tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import flag_rare_countries, line_total
from tillwise.operators.rfm import with_recency
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import PRICE
from tillwise.settings import DEFAULTS


class OrderStore(NamedTuple):
    """The store's tables. All but `lineitem` have one row per key."""

    lineitem: DataFrame
    part: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame


def compute_order_store_metrics(
    store: OrderStore, min_country_lines: int = DEFAULTS.min_country_lines
) -> DataFrame:
    """Compute RFM metrics, treating each line item as an invoice line at its part's retail price.

    The cleaning rules apply, but the denormalised line table is never built. Items are aggregated
    per order, and orders per customer, before each join, which makes those joins one-to-one.
    """
    orders = store.orders.selectExpr(
        "o_orderkey AS invoice_id",
        "o_custkey AS customer_id",
        "CAST(o_orderdate AS TIMESTAMP_NTZ) AS invoice_ts",
    )
    customer_totals = (
        orders.join(_order_totals(store), "invoice_id")
        .groupBy("customer_id")
        .agg(
            F.max("invoice_ts").alias("last_ts"),
            F.count("*").alias("frequency"),
            F.sum("amount").alias("monetary"),
            F.sum("valid_lines").alias("valid_lines"),
        )
    )
    customer_nations = store.customer.selectExpr(
        "c_custkey AS customer_id", "c_nationkey AS nation_id"
    )
    nations = store.nation.selectExpr("n_nationkey AS nation_id", "n_name AS country")
    enriched = join_lookup(
        checkpoint(customer_totals.join(customer_nations, "customer_id")),
        nations,
        "nation_id",
    )

    counts = [F.count("*").alias("count"), F.sum("valid_lines").alias("valid_lines")]
    countries = checkpoint(enriched.groupBy("country").agg(*counts))
    valid_customers = flag_rare_countries(enriched, countries, min_country_lines).where(
        ~F.col("is_rare")
    )
    return with_recency(
        checkpoint(
            valid_customers.select("customer_id", "last_ts", "frequency", "monetary")
        )
    )


def _order_totals(store: OrderStore) -> DataFrame:
    """Count the items with a positive quantity and price per order, and sum their `amount`."""
    items = store.lineitem.select(
        F.col("l_orderkey").alias("invoice_id"),
        F.col("l_partkey").alias("product_id"),
        F.col("l_quantity").try_cast(PRICE).alias("quantity"),
    ).where(F.col("quantity") > 0)
    prices = store.part.select(
        F.col("p_partkey").alias("product_id"),
        F.col("p_retailprice").try_cast(PRICE).alias("unit_price"),
    ).where(F.col("unit_price") > 0)
    return (
        join_lookup(items, prices, "product_id")
        .groupBy("invoice_id")
        .agg(F.count("*").alias("valid_lines"), F.sum(line_total()).alias("amount"))
    )
