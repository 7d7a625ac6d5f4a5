"""Match returns to their original sales in last-in, first-out (LIFO) order.

An account is a customer-product pair. In reverse chronological order, its returns accumulate as an
outstanding quantity, and each sale offsets as much of it as possible. The quantity outstanding at
a sale is the maximum running total of later movements minus their sum, so it can be computed with
window functions instead of matching unit by unit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.cleaning import count_countries, flag_rare_countries
from tillwise.plans.materialize import checkpoint, checkpoint_to_parquet
from tillwise.plans.sizing import small_tasks
from tillwise.settings import DEFAULTS

_ACCOUNT_KEYS = ["customer_id", "product_id"]
_SALE_KEYS = [*_ACCOUNT_KEYS, "invoice_ts", "invoice_id", "unit_price"]


class MatchResult(NamedTuple):
    """The result of matching returns to sales.

    Attributes:
        net_sales: Each sale with its `quantity`, `returned_quantity` and `net_total`.
        unmatched: Returned units with no matching sale, per customer and product.
    """

    net_sales: DataFrame
    unmatched: DataFrame


def match_returns(
    lines: DataFrame, min_country_lines: int = DEFAULTS.min_country_lines
) -> MatchResult:
    """Allocate returned units to earlier sales with the same customer and product.

    A sale groups clean lines by customer, product, timestamp, invoice and price. A return is any
    line with a customer, a negative quantity and a positive price. It matches sales dated at or
    before it: the latest first, then the highest invoice (nulls last), then the highest price.
    Lines with a null product or timestamp are never matched.
    """
    with small_tasks(lines):
        eligible_lines = _select_sales_and_returns(lines, min_country_lines)
        skewed_hashes = _find_skewed_accounts(eligible_lines)
        is_skewed = F.xxhash64(*_ACCOUNT_KEYS).isin(skewed_hashes)
        allocations = _match_small_accounts(eligible_lines.where(~is_skewed))
        if skewed_hashes:
            allocations = allocations.union(
                _match_skewed_accounts(eligible_lines.where(is_skewed))
            )
        allocations = checkpoint_to_parquet(allocations)

    quantity = F.col("units").cast("long")
    returned = F.col("returned")
    net_sales = allocations.where("is_sale").select(
        *_SALE_KEYS,
        quantity.alias("quantity"),
        returned.alias("returned_quantity"),
        ((quantity - returned) * F.col("unit_price")).alias("net_total"),
    )
    unmatched_delta = -F.when(F.col("is_sale"), returned).otherwise(F.col("units"))
    unmatched_quantity = F.sum(unmatched_delta).cast("long").alias("unmatched_quantity")
    unmatched = (
        allocations.where(unmatched_delta != 0)
        .groupBy(_ACCOUNT_KEYS)
        .agg(unmatched_quantity)
    )
    return MatchResult(net_sales, unmatched.where(F.col("unmatched_quantity") > 0))


def _select_sales_and_returns(lines: DataFrame, min_country_lines: int) -> DataFrame:
    """Select eligible sales and returns, setting the unused invoice and price of returns to null."""
    candidates = lines.where(
        F.col("customer_id").isNotNull() & (F.col("unit_price") > 0)
    )
    flagged = flag_rare_countries(candidates, count_countries(lines), min_country_lines)
    is_sale = F.col("quantity") > 0
    return (
        flagged.where((is_sale & ~F.col("is_rare")) | (F.col("quantity") < 0))
        .withColumns(
            {
                name: F.when(is_sale, F.col(name))
                for name in ("invoice_id", "unit_price")
            }
        )
        .select(*_SALE_KEYS, "quantity")
    )


def _find_skewed_accounts(lines: DataFrame) -> list[int]:
    """Return the hashes of accounts larger than half an average shuffle partition.

    Few accounts can exceed this threshold, so they are safe to collect.
    """
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # There are nearly as many accounts as lines, so only count those of skewed customers.
    customer_counts = checkpoint(lines.groupBy("customer_id").count())
    is_skewed = F.col("count") > (
        customer_counts.agg(F.sum("count")).first()[0] or 0
    ) / (2 * num_partitions)
    skewed_customer_ids = [
        row.customer_id for row in customer_counts.where(is_skewed).collect()
    ]
    candidate_lines = lines.where(F.col("customer_id").isin(skewed_customer_ids))
    account_counts = candidate_lines.groupBy(
        F.xxhash64(*_ACCOUNT_KEYS).alias("account")
    ).count()
    return [row.account for row in account_counts.where(is_skewed).collect()]


def _match_small_accounts(lines: DataFrame) -> DataFrame:
    """Match accounts that fit in one task. The aggregation and windows share a single shuffle."""
    return _with_returned_units(
        _with_running_totals(
            _aggregate_movements(lines.repartition(*_ACCOUNT_KEYS)), _ACCOUNT_KEYS
        ),
        F.col("peak"),
    )


def _match_skewed_accounts(lines: DataFrame) -> DataFrame:
    """Match accounts of any size, spreading large ones across evenly sized range partitions."""
    partitioned = _aggregate_movements(lines).repartitionByRange(
        *_ACCOUNT_KEYS, *_reverse_chronological_order()
    )
    partition_keys = [*_ACCOUNT_KEYS, "range"]
    running_totals = _with_running_totals(
        checkpoint_to_parquet(partitioned.withColumn("range", F.spark_partition_id())),
        partition_keys,
    )
    # Only a partition's last account continues into the next, so at most one row per partition
    # is broadcast.
    offsets = (
        _compute_partition_offsets(running_totals, partition_keys)
        .where(F.col("carried") > 0)
        .select(*partition_keys, "carried")
    )
    return _with_returned_units(
        running_totals.join(F.broadcast(offsets), partition_keys, "left"),
        F.greatest("peak", "carried"),
    )


def _aggregate_movements(lines: DataFrame) -> DataFrame:
    """Sum `units` per sale, and per account and timestamp for returns, which are negative."""
    return lines.groupBy(*_SALE_KEYS, (F.col("quantity") > 0).alias("is_sale")).agg(
        F.sum(F.col("quantity").cast("decimal(20)")).alias("units")
    )


def _reverse_chronological_order() -> list[Column]:
    return [
        F.desc("invoice_ts"),
        F.asc("is_sale"),
        F.desc("invoice_id"),
        F.desc("unit_price"),
    ]


def _with_running_totals(movements: DataFrame, partition_keys: list[str]) -> DataFrame:
    """Add running totals within each window partition, in reverse chronological order.

    `moved` holds the matchable units, `after` their sum over later movements, and `peak` the
    running maximum of `after`.
    """
    can_match = F.col("product_id").isNotNull() & F.col("invoice_ts").isNotNull()
    window = Window.partitionBy(partition_keys).orderBy(*_reverse_chronological_order())
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        movements.withColumn("moved", F.when(can_match, F.col("units")).otherwise(0))
        .withColumn("after", F.zeroifnull(F.sum("moved").over(preceding_window)))
        .withColumn("peak", F.greatest("after", F.max("after").over(preceding_window)))
    )


def _with_returned_units(running_totals: DataFrame, peak: Column) -> DataFrame:
    """Return the movements with the `returned` units allocated to each sale."""
    returned = F.when(
        F.col("is_sale"), F.least("moved", peak - F.col("after")).cast("long")
    )
    return running_totals.select(
        *_SALE_KEYS, "is_sale", "units", returned.alias("returned")
    )


def _compute_partition_offsets(
    running_totals: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Compute totals and offsets per account and range partition.

    `peak` is relative to the whole account, and `carried` is the outstanding return quantity
    carried over from preceding partitions.
    """
    partition_totals = running_totals.groupBy(partition_keys).agg(
        F.sum("moved").alias("moved"),
        F.greatest(F.max("after"), F.sum("moved")).alias("peak"),
    )
    preceding_window = (
        Window.partitionBy(_ACCOUNT_KEYS)
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return checkpoint(
        partition_totals.withColumn(
            "after", F.zeroifnull(F.sum("moved").over(preceding_window))
        )
        .withColumn("peak", F.col("after") + F.col("peak"))
        .withColumn("carried", F.max("peak").over(preceding_window) - F.col("after"))
    )
