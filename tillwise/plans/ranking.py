"""Distributed computation of exact row numbers, running totals and order statistics.

An unpartitioned window sorts all rows in a single task. This module instead range-partitions and
sorts the rows, counts each partition, and computes a row's position as its position within the
partition plus the row count of all preceding partitions.

`order_by` must define a total order, which also lets a skewed value span several partitions.
`group_by` must name non-null, low-cardinality columns, such as a class or a month. Each group is
ranked independently and can span as many partitions as it needs. Statistics are computed per
(partition, group) pair; there are at most (partitions + groups) pairs, regardless of row count.
"""

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.plans.materialize import checkpoint

GroupKey = tuple


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    accumulate: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` within its group, and the group size as `population`.

    For each column in `accumulate`, also add `running_<name>`, the cumulative sum including the
    current row, and `total_<name>`, the group total.
    """
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    partition_keys = ["_range", *group_by]
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("_serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.join(
        F.broadcast(_compute_partition_offsets(sorted_df, group_by, accumulate)),
        partition_keys,
    ).select(
        *df.columns,
        (F.col("_serial") + F.col("_shift")).alias("position"),
        "population",
        *[
            (F.sum(name).over(running_window) + F.col(f"_before_{name}")).alias(
                f"running_{name}"
            )
            for name in accumulate
        ],
        *[f"total_{name}" for name in accumulate],
    )


def tile(num_buckets: int) -> Column:
    """Assign each `rank_rows` row to one of `num_buckets` equal-sized buckets, numbered from 1."""
    return F.expr(f"int(({num_buckets} * position + population - 1) div population)")


def collect_rows_at_positions(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    select_positions: Callable[
        [Mapping[GroupKey, int]], Mapping[GroupKey, Sequence[int]]
    ],
) -> dict[GroupKey, list[Row]]:
    """Collect a small number of rows from each group to the driver by position.

    `select_positions` takes the group sizes and returns the 0-based positions to collect per group.
    """
    sorted_df = _range_partition_and_sort(df, [*group_by, *order_by])
    group_sizes, partition_ranges = Counter(), []
    for stats in sorted(_aggregate_partitions(sorted_df, group_by).collect()):
        group = tuple(stats[name] for name in group_by)
        position_range = range(group_sizes[group], group_sizes[group] + stats["_rows"])
        partition_ranges.append((group, position_range, stats["_first"]))
        group_sizes[group] = position_range.stop

    positions = select_positions(group_sizes)
    row_ids = {
        (group, position): first_row_id + position_range.index(position)
        for group, position_range, first_row_id in partition_ranges
        for position in positions[group]
        if position in position_range
    }
    rows = sorted_df.where(F.col("_serial").isin(*row_ids.values())).collect()
    rows_by_id = {row["_serial"]: row for row in rows}
    return {
        group: [rows_by_id[row_ids[group, pos]] for pos in positions[group]]
        for group in group_sizes
    }


def top_rows(
    df: DataFrame, limit: int, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Return the top `limit` rows, with a 1-based rank in a leading column named `rank_col`."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def _range_partition_and_sort(
    df: DataFrame, sort_keys: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort `df`, then add partition and row IDs.

    The result is checkpointed because Spark resamples the range boundaries on each run.
    """
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    id_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(id_cols))


def _aggregate_partitions(
    sorted_df: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    return sorted_df.groupBy("_range", *group_by).agg(
        F.count("*").alias("_rows"),
        F.min("_serial").alias("_first"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )


def _compute_partition_offsets(
    sorted_df: DataFrame, group_by: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Compute position offsets, prefix sums and group totals for each (partition, group) pair."""
    window = Window.partitionBy(*group_by).orderBy("_range")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _aggregate_partitions(sorted_df, group_by, sum_cols).select(
        "_range",
        *group_by,
        (
            F.zeroifnull(F.sum("_rows").over(preceding_window)) + 1 - F.col("_first")
        ).alias("_shift"),
        F.sum("_rows").over(group_window).alias("population"),
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in sum_cols
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols],
    )
