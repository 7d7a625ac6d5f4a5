"""Gap filling for monthly time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_months(
    monthly_df: DataFrame, metric_cols: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing rows from each group's first `month` to the last month across all groups.

    Added rows have `metric_cols` set to 0 and all other columns forward-filled. `monthly_df` must
    already be aggregated by month, so its size is bounded by the date range, not the data volume.
    Each row is exploded to cover the gap that follows it, so the input is computed only once.
    """
    next_month = F.lead("month").over(Window.partitionBy(*group_by).orderBy("month"))
    max_month = F.max("month").over(Window.partitionBy())
    intervals_df = monthly_df.withColumn(
        "_until", F.coalesce(F.add_months(next_month, -1), max_month)
    )
    months = F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH"))
    exploded_df = intervals_df.select(
        "*", F.posexplode(months).alias("_step", "_month")
    )
    zero_filled = {
        name: F.when(F.col("_step") == 0, F.col(name)).otherwise(0)
        for name in metric_cols
    }
    return exploded_df.withColumns({"month": F.col("_month"), **zero_filled}).select(
        monthly_df.columns
    )
