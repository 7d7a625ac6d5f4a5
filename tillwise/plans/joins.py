"""Skew-aware joins between a fact table and a lookup table of unknown size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.plans.materialize import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000
MAX_HOT_BYTES = MAX_BROADCAST_BYTES

_BYTES_PER_VALUE = 16


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` with a full scan. Supports scalar and numeric array columns."""
    row_size = F.lit(_BYTES_PER_VALUE * len(df.columns)).cast("long")
    for name, dtype in df.dtypes:
        if dtype.startswith("string"):
            row_size += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith("array"):
            row_size += F.zeroifnull(F.array_size(name)).cast("long") * _BYTES_PER_VALUE
    return df.agg(F.sum(row_size)).first()[0] or 0


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join `fact_df` to a lookup table with few rows per key, avoiding skew from hot keys.

    The lookup is broadcast if it is small enough. Otherwise, only its hot-key rows are broadcast,
    so the matching fact rows avoid a shuffle, and the rest use a shuffle join. A key is hot if it
    has more than `1 / MAX_HOT_KEYS` of the fact rows, so there are fewer than `MAX_HOT_KEYS` of
    them. If the hot-key rows are also too large to broadcast, all rows use a shuffle join and
    adaptive query execution (AQE) splits the skewed partitions.

    Args:
        fact_df: The large side of the join. Scanned twice when the lookup is large.
        lookup_df: The lookup table. Should be materialized, as it is scanned to estimate its size.
        key: The join key column, present on both sides.
        how: A join type that treats fact rows independently: inner, left, left_semi or left_anti.
        key_counts: Optional precomputed `count` of fact rows per `key`, which saves a scan.
    """
    if size_in_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return fact_df.join(F.broadcast(lookup_df), key, how)

    if key_counts is None:
        key_counts = checkpoint(fact_df.groupBy(key).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    hot_keys = key_counts.where(
        F.col(key).isNotNull() & (F.col("count") > total_rows // MAX_HOT_KEYS)
    )
    is_hot = F.col(key).isNull() | F.col(key).isin(
        [row[key] for row in hot_keys.collect()]
    )
    if size_in_bytes(lookup_df.where(is_hot)) > MAX_HOT_BYTES:
        return fact_df.join(lookup_df, key, how)
    hot_joined_df = fact_df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_hot)), key, how
    )
    return hot_joined_df.unionByName(fact_df.where(~is_hot).join(lookup_df, key, how))
