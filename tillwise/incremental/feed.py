"""Merge a feed of posted lines into a ledger and update its derived tables."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_start
from tillwise.incremental.ledger import Ledger
from tillwise.plans.concurrency import run_concurrently
from tillwise.schemas import TIMESTAMP


class DerivedTable(Protocol):
    """A table that is derived from a ledger's batches."""

    def absorb(self) -> None:
        """Apply committed ledger batches that have not been processed yet."""

    def catch_up(self) -> None:
        """Apply pending batches, then run any finalization needed once per series of batches."""


def merge_feed(
    feed_df: DataFrame, ledger: Ledger, derived_tables: Sequence[DerivedTable] = ()
) -> None:
    """Merge `feed_df` in monthly batches. To resume an interrupted run, rerun with the same feed.

    Derived tables process the previous batch while the ledger merges the current one.
    """
    for batch_df in iter_monthly_batches(feed_df):
        run_concurrently(
            ledger.spark,
            partial(ledger.merge, batch_df),
            *[table.absorb for table in derived_tables]
        )
    for table in derived_tables:
        table.catch_up()


def iter_monthly_batches(feed_df: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar month of `posted_ts`, oldest first."""
    posted_ts = F.col("posted_ts")
    for (month,) in sorted(feed_df.select(month_start(posted_ts)).distinct().collect()):
        start = F.lit(month).cast(TIMESTAMP)
        yield feed_df.where(
            (posted_ts >= start) & (posted_ts < start + F.expr("INTERVAL 1 MONTH"))
        )
