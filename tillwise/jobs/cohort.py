"""Stage 5: build the cohort retention matrix from the transactions table."""

from pyspark.sql import DataFrame

from tillwise.jobs.reports import Report, collect_as_dicts
from tillwise.operators import cohorts
from tillwise.plans.materialize import checkpoint
from tillwise.sources.results import RETENTION, TRANSACTIONS, ResultStore


def run(store: ResultStore) -> Report:
    """Save the retention matrix and include it in the stage report."""
    save_matrix(store)
    return store.write_report(
        "cohort", {"retention_pct": collect_as_dicts(store.read(RETENTION))}
    )


def save_matrix(store: ResultStore) -> DataFrame:
    """Write the retention matrix and return it in long format with the underlying counts."""
    retention = checkpoint(
        cohorts.retention(cohorts.count_active_customers(store.read(TRANSACTIONS)))
    )
    periods = _collect_periods(retention)
    store.write(RETENTION, to_single_partition_matrix(retention, periods))
    return cohorts.fill_missing_periods(retention, periods)


def to_single_partition_matrix(
    retention: DataFrame, periods: list[int] | None = None
) -> DataFrame:
    """Pivot materialized retention rows into a sorted, single-partition matrix.

    The matrix has one row per month and one column per observed period, so its size is bounded
    by the date range.
    """
    matrix = cohorts.to_matrix(retention, periods or _collect_periods(retention))
    return matrix.coalesce(1).sortWithinPartitions("cohort_month")


def _collect_periods(retention: DataFrame) -> list[int]:
    return sorted(row.period for row in retention.select("period").distinct().collect())
