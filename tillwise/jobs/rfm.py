"""Stage 2: build the RFM table from the transactions table."""

from pyspark.sql import functions as F

from tillwise.jobs.reports import Report, collect_as_dicts, collect_as_dict
from tillwise.operators import rfm
from tillwise.plans.sizing import small_tasks
from tillwise.sources.results import RFM, TRANSACTIONS, ResultStore

PREVIEW_ROWS = 5


def run(store: ResultStore) -> Report:
    """Compute and save RFM metrics and scores for every customer."""
    transactions = store.read(TRANSACTIONS)
    with small_tasks(transactions):
        metrics = rfm.compute_customer_metrics(transactions)
    scores = store.write(RFM, rfm.score_customers(metrics).select(RFM.schema.names))
    snapshot_date = (
        F.date_add(F.to_date(F.max("last_ts")), 1).cast("string").alias("snapshot_date")
    )
    report = {
        **collect_as_dict(metrics.agg(snapshot_date, F.count("*").alias("customers"))),
        "first_customers": collect_as_dicts(
            scores.orderBy("customer_id").limit(PREVIEW_ROWS)
        ),
    }
    return store.write_report("rfm", report)
