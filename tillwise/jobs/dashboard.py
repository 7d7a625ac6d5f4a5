"""Compute metrics for the overview, segment, churn and retention views from saved results."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise import files, schemas
from tillwise.errors import MissingResultError
from tillwise.functions.dates import month_label
from tillwise.jobs.reports import Report, collect_as_dict
from tillwise.operators import campaigns, cohorts, revenue, segments
from tillwise.plans.materialize import checkpoint
from tillwise.sources import results
from tillwise.sources.results import ResultStore, ResultTable

FIGURES = ResultTable(
    "dashboard",
    "dashboard",
    schemas.schema(
        panel=schemas.TEXT,
        item=schemas.TEXT,
        value=schemas.DOUBLE,
        customer_id=schemas.LONG,
    ),
    results.ALL_TABLES,
)


def run(store: ResultStore) -> Report:
    """Write the `FIGURES` table, with one row per panel and item. No models are refitted.

    Only the transactions table is required. Views with a missing result table are skipped, and
    the report lists the stage to run. A table that exists but cannot be read raises an error.
    """
    with files.reading(store.root):
        transactions = store.read(results.TRANSACTIONS)
        overview = checkpoint(revenue.overview(transactions))
        panels, missing = _overview_panels(transactions, overview), []
        for build_view in (_segment_panels, _churn_panels, _retention_panels):
            try:
                panels += build_view(store)
            except MissingResultError as error:
                missing.append({"stage": error.stage, "message": str(error)})
        store.write(FIGURES, reduce(DataFrame.unionByName, panels))
    date_range = collect_as_dict(overview.select("first_date", "last_date"))
    return store.write_report("dashboard", {**date_range, "missing": missing})


def _overview_panels(transactions: DataFrame, overview: DataFrame) -> list[DataFrame]:
    kpis = overview.unpivot(
        [], ["customers", "revenue", "avg_order_value"], "name", "figure"
    )
    return [
        _build_panel("overview", kpis, "name", "figure"),
        _build_panel(
            "country", revenue.top_countries(transactions), "country", "revenue"
        ),
        _build_panel(
            "month",
            revenue.monthly_revenue(transactions),
            month_label("month"),
            "revenue",
        ),
    ]


def _segment_panels(store: ResultStore) -> list[DataFrame]:
    summary = segments.summarise(store.read(results.SEGMENTS))
    return [
        _build_panel("segment_customers", summary, "segment", "customers"),
        _build_panel("segment_spend", summary, "segment", "revenue_per_customer"),
    ]


def _churn_panels(store: ResultStore) -> list[DataFrame]:
    predictions = store.read(results.PREDICTIONS)
    importances = store.read(results.IMPORTANCE)
    top_risks = campaigns.top_churn_risks(predictions)
    churn_rate = predictions.agg(F.avg("churned").alias("rate"))
    return [
        _build_panel("churn", churn_rate, F.lit("churn_rate"), "rate"),
        _build_panel("importance", importances, "feature", "importance"),
        _build_panel(
            "risk", top_risks, "risk_rank", "churn_probability", "customer_id"
        ),
    ]


def _retention_panels(store: ResultStore) -> list[DataFrame]:
    retention = cohorts.from_matrix(store.read(results.RETENTION))
    return [
        _build_panel(
            "retention",
            retention,
            F.concat_ws("/", "cohort_month", "period"),
            "retention_pct",
        )
    ]


def _build_panel(
    name: str,
    df: DataFrame,
    item_col: Column | str,
    value_col: str,
    customer_col: str | None = None,
) -> DataFrame:
    panel = df.select(F.lit(name), item_col, value_col, customer_col or F.lit(None))
    return panel.toDF(*FIGURES.schema.names).to(FIGURES.schema)
