"""Rebuild all result tables from raw invoice lines, as a full refresh or by resuming a run."""

from functools import partial

from pyspark.sql import DataFrame

from tillwise import schemas
from tillwise.errors import StageError
from tillwise.jobs import churn, cohort, preprocess, rfm, segmentation
from tillwise.jobs.preprocess import Source
from tillwise.jobs.reports import Report
from tillwise.plans.concurrency import run_concurrently
from tillwise.plans.materialize import create_small_df
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.results import ALL_TABLES, ResultStore

_INDEPENDENT_STAGES = ("segmentation", "churn", "cohort")
_INVENTORY_SCHEMA = schemas.schema(
    result_name=schemas.TEXT,
    stage=schemas.TEXT,
    reused=schemas.BOOLEAN,
    row_count=schemas.LONG,
)


def run(
    store: ResultStore,
    source: Source,
    settings: Settings = DEFAULTS,
    resume: bool = False,
    overlap: bool = False,
) -> dict[str, Report]:
    """Run the five stages in order, and return the reports of those that ran.

    With `resume`, a stage is skipped if its tables are complete, were built from the same source
    and settings, and no upstream table has been rebuilt since. With `overlap`, the last three
    stages, which are independent of each other, run concurrently.

    Raises:
        StageError: A stage failed. Tables written by completed stages are preserved.
    """
    stages = {
        "preprocess": partial(preprocess.run, store, source=source, settings=settings),
        "rfm": partial(rfm.run, store),
        "segmentation": partial(segmentation.run, store, settings=settings),
        "churn": partial(churn.run, store, settings=settings),
        "cohort": partial(cohort.run, store),
    }

    def run_stage(name: str) -> Report | None:
        tables = [table for table in ALL_TABLES if table.stage == name]
        if resume and all(
            store.is_current(table, **stages[name].keywords) for table in tables
        ):
            return None
        try:
            return stages[name]()
        except Exception as error:
            raise StageError(name, error) from error

    parallel_stages = _INDEPENDENT_STAGES if overlap else ()
    reports = [run_stage(name) for name in stages if name not in parallel_stages]
    reports += run_concurrently(
        store.spark, *[partial(run_stage, name) for name in parallel_stages]
    )
    return {name: report for name, report in zip(stages, reports) if report is not None}


def build_inventory(store: ResultStore, reports: dict[str, Report]) -> DataFrame:
    """List each table's row count and whether the `run` that produced `reports` reused it."""
    rows = [
        (table.name, table.stage, table.stage not in reports, store.read(table).count())
        for table in ALL_TABLES
    ]
    return create_small_df(store.spark, rows, _INVENTORY_SCHEMA)
