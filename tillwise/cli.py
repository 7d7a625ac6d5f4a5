"""Customer analytics over invoice lines, on Spark."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillwise import schemas
from tillwise.errors import TillwiseError
from tillwise.incremental.cohorts import IncrementalCohorts
from tillwise.incremental.feed import merge_feed
from tillwise.incremental.rfm import IncrementalRfm
from tillwise.jobs import (
    churn,
    cohort,
    dashboard,
    preprocess,
    refresh,
    returns,
    rfm,
    segmentation,
    update,
)
from tillwise.jobs.preprocess import INPUT_FORMATS
from tillwise.jobs.reports import Report, render
from tillwise.models.segmentation import SegmentModel
from tillwise.queries.catalog import all_queries
from tillwise.session import build_session
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.export_files import stream_export_lines
from tillwise.sources.landing import read_parquet_stream
from tillwise.sources.results import FORMATS, TRANSACTIONS, ResultStore
from tillwise.sources.tables import read_table
from tillwise.streaming.alerts import ChurnAlerts
from tillwise.streaming.customers import CustomerSegments, EventMetrics
from tillwise.streaming.job import StreamJob
from tillwise.streaming.lines import ExportIngest, FeedCleaner
from tillwise.streaming.totals import FeedQuality, MonthlyRevenue, OrderValues

Options = argparse.Namespace
Command = Callable[[ResultStore, Settings, Options], Report | None]

_SETTINGS = asdict(DEFAULTS)
_STREAMS = (
    "exports",
    "clean",
    "quality",
    "revenue",
    "orders",
    "segments",
    "alerts",
    "events",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 after printing the error."""
    options = _build_parser().parse_args(argv)
    try:
        settings = Settings(
            **{key: getattr(options, key) for key in _SETTINGS if key in options}
        )
        store = ResultStore(
            spark or build_session(), options.output, options.output_format
        )
        report = options.run(store, settings, options)
    except (TillwiseError, ValueError, PySparkException, Py4JJavaError) as error:
        print(f"tillwise {options.command}: {error}", file=sys.stderr)
        return 1
    if report:
        print(render(options.command, report))
    return 0


def _preprocess(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Clean raw lines into the transactions table."""
    return preprocess.run(
        store, preprocess.Source(options.input, options.input_format), settings
    )


def _rfm(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Score customers by recency, frequency and spend."""
    return rfm.run(store)


def _segmentation(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Group customers into named segments."""
    frozen_model = (
        SegmentModel.load(store.spark, options.frozen_model)
        if options.frozen_model
        else None
    )
    return segmentation.run(store, settings, frozen_model)


def _churn(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Train and evaluate the churn forest, and score all customers."""
    return churn.run(store, settings)


def _rescore(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Score the customers of the saved transactions with the saved churn forest."""
    return {
        "customers": churn.rescore(store, store.read(TRANSACTIONS), settings).count()
    }


def _cohort(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Compute the cohort retention matrix."""
    return cohort.run(store)


def _dashboard(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Gather the dashboard's figures from the saved results."""
    return dashboard.run(store)


def _refresh(store: ResultStore, settings: Settings, options: Options) -> None:
    """Run all five stages."""
    source = preprocess.Source(options.input, options.input_format)
    reports = refresh.run(store, source, settings, options.resume, options.overlap)
    for stage, report in reports.items():
        print(render(stage, report))


def _update(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Bring all results up to date from a delivery of posted lines, refitting nothing."""
    if options.extract:
        extract_df = read_table(store.spark, options.extract, schemas.INVOICE_LINES)
        update.start(store, extract_df, settings)
    return update.run(
        store, read_table(store.spark, options.input, schemas.INVOICE_FEED), settings
    )


def _returns(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Match returns to the sales that they take back."""
    return returns.run(
        store, preprocess.Source(options.input, options.input_format), settings
    )


def _merge(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Merge posted lines into a ledger, and bring its RFM and retention tables up to date."""
    ledger = update.ledger_of(store, settings)
    if options.extract:
        ledger.start(read_table(store.spark, options.extract, schemas.INVOICE_LINES))
    feed_df = read_table(store.spark, options.input, schemas.INVOICE_FEED)
    rfm_table = IncrementalRfm(ledger)
    merge_feed(feed_df, ledger, [rfm_table, IncrementalCohorts(ledger)])
    return {
        "transactions": ledger.transactions().count(),
        "customers": rfm_table.read().count(),
    }


def _stream(store: ResultStore, settings: Settings, options: Options) -> Report:
    """Keep a table current from the files that land in a folder."""
    if options.name == "exports":
        stream_df = stream_export_lines(
            store.spark, options.input, options.files_per_batch
        )
    else:
        schema = schemas.EVENTS if options.name == "events" else schemas.INVOICE_FEED
        stream_df = read_parquet_stream(
            store.spark, options.input, schema, options.files_per_batch
        )
    job = _build_stream_job(store, settings, options.name)
    job.start(stream_df, options.every).awaitTermination()
    return {"rows": job.read().count()}


def _query(store: ResultStore, settings: Settings, options: Options) -> None:
    """Run a ready-made query on a folder of tables, save its result and show the first rows."""
    result_df = all_queries()[options.name](store.spark, options.input)
    store.publish(f"queries/{options.name}", result_df).show(truncate=40)


def _build_stream_job(store: ResultStore, settings: Settings, name: str) -> StreamJob:
    """Build the named streaming job. The segments and alerts jobs are seeded from batch results."""
    spark = store.spark
    folder = store.path(f"streams/{name}")
    if name == "segments":
        model = SegmentModel.load(spark, store.path(segmentation.MODEL_FILE))
        return CustomerSegments(spark, folder, model).seed(store.read(TRANSACTIONS))
    if name == "alerts":
        return ChurnAlerts(spark, folder, settings.churn_days).seed(
            store.read(TRANSACTIONS)
        )
    if name == "clean":
        return FeedCleaner(spark, folder, settings.min_country_lines)
    job_classes = {
        "exports": ExportIngest,
        "quality": FeedQuality,
        "revenue": MonthlyRevenue,
        "orders": OrderValues,
        "events": EventMetrics,
    }
    return job_classes[name](spark, folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *settings: str, input_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if input_help:
            subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output", required=True, help="the folder of result tables"
        )
        subparser.add_argument("--output-format", choices=FORMATS, default="parquet")
        for key in settings:
            flag = "--" + key.replace("_", "-")
            value = _SETTINGS[key]
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default {value}"
            )
        return subparser

    raw_input_help = "a folder of CSV exports, or a Parquet extract"
    preprocess_parser = add_command(
        "preprocess", _preprocess, "min_country_lines", input_help=raw_input_help
    )
    preprocess_parser.add_argument(
        "--input-format", choices=INPUT_FORMATS, default="csv"
    )
    add_command("rfm", _rfm)
    segmentation_parser = add_command(
        "segmentation", _segmentation, "clusters", "starts", "lost_rule", "seed"
    )
    segmentation_parser.add_argument(
        "--frozen-model", help="a saved model to apply in place of a new fit"
    )
    add_command(
        "churn",
        _churn,
        "churn_days",
        "trees",
        "max_training_rows",
        "test_share",
        "seed",
    )
    add_command("rescore", _rescore, "churn_days")
    add_command("cohort", _cohort)
    add_command("dashboard", _dashboard)

    refresh_parser = add_command(
        "refresh", _refresh, *_SETTINGS, input_help=raw_input_help
    )
    refresh_parser.add_argument("--input-format", choices=INPUT_FORMATS, default="csv")
    refresh_parser.add_argument(
        "--resume", action="store_true", help="keep finished stages"
    )
    refresh_parser.add_argument(
        "--overlap", action="store_true", help="run the last three at once"
    )

    returns_parser = add_command(
        "returns", _returns, "min_country_lines", input_help=raw_input_help
    )
    returns_parser.add_argument("--input-format", choices=INPUT_FORMATS, default="csv")

    feed_input_help = "posted lines, in Parquet"
    for incremental_parser in (
        add_command(
            "update",
            _update,
            "min_country_lines",
            "churn_days",
            input_help=feed_input_help,
        ),
        add_command("merge", _merge, "min_country_lines", input_help=feed_input_help),
    ):
        incremental_parser.add_argument(
            "--extract", help="the Parquet extract that a new ledger starts from"
        )

    stream_parser = add_command(
        "stream",
        _stream,
        "min_country_lines",
        "churn_days",
        input_help="the folder to watch",
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "1 minute"'
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command(
        "query", _query, input_help="the folder that holds invoice_lines.parquet"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser
