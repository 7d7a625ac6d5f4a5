"""Shared query inputs and the decorator that normalises query output types."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillwise import schemas
from tillwise.functions.numbers import as_double
from tillwise.jobs.preprocess import Source
from tillwise.models.scaler import Scaler
from tillwise.models.segmentation import SegmentModel
from tillwise.operators import campaigns, churn, cleaning, quintiles, rfm
from tillwise.operators.segments import AT_RISK, CHAMPIONS, LOST, PROMISING
from tillwise.plans.materialize import new_work_dir
from tillwise.sources.export_files import unpack_archive
from tillwise.sources.results import ResultStore
from tillwise.sources.tables import read_table

Query = Callable[[SparkSession, str], DataFrame]

# Frozen segment model for the built-in queries. Values are (recency, frequency, monetary).
FROZEN_SEGMENTS = SegmentModel(
    scaler=Scaler(scales=(103, 5.3, 1511)),
    centres=((15, 18, 4000), (130, 6, 1100), (240, 1, 150), (40, 2, 300)),
    names=(CHAMPIONS, AT_RISK, LOST, PROMISING),
)


def query(function: Query) -> Query:
    """Mark a function as a query and cast its decimal (monetary) output columns to double."""

    @wraps(function)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        result = function(spark, data_dir)
        decimal_columns = [
            name for name, dtype in result.dtypes if dtype.startswith("decimal")
        ]
        return result.withColumns({name: as_double(name) for name in decimal_columns})

    wrapper.is_query = True
    return wrapper


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, typed invoice lines from the extract."""
    return extract_source(data_dir).read(spark)


def invoice_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of lines posted since the extract, including duplicate deliveries."""
    return read_table(spark, table_path(data_dir, "invoice_feed"), schemas.INVOICE_FEED)


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text lines of all archived export files."""
    return read_table(
        spark, table_path(data_dir, "invoice_exports"), schemas.EXPORT_ARCHIVE
    )


def extract_source(data_dir: str) -> Source:
    """Return the Parquet extract as a job source."""
    return Source(table_path(data_dir, "invoice_lines"), "parquet")


def export_source(spark: SparkSession, data_dir: str) -> Source:
    """Unpack the archived exports into a directory of CSV files and return it as a job source."""
    export_dir = new_work_dir(spark, "exports")
    unpack_archive(read_export_archive(spark, data_dir), export_dir)
    return Source(export_dir, "csv")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned invoice lines from the extract."""
    return cleaning.clean_lines(invoice_lines(spark, data_dir))


def transactions_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the extract with the feed and return the cleaned invoice lines."""
    lines = invoice_lines(spark, data_dir)
    feed = invoice_feed(spark, data_dir)
    return cleaning.clean_lines(cleaning.combine_with_feed(lines, feed))


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materialized RFM metrics for each customer in the extract."""
    return rfm.compute_customer_metrics(transactions(spark, data_dir))


def assign_frozen_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer in the extract to a segment using the frozen model."""
    return FROZEN_SEGMENTS.assign(
        measures(spark, data_dir).select(schemas.METRICS.names)
    )


def customer_profiles(
    spark: SparkSession, data_dir: str, top_product: bool = True
) -> DataFrame:
    """Return customer attributes, RFM scores, churn labels and segments without fitting a model."""
    customers = campaigns.compute_metrics_with_attributes(
        transactions(spark, data_dir), top_product
    )
    return FROZEN_SEGMENTS.assign(
        churn.with_churn_label(quintiles.score_customers(customers))
    )


def create_result_store(spark: SparkSession) -> ResultStore:
    """Create a result store in a new working directory."""
    return ResultStore(spark, new_work_dir(spark, "results"))
