"""Stage 1: clean raw invoice lines into the transactions table and report on data quality."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillwise import files
from tillwise.jobs.reports import Report, collect_as_dict
from tillwise.operators import cleaning
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import INVOICE_LINES
from tillwise.settings import DEFAULTS, Settings
from tillwise.sources.exports import load_exports
from tillwise.sources.headed_exports import read_by_header
from tillwise.sources.results import TRANSACTIONS, ResultStore
from tillwise.sources.tables import read_table

INPUT_FORMATS = ("csv", "csv-by-header", "parquet")


@dataclass(frozen=True)
class Source:
    """The location and format of the raw invoice lines.

    Supports a directory of `csv` exports in the standard layout, a directory of exports with
    per-file layouts (`csv-by-header`), or a typed `parquet` extract.
    """

    path: str
    file_format: str = "csv"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the source as typed invoice lines."""
        if self.file_format == "csv":
            return load_exports(spark, self.path).lines
        if self.file_format == "csv-by-header":
            return checkpoint(read_by_header(spark, self.path))
        if self.file_format == "parquet":
            return read_table(spark, self.path, INVOICE_LINES)
        raise ValueError(f"Unknown input format: {self.file_format}")


def run(store: ResultStore, source: Source, settings: Settings = DEFAULTS) -> Report:
    """Clean and save the invoice lines. For `csv`, also report the malformed record count."""
    if source.file_format == "csv":
        lines, malformed = load_exports(store.spark, source.path)
        report = {"malformed_records": malformed.count()}
    else:
        lines, report = source.read(store.spark), {}
    with files.reading(source.path):
        country_counts = cleaning.count_countries(lines)
        cleaned = cleaning.clean_lines(
            lines, settings.min_country_lines, country_counts
        )
        transactions = store.write(
            TRANSACTIONS, cleaned, source=source, settings=settings
        )
    report |= collect_as_dict(cleaning.quality_report(transactions, country_counts))
    return store.write_report("preprocess", report)
