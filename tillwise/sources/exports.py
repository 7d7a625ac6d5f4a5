"""Parse CSV exports in the standard column layout into typed invoice lines."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwise import files
from tillwise.functions.fields import split_record, unescape
from tillwise.plans.materialize import new_work_dir
from tillwise.schemas import EXPORT_LINES, INVOICE_LINES, TEXT
from tillwise.sources.export_files import (
    binary_content_score,
    binary_file_error,
    read_export_lines,
    raise_on_invalid_files,
)
from tillwise.sources.tables import SOURCE_NAMES, parse_text

SKIPPED = "skipped"
MALFORMED = "malformed"
PARSED = "parsed"
REQUIRED_NAMES = [name for name in SOURCE_NAMES if name != "Description"]

_HEADER_PREFIX = "InvoiceNo,"


class Exports(NamedTuple):
    """A directory's materialized, typed `lines` and its `malformed` records with file names."""

    lines: DataFrame
    malformed: DataFrame


def is_record() -> Column:
    """Check whether `raw_line` is neither blank nor a header."""
    line = F.col("raw_line")
    return F.coalesce((line != "") & ~line.startswith(_HEADER_PREFIX), F.lit(False))


def with_fields(lines_df: DataFrame, condition: Column) -> DataFrame:
    """Split `raw_line` into a `fields` array for rows matching `condition`.

    `fields` is null for all other rows and for lines with invalid UTF-8 or malformed quoting.
    """
    line = F.col("raw_line")
    fields = F.when(condition & F.is_valid_utf8(line), split_record(line))
    # Wrap the split in a generator to stop Catalyst from inlining it into every downstream filter.
    return lines_df.withColumn("fields", F.explode(F.array(fields)))


def parse_cell(raw_value: Column, data_type: DataType) -> Column:
    """Parse one element of `fields` as `data_type`, returning null if parsing fails."""
    return (
        unescape(raw_value) if data_type == TEXT else parse_text(raw_value, data_type)
    )


def parse_records(
    lines_df: DataFrame, passthrough_columns: Sequence[str] = tuple(EXPORT_LINES.names)
) -> DataFrame:
    """Classify and parse each export line.

    Returns `passthrough_columns`, the invoice line columns (meaningful only for parsed lines), and:

    * `status`: skipped (a header or a blank line), malformed or parsed;
    * `bad_date`, `bad_number`: whether a non-empty field of that type failed to parse.
    """
    split_df = with_fields(lines_df, is_record())
    is_parsed = F.array_size("fields").eqNullSafe(len(SOURCE_NAMES))

    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(SOURCE_NAMES.values())
    }
    parsed_values = {
        name: parse_cell(value, INVOICE_LINES[name].dataType)
        for name, value in raw_values.items()
    }

    def has_parse_error(*column_names: str) -> Column:
        failures = [
            (raw_values[name] != "") & parsed_values[name].isNull()
            for name in column_names
        ]
        return is_parsed & reduce(or_, failures)

    return split_df.select(
        *passthrough_columns,
        F.when(is_parsed, PARSED)
        .when(is_record(), MALFORMED)
        .otherwise(SKIPPED)
        .alias("status"),
        *[value.alias(name) for name, value in parsed_values.items()],
        has_parse_error("invoice_ts").alias("bad_date"),
        has_parse_error("quantity", "unit_price", "customer_id").alias("bad_number"),
    )


def select_parsed_lines(records_df: DataFrame) -> DataFrame:
    """Select the well-formed invoice lines and their `file_name` from `parse_records` output."""
    return records_df.where(F.col("status") == PARSED).select(
        "file_name", *INVOICE_LINES.names
    )


def select_malformed_lines(records_df: DataFrame) -> DataFrame:
    """Select the malformed lines and their `file_name` from `parse_records` output.

    Invalid UTF-8 bytes become the Unicode replacement character.
    """
    sanitized_line = F.make_valid_utf8("raw_line").alias("raw_line")
    return records_df.where(F.col("status") == MALFORMED).select(
        "file_name", sanitized_line
    )


def load_exports(spark: SparkSession, folder: str) -> Exports:
    """Parse the exports once, stage them in the shared work directory and validate each file.

    Raises:
        MissingInputError: The directory does not exist or contains no files.
        UnreadableInputError: A file is not text (e.g. a workbook) or has a non-standard column
            order. Isolated malformed records never raise this error.
    """
    line, status = F.col("raw_line"), F.col("status")
    lines_df = read_export_lines(spark, folder, path=F.col("_metadata.file_path"))
    checked_df = parse_records(lines_df, lines_df.columns).select(
        "path",
        "file_name",
        status,
        *INVOICE_LINES.names,
        *_file_checks(),
        F.when(status == MALFORMED, line).alias("raw_line"),
    )
    staging_dir = new_work_dir(spark, "records")
    with files.reading(folder):
        checked_df.write.parquet(staging_dir)
    records_df = spark.read.schema(checked_df.schema).parquet(staging_dir)
    raise_on_invalid_files(
        _aggregate_file_errors(records_df, ["path", "file_name"]), folder
    )
    return Exports(
        select_parsed_lines(records_df).drop("file_name"),
        select_malformed_lines(records_df),
    )


def find_invalid_files(lines_df: DataFrame) -> DataFrame:
    """Return the `file_name` and `fault` of each file that `load_exports` would reject."""
    return _aggregate_file_errors(
        lines_df.select("file_name", *_file_checks()), ["file_name"]
    )


def audit_files(records_df: DataFrame) -> DataFrame:
    """Count each file's lines in `parse_records` output by status and parse error type."""
    return records_df.groupBy("file_name").agg(
        F.count("*").alias("records"),
        *[
            F.count_if(F.col("status") == status).alias(status)
            for status in (SKIPPED, MALFORMED, PARSED)
        ],
        F.count_if("bad_date").alias("bad_dates"),
        F.count_if("bad_number").alias("bad_numbers"),
    )


def _file_checks() -> list[Column]:
    is_reordered = _is_reordered_header(F.col("raw_line"))
    return [
        binary_content_score().alias("evidence"),
        is_reordered.alias("is_reordered"),
    ]


def _aggregate_file_errors(checked_df: DataFrame, group_keys: list[str]) -> DataFrame:
    error = binary_file_error().when(
        F.bool_or("is_reordered"), "has other columns; read it by header"
    )
    return checked_df.groupBy(group_keys).agg(error.alias("fault")).dropna()


def _is_reordered_header(line: Column) -> Column:
    """Check whether a line has all required column names but starts with a non-standard layout."""
    names = split_record(line)
    is_header = F.size(F.array_except(F.lit(REQUIRED_NAMES), names)) == 0
    is_standard = F.slice(names, 1, len(SOURCE_NAMES)) == F.lit(list(SOURCE_NAMES))
    return F.when(line.contains("UnitPrice"), is_header & ~is_standard)
