"""Read export files with differing schemas, mapping columns by each file's header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files
from tillwise.errors import MissingColumnsError, UnreadableInputError
from tillwise.functions.fields import split_record, unescape
from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import checkpoint
from tillwise.schemas import INVOICE_LINES
from tillwise.sources.export_files import (
    binary_content_score,
    binary_file_error,
    read_export_lines,
    raise_on_invalid_files,
)
from tillwise.sources.exports import REQUIRED_NAMES, parse_cell, with_fields
from tillwise.sources.tables import SOURCE_NAMES


def read_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed invoice lines from files with a header row and columns in any order.

    Column names must match exactly, and a duplicate name resolves to its first occurrence. Extra
    columns are appended as strings, sorted by name. Extra columns and `description` are null for
    files that omit them. Repeated headers and records whose field count differs from their
    header's are dropped.

    Raises:
        MissingInputError: The directory does not exist or contains no files.
        MissingColumnsError: A file's header is missing a required column.
        UnreadableInputError: A file is not text, or two column names collide.
    """
    lines_df = read_export_lines(
        spark,
        folder,
        path=F.col("_metadata.file_path"),
        start=F.col("_metadata.file_block_start"),
    )
    with files.reading(folder):
        headers_df = checkpoint(_extract_headers(lines_df))
    raise_on_invalid_files(headers_df.dropna(subset="fault"), folder)
    missing = F.array_except(F.lit(REQUIRED_NAMES), "names")
    error = F.concat(F.lit("lacks column "), F.array_join(missing, ", "))
    raise_on_invalid_files(
        headers_df.where(F.size(missing) > 0).withColumn("fault", error),
        folder,
        MissingColumnsError,
    )

    extra_columns = _get_extra_column_names(headers_df, folder)
    positions = [
        F.array_position("names", name).cast("int") - 1
        for name in [*SOURCE_NAMES, *extra_columns]
    ]
    layouts_df = headers_df.select(
        "path",
        "header",
        F.size("names").alias("width"),
        F.array(*positions).alias("places"),
    )
    joined_df = join_lookup(lines_df.select("path", "raw_line"), layouts_df, "path")
    records_df = with_fields(joined_df, F.col("raw_line") != F.col("header"))
    raw_values = [
        F.get("fields", F.col("places")[index]) for index in range(len(positions))
    ]
    return records_df.where(F.size("fields") == F.col("width")).select(
        *[
            parse_cell(value, field.dataType).alias(field.name)
            for value, field in zip(raw_values, INVOICE_LINES)
        ],
        *[
            unescape(value).alias(name)
            for value, name in zip(raw_values[len(SOURCE_NAMES) :], extra_columns)
        ],
    )


def _extract_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's first non-blank line (`header`), its column `names` and any `fault`."""
    line = F.col("raw_line")
    # Only lines containing a column name get their own group, leaving just a few rows per file.
    candidate = F.when(line.rlike("|".join(SOURCE_NAMES)), line)
    row_id = F.when(
        (F.col("start") == 0) & (line != ""), F.monotonically_increasing_id()
    )
    names = F.transform(split_record(F.col("header")), unescape)
    return (
        lines_df.withColumns(
            {"header": candidate, "number": row_id, "evidence": binary_content_score()}
        )
        .groupBy("path", "file_name", "header")
        .agg(F.min("number").alias("number"), F.sum("evidence").alias("evidence"))
        .groupBy("path", "file_name")
        .agg(
            F.min_by("header", "number").alias("header"),
            F.min("number").alias("number"),
            binary_file_error().alias("fault"),
        )
        .where(F.col("number").isNotNull())
        .withColumn("names", F.coalesce(names, F.array()))
    )


def _get_extra_column_names(headers_df: DataFrame, folder: str) -> list[str]:
    names_df = headers_df.select("file_name", F.explode("names").alias("name"))
    extra_names_df = names_df.where(~F.col("name").isin(*SOURCE_NAMES))
    file_by_column = dict(
        sorted(extra_names_df.groupBy("name").agg(F.min("file_name")).collect())
    )
    used_names = set(INVOICE_LINES.names)
    for name, file_name in file_by_column.items():
        if name.lower() in used_names:
            raise UnreadableInputError(
                f"Cannot read {folder}: {file_name} has a column {name}, whose name is taken."
            )
        used_names.add(name.lower())
    return list(file_by_column)
