"""Read directories of CSV exports as raw lines and validate each file.

Records never span multiple lines, so files can be split across tasks at any line boundary.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise import files
from tillwise.errors import MissingInputError, UnreadableInputError
from tillwise.sources.landing import create_landing_reader

_LEVEL_WIDTH = 240
# Magic bytes at the start of a ZIP archive, such as an Excel workbook.
_ZIP_SIGNATURE = "PK\x03\x04"
_MAX_FILES_IN_ERROR = 5


def read_export_lines(
    spark: SparkSession, folder: str, **extra_columns: Column
) -> DataFrame:
    """Recursively read the lines of all files under `folder` as `file_name` and `raw_line`.

    Expressions in `extra_columns` may reference the file `_metadata` column.

    Raises:
        MissingInputError: The directory does not exist or contains no files.
    """
    files.require_path(spark, folder)
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    if not files.has_data_files(spark, folder):
        raise MissingInputError(f"No export files in {folder}")
    return _with_file_name(text, **extra_columns)


def stream_export_lines(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the same lines as `read_export_lines`, processing each incoming file once."""
    reader = create_landing_reader(spark, folder, max_files_per_trigger)
    return _with_file_name(reader.text(folder, lineSep="\n", recursiveFileLookup=True))


def unpack_archive(archive_df: DataFrame, output_dir: str) -> None:
    """Write a table of archived export lines back to CSV files for reprocessing.

    Each export becomes a directory of part files, so large exports are written in parallel without
    a shuffle. The directory uses the hex-encoded export name, which is valid on any file system.
    """
    max_name_bytes = archive_df.agg(F.max(F.octet_length("file_name"))).first()[0]
    if max_name_bytes is None:
        files.touch(archive_df.sparkSession, f"{output_dir}/blank.csv")
        return
    # Split long names across nested directories, as each name is limited to 255 characters.
    partition_columns = {
        f"export{level}": F.concat(
            F.lit("x"), F.substring(F.hex("file_name"), start, _LEVEL_WIDTH)
        )
        for level, start in enumerate(range(1, 2 * max_name_bytes + 2, _LEVEL_WIDTH))
    }
    sorted_df = archive_df.withColumns(partition_columns).sortWithinPartitions(
        *partition_columns, "record_id"
    )
    sorted_df.select(*partition_columns, "raw_line").write.partitionBy(
        *partition_columns
    ).text(output_dir)


def binary_content_score() -> Column:
    """Score `raw_line`: positive if it suggests binary content, negative if it is UTF-8 text.

    Invalid bytes or a high proportion of NULs (typical of UTF-16) give a positive score. A ZIP
    signature is conclusive and scores infinity.
    """
    line = F.col("raw_line")
    has_many_nuls = 4 * F.octet_length(
        F.replace(line, F.lit("\0"))
    ) <= 3 * F.octet_length(line)
    return (
        F.when(line == "", 0.0)
        .when(line.startswith(_ZIP_SIGNATURE), float("inf"))
        .when(~F.is_valid_utf8(line) | has_many_nuls, 1.0)
        .otherwise(-1.0)
    )


def raise_on_invalid_files(
    invalid_df: DataFrame, folder: str, error_cls: type = UnreadableInputError
) -> None:
    """Raise an error listing the `file_name` and `fault` of the first few invalid files, if any."""
    errors = (
        invalid_df.select("file_name", "fault")
        .orderBy("file_name", "fault")
        .take(_MAX_FILES_IN_ERROR)
    )
    if errors:
        raise error_cls(f"Cannot read {folder}: " + "; ".join(map(" ".join, errors)))


def binary_file_error() -> Column:
    """Return an error message if a file's summed `evidence` score is positive, otherwise null."""
    return F.when(F.sum("evidence") > 0, "is not a CSV file in UTF-8")


def _with_file_name(text: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add each line's source file name, or the original export name for `unpack_archive` output."""
    hex_parts = F.regexp_extract_all(
        "_metadata.file_path", F.lit(r"/export\d+=x([0-9A-F]*)(?=/)")
    )
    export_name = F.unhex(F.array_join(hex_parts, "")).cast("string")
    # Spark percent-encodes file names but leaves plus signs unescaped.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text.select(
        F.when(F.size(hex_parts) > 0, export_name)
        .otherwise(file_name)
        .alias("file_name"),
        F.rtrim("value", F.lit("\r")).alias("raw_line"),
        *[column.alias(name) for name, column in extra_columns.items()],
    )
