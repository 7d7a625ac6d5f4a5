"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwise import files

# By default, Spark silently skips files that are more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, using an explicit schema."""
    return (
        create_landing_reader(spark, folder, max_files_per_trigger)
        .schema(schema)
        .parquet(folder)
    )


def create_landing_reader(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes each file in `folder` once.

    If set, `max_files_per_trigger` limits the number of files per micro-batch.
    """
    files.require_path(spark, folder)
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )
