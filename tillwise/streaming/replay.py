"""Replay an archived table through a streaming job, for backfills or testing."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwise import files
from tillwise.plans.materialize import new_work_dir
from tillwise.sources.landing import read_parquet_stream
from tillwise.sources.tables import read_table
from tillwise.streaming.job import StreamJob

REPLAY_BATCHES = 3

_BYTES_PER_STATE_PARTITION = 1024 * 1024


def replay(
    job: StreamJob, path: str, schema: StructType, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Run an archived table through `job` in about `batches` micro-batches and return the result.

    The table is streamed in place, unless it has too few files or its types differ from `schema`.
    In that case it is first rewritten to a staging directory.
    """
    spark = job.spark
    df = read_table(spark, path, schema)
    source = spark.read.parquet(path)
    if len(source.inputFiles()) < max(batches, 2) or source.dtypes != df.dtypes:
        path = new_work_dir(spark, "replay")
        rows_per_file = math.ceil(df.count() / batches)
        df.select(schema.names).write.option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(path)
        source = spark.read.schema(schema).parquet(path)
    stream = read_parquet_stream(
        spark, path, schema, math.ceil(len(source.inputFiles()) / batches)
    )
    return job.catch_up(
        stream, _estimate_state_partitions(spark, files.total_bytes(spark, path))
    )


def _estimate_state_partitions(spark: SparkSession, input_bytes: int) -> int:
    """Estimate how many state partitions a replay needs, since AQE cannot coalesce them.

    Each stateful task reports a metric for every partition to the driver. The partition count
    therefore scales with the square root of the input size, which keeps that overhead linear.
    """
    num_chunks = input_bytes // _BYTES_PER_STATE_PARTITION
    size_based_count = min(num_chunks, 2 * math.isqrt(num_chunks))
    num_partitions = max(
        size_based_count, spark.sparkContext.defaultParallelism // 2, 2
    )
    return min(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))
