"""Materialization of intermediate results on shared storage, so they survive executor loss.

A DataFrame is considered materialized if re-reading it is cheap and deterministic: its plan is a
file or checkpoint scan, followed only by projections and filters.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.errors import ConfigurationError
from tillwise.files import create_temp_folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwise-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, kept for the application's lifetime."""
    return f"{create_temp_folder(spark, get_checkpoint_dir(spark))}/{name}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` and return a DataFrame backed by the checkpoint."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_to_parquet(frame: DataFrame) -> DataFrame:
    """Materialize `frame` as Parquet, which is far more compact than `checkpoint` at scale."""
    spark = frame.sparkSession
    path = new_work_dir(spark, "rows")
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def persisted(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` within the context. Leaves no files; lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. model parameters) that is readable without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
