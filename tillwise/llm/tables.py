"""Helpers for materializing, keying and filtering corpus DataFrames."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.plans.joins import join_lookup
from tillwise.plans.materialize import new_work_dir
from tillwise.session import configured

# Applied during writes. Arrow batches are kept small because Python holds several copies of each.
_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A row may hold megabytes of arrays, so Parquet must check buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the session's shared work directory and read it back.

    The data survives executor loss. Unlike a checkpoint, it is compressed and columnar, and the
    upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "rows")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet with settings suited to large rows. Fails if `path` already exists."""
    with configured(df.sparkSession, _SETTINGS):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)


def has_rows(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is non-empty."""
    return df.select(F.lit(1)).first() is not None


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of `column`, or 0 if it has no non-null values."""
    return df.agg(F.sum(column)).first()[0] or 0


def document_key() -> Column:
    """Build a hash key that tolerates null or duplicate `doc_id`s. Duplicate rows share a key."""
    return F.xxhash64("doc_id", "text")


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` appears in the single-column DataFrame `keys`."""
    key = temp_column_name()
    keyed = documents.withColumn(key, document_key())
    excluded = stored(keys.toDF(key).distinct())
    return join_lookup(keyed, excluded, key, "left_anti").drop(key)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"
