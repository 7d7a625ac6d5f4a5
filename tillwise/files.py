"""Small-file I/O and directory listings on the file system Spark is configured to use."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from tillwise.errors import MissingInputError, UnreadableInputError

# Spark's error conditions for files that exist but cannot be decoded.
_READ_FAILURES = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file or recursively contains one Spark does not skip as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return True
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return any(
        name[0] not in "._" and has_data_files(spark, f"{path}/{name}")
        for name in names
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe as a commit marker."""
    _write(spark, path, b"")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, serializing dates and decimals as strings."""
    _write(spark, path, json.dumps(document, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    require_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except (ValueError, Py4JJavaError) as error:
        raise UnreadableInputError(f"Cannot read {path}: {error}") from error
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary folder in `parent` that is deleted when the Spark application exits."""
    folder = f"{parent.rstrip('/')}/tillwise-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def require_path(spark: SparkSession, path: str) -> None:
    """Raise `MissingInputError` unless `path` exists."""
    if not exists(spark, path):
        raise MissingInputError(f"Input not found: {path}")


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Re-raise Spark file decoding errors as an `UnreadableInputError` for `path`."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        for line in str(error).splitlines():
            if any(condition in line for condition in _READ_FAILURES):
                raise UnreadableInputError(
                    f"Cannot read {path}: {line.strip(': ')}"
                ) from error
        raise


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no public wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
