"""Partition sizing that scales task count, rather than task size, with the input.

Invoice lines expand to about 20 times their Parquet size in memory, so a task that sorts or
aggregates a default-sized input split can use gigabytes of memory.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import configured

BYTES_PER_TASK = 16 * 1024 * 1024

_PARTITIONS_PER_SPLIT = 4
# Concurrent writers let a task write to a few output partitions without sorting by partition key.
_OPEN_FILES = 4

# Spark config is session-wide, so it is restored only when the last overlapping context exits.
_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_conf_restore_stacks: dict[SparkSession, ExitStack] = defaultdict(ExitStack)


@contextmanager
def small_tasks(largest: DataFrame) -> Iterator[None]:
    """Temporarily limit scan and shuffle partition sizes so tasks do not grow with the input.

    `largest` is the largest input used in the context and should be materialized. Only actions run
    inside the context are affected. Session settings that yield even smaller tasks are preserved.
    """
    spark = largest.sparkSession
    with _lock:
        _active_context_counts[spark] += 1
    try:
        _clamp_conf(spark, "spark.sql.files.maxPartitionBytes", most=BYTES_PER_TASK)
        _clamp_conf(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            most=BYTES_PER_TASK,
        )
        _clamp_conf(
            spark, "spark.sql.maxConcurrentOutputFileWriters", least=_OPEN_FILES
        )
        num_splits = largest.select().rdd.getNumPartitions()
        if num_splits > spark.sparkContext.defaultParallelism:
            _clamp_conf(
                spark,
                "spark.sql.shuffle.partitions",
                least=num_splits * _PARTITIONS_PER_SPLIT,
            )
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _conf_restore_stacks.pop(spark, ExitStack()).close()


def _clamp_conf(
    spark: SparkSession, key: str, least: int = 0, most: float = float("inf")
) -> None:
    """Clamp a count or byte-size config value, such as "64MB", between `least` and `most`."""
    with _lock:
        digits, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()
        ).groups()
        value = int(digits) * 1024 ** "bkmgtp".index(unit or "b")
        if not least <= value <= most:
            clamped = str(min(max(value, least), most))
            _conf_restore_stacks[spark].enter_context(configured(spark, {key: clamped}))
