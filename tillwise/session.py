"""SparkSession setup for the CLI. The library itself works with any session."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs run many short queries, so planning and codegen overhead is significant.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Favor GC throughput over pause times, and make spawning subprocesses cheap: without its native
# library, Hadoop spawns one for every local file it creates.
_LINUX_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=10 "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, leaving the master and resource settings to `spark-submit`."""
    settings = {**_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("tillwise").config(map=settings).getOrCreate()


def local_session(cores: int, driver_memory: str = "4g") -> SparkSession:
    """Get or create a local-mode session, sized for inputs of a few gigabytes."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": driver_memory,
            "spark.driver.extraJavaOptions": (
                _LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
            ),
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
        }
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark config settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
