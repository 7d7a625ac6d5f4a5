"""Helpers for capturing Spark task metrics and generating inputs that span many tasks."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from tillwise import schemas


class TaskMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    rows_written: int
    memory: int


@contextmanager
def recorded_tasks(spark) -> Iterator[list[TaskMetrics]]:
    """Yield a list that is populated on exit with the metrics of tasks run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tasks = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield tasks
    jvm_context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    jobs = filter(None, map(spark.sparkContext.statusTracker().getJobInfo, job_ids))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage_tasks = jvm_context.statusStore().taskList(stage_id, 0, 10_000)
        for index in range(stage_tasks.size()):
            metrics = stage_tasks.apply(index).taskMetrics()
            if metrics.isDefined():
                tasks.append(_parse_task_metrics(metrics.get()))


def _parse_task_metrics(metrics) -> TaskMetrics:
    return TaskMetrics(
        metrics.inputMetrics().recordsRead()
        + metrics.shuffleReadMetrics().recordsRead(),
        metrics.shuffleWriteMetrics().recordsWritten(),
        metrics.outputMetrics().recordsWritten(),
        metrics.peakExecutionMemory(),
    )


def write_synthetic_lines(
    spark, output_dir, num_rows=24_000, schema=schemas.INVOICE_LINES
):
    """Write valid synthetic invoice lines for 50 customers to 24 Parquet files and read them back.

    Each line has a unique invoice ID and product ID.
    """
    lines_df = spark.range(num_rows, numPartitions=24).selectExpr(
        "id AS line_id",
        "TIMESTAMP_NTZ '2024-02-01 00:00:00' AS posted_ts",
        "md5(string(id)) AS invoice_id",
        "string(id) AS product_id",
        "'Jug' AS description",
        "2L AS quantity",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS invoice_ts",
        "CAST(3 AS decimal(14, 4)) AS unit_price",
        "id % 50 AS customer_id",
        "'Isle' AS country",
    )
    lines_df.select(schema.names).write.parquet(str(output_dir))
    return spark.read.parquet(str(output_dir))
