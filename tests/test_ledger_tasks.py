"""Test that ledger task size stays bounded as the extract or feed batch grows."""

from tests.tasks import recorded_tasks, write_synthetic_lines
from tillwise.incremental.ledger import Ledger
from tillwise.schemas import INVOICE_FEED


def test_merge_limits_rows_per_task_and_writes_without_sorting(
    spark, tmp_path, tiny_tasks
):
    extract_df = write_synthetic_lines(spark, tmp_path / "lines")
    feed_df = write_synthetic_lines(spark, tmp_path / "feed", schema=INVOICE_FEED)
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    with recorded_tasks(spark) as tasks:
        ledger.start(extract_df)
        ledger.merge(feed_df)
    assert ledger.transactions().count() == 48_000
    assert max(task.rows_shuffled for task in tasks) <= 2000
    assert {task.memory for task in tasks if task.rows_written > 100} == {0}
