"""Test that task size stays bounded for downstream tables as the ledger grows."""

import pytest

from tests.compare import assert_same_rows
from tests.tasks import recorded_tasks, write_synthetic_lines
from tillwise.incremental.cohorts import IncrementalCohorts
from tillwise.incremental.ledger import Ledger
from tillwise.incremental.rfm import IncrementalRfm


@pytest.fixture
def ledger(spark, tmp_path, tiny_tasks):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.start(write_synthetic_lines(spark, tmp_path / "lines"))
    return ledger


def _max_rows_read_per_task(spark, table):
    with recorded_tasks(spark) as tasks:
        table.absorb()
    return max(task.rows_read for task in tasks)


def test_cohort_aggregation_limits_rows_per_task(spark, ledger):
    table = IncrementalCohorts(ledger)
    assert _max_rows_read_per_task(spark, table) <= 2000
    assert_same_rows(table.read(), [("2024-01", 0, 50, 50, 100.0)])


def test_rfm_aggregation_limits_rows_per_task(spark, ledger):
    table = IncrementalRfm(ledger)
    assert _max_rows_read_per_task(spark, table) <= 2000
    table.catch_up()
    assert_same_rows(table.read().select("frequency", "monetary"), [(480, 2880)] * 50)
