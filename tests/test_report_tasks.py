"""Check that customer reports scale by adding tasks while rows read per task stay bounded."""

from tests.compare import assert_same_rows
from tests.tasks import recorded_tasks, write_synthetic_lines
from tillwise.jobs import rfm
from tillwise.operators.audits import audit_duplicate_lines
from tillwise.operators.campaigns import compute_metrics_with_attributes
from tillwise.operators.cleaning import valid_lines
from tillwise.session import configured
from tillwise.sources.results import RFM, TRANSACTIONS, ResultStore


def test_duplicate_audit_bounds_rows_per_task(spark, tmp_path, tiny_tasks):
    valid_df = valid_lines(write_synthetic_lines(spark, tmp_path / "lines"))
    with recorded_tasks(spark) as tasks:
        actual_df = audit_duplicate_lines(
            valid_df.union(valid_df.where("product_id = '57'"))
        )
        assert_same_rows(actual_df, [(7, 1, 1, 6, 2886)])
    assert max(task.rows_read for task in tasks) <= 2000


def test_customer_profiling_bounds_rows_per_task(spark, tmp_path, tiny_tasks):
    valid_df = valid_lines(write_synthetic_lines(spark, tmp_path / "lines"))
    with recorded_tasks(spark) as tasks:
        actual_df = compute_metrics_with_attributes(valid_df).where("customer_id = 7")
        assert_same_rows(actual_df.select("frequency", "top_product"), [(480, "10007")])
    assert max(task.rows_read for task in tasks) <= 2000


def test_rfm_stage_bounds_rows_per_task(spark, tmp_path, tiny_tasks):
    store = ResultStore(spark, str(tmp_path / "results"))
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        store.write(
            TRANSACTIONS, valid_lines(write_synthetic_lines(spark, tmp_path / "lines"))
        )
    with recorded_tasks(spark) as tasks:
        rfm.run(store)
    assert_same_rows(
        store.read(RFM).select("frequency", "monetary"), [(480, 2880)] * 50
    )
    assert max(task.rows_read for task in tasks) <= 2000
