"""Streaming recovery tests: each job processes one batch, crashes in the second and restarts."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import HEADER, day, line, posted, transactions
from tests.compare import assert_same_rows, collect_rows
from tests.stops import crash_before_commit
from tillwise.plans.materialize import create_small_df
from tillwise.queries.common import FROZEN_SEGMENTS
from tillwise.queries.rfm import rfm_scores_from_events
from tillwise.queries.streaming import stream_event_rfm
from tillwise.schemas import EVENTS, INVOICE_FEED
from tillwise.session import configured
from tillwise.sources.export_files import stream_export_lines
from tillwise.sources.landing import read_parquet_stream
from tillwise.streaming.alerts import ChurnAlerts
from tillwise.streaming.copies import deduplicate_within_batches
from tillwise.streaming.customers import CustomerSegments, EventMetrics
from tillwise.streaming.lines import ExportIngest, FeedCleaner
from tillwise.streaming.replay import _estimate_state_partitions, replay
from tillwise.streaming.totals import FeedQuality, MonthlyRevenue, OrderValues


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def two_batches(spark, landing):
    """Provide a runner that returns a job's rows after batch one and after recovering batch two."""

    def run_with_restart(
        job, crash_table, first_batch, second_batch, schema=INVOICE_FEED
    ):
        stream_df = read_parquet_stream(spark, str(landing), schema)
        pq.write_table(
            create_small_df(spark, first_batch, schema).toArrow(),
            landing / "first.parquet",
        )
        initial_rows = collect_rows(job.catch_up(stream_df, state_partitions=2))
        pq.write_table(
            create_small_df(spark, second_batch, schema).toArrow(),
            landing / "second.parquet",
        )
        with crash_before_commit(crash_table):
            job.catch_up(stream_df)
        assert_same_rows(job.read(), initial_rows)
        return initial_rows, collect_rows(job.catch_up(stream_df))

    return run_with_restart


def test_hot_key_is_deduplicated_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr("if(id % 3 = 1, id, 0) AS key")
    counts = dict(deduplicate_within_batches(df).groupBy("key").count().collect())
    assert counts == {0: 3, **dict.fromkeys(range(1, 9000, 3), 1)}


def test_export_files_are_ingested_exactly_once_regardless_of_age(
    spark, landing, folder
):
    # Synthetic records: a sale, a return and a truncated row.
    csv_text = f"{HEADER}\nI1,A,,2,,1.5,7,UK\nC1,A,,-2,,1.5,7,UK\nI2,A,cut\n"
    job = ExportIngest(spark, folder)
    stream_df = stream_export_lines(spark, str(landing))
    (landing / "a.csv").write_text(csv_text)
    (landing / "wide.csv").write_text(csv_text, "utf-16")
    (landing / "shifted.csv").write_text(f"Till,{csv_text}")
    job.catch_up(stream_df)
    (landing / "b.csv").write_text(csv_text)
    os.utime(landing / "b.csv", (10**9, 10**9))
    with crash_before_commit("valid_lines"):
        job.catch_up(stream_df)

    actual_df = job.catch_up(stream_df).select("file_name", "line_total")

    assert_same_rows(actual_df, [("a.csv", 3), ("b.csv", 3)])
    assert_same_rows(
        job.quarantine.read(), [("a.csv", "I2,A,cut"), ("b.csv", "I2,A,cut")]
    )
    assert_same_rows(
        job.refused.read().select("file_name"), [("wide.csv",), ("shifted.csv",)]
    )


def test_pending_lines_survive_restart_and_are_not_released_by_duplicates(
    spark, folder, two_batches
):
    first_batch = [posted(1), posted(2, country="Isle"), posted(3, country="Typo")]
    job = FeedCleaner(spark, folder, min_country_lines=2)
    initial_rows, final_rows = two_batches(
        job, "transactions", first_batch, [*first_batch, posted(4, country="Isle")]
    )
    assert [row[0] for row in initial_rows] == [1]
    assert sorted(row[0] for row in final_rows) == [1, 2, 4]


def test_feed_quality_counts_deliveries_and_distinct_lines_separately(
    spark, folder, two_batches
):
    first_batch = [posted(1, at=day(-1)), posted(2, customer=None, quantity=0, at=None)]
    late_row = posted(3, price=None, at=day(-1) - timedelta.resolution)
    second_batch = [
        first_batch[0],
        late_row,
        posted(4, day(1), quantity=None, at=day(9)),
    ]
    _, final_rows = two_batches(
        FeedQuality(spark, folder), "daily_quality", first_batch, second_batch
    )
    expected = [
        (day(0).date(), 4, 3, 1, 0, 1, 1, 1, 1),
        (day(1).date(), 1, 1, 0, 1, 0, 0, 0, 0),
    ]
    assert_same_rows(final_rows, expected)


def test_past_month_is_restated_after_future_dated_line(spark, folder, two_batches):
    first_batch = [posted(1, country="UK"), posted(2, country="UK", at=day(3653))]
    null_key_rows = [posted(4), posted(5, country="UK", at=None)]
    second_batch = [first_batch[0], posted(3, country="UK", price=4), *null_key_rows]
    _, final_rows = two_batches(
        MonthlyRevenue(spark, folder), "monthly_revenue", first_batch, second_batch
    )
    assert_same_rows(
        final_rows, [(date(2024, 1, 1), "UK", 2, 5), (date(2034, 1, 1), "UK", 1, 1)]
    )


def test_order_is_aggregated_across_batches_and_customers(spark, folder, two_batches):
    first_batch = [posted(1, at=day(5)), posted(2, invoice="I2", at=None)]
    second_batch = [
        *first_batch,
        posted(3, customer=2, price=4, at=day(2)),
        posted(4, invoice=None),
    ]
    _, final_rows = two_batches(
        OrderValues(spark, folder), "order_values", first_batch, second_batch
    )
    assert_same_rows(
        final_rows, [("I1", 2, 5, day(2), day(5)), ("I2", 1, 1, None, None)]
    )


def test_customers_are_seeded_from_history_and_recency_grows_while_inactive(
    spark, folder, two_batches
):
    history_df = transactions(
        spark, [line(1, day(10), "A"), line(2, day(10), "B"), line(3, None, None)]
    )
    job = (
        CustomerSegments(spark, folder, FROZEN_SEGMENTS)
        .seed(history_df)
        .seed(history_df)
    )
    first_batch = [posted(1, invoice="A", at=day(2))]
    second_batch = [
        *first_batch,
        posted(2, invoice="C", at=day(300)),
        posted(3, invoice="A", at=day(3)),
    ]

    initial_rows, final_rows = two_batches(
        job, "customer_totals", first_batch, second_batch
    )

    undated_row = (3, None, None, 0, 1, None)
    assert sorted(initial_rows)[:2] == [
        (i, day(10), 1, 1, 3 - i, "Promising") for i in (1, 2)
    ]
    expected = [
        (1, day(300), 1, 2, 4, "Promising"),
        (2, day(10), 291, 1, 1, "Lost"),
        undated_row,
    ]
    assert_same_rows(final_rows, expected)


def test_alerts_are_raised_closed_corrected_and_retracted(spark, folder, two_batches):
    history_rows = [
        line(1, day(0)),
        line(2, day(0)),
        line(3, day(0)),
        line(4, day(30)),
        line(5, day(31)),
    ]
    job = ChurnAlerts(spark, folder).seed(
        transactions(spark, [*history_rows, line(6, None)])
    )
    first_batch = [
        posted(1, customer=1, at=day(100)),
        posted(2, customer=2, at=day(100)),
    ]
    second_batch = [
        posted(i + 2, customer=i, at=day(n)) for i, n in [(1, 50), (2, 90), (3, 120)]
    ]

    initial_rows, final_rows = two_batches(job, "alerts", first_batch, second_batch)

    inactive_period = (day(0), day(90))
    assert_same_rows(
        initial_rows,
        [
            (1, *inactive_period, day(100)),
            (2, *inactive_period, day(100)),
            (3, *inactive_period, None),
        ],
    )
    expected = [
        (2, *inactive_period, day(90)),
        (3, *inactive_period, day(120)),
        (4, day(30), day(120), None),
    ]
    assert_same_rows(final_rows, expected)


def test_small_batch_prunes_partitions_to_customer_bucket_and_due_slot(spark, folder):
    history_rows = [
        line(customer, day(offset))
        for customer in range(60)
        for offset in (0, 200, 400)
    ]
    job = ChurnAlerts(spark, folder).seed(transactions(spark, history_rows))
    slots_df = spark.read.parquet(f"{folder}/alerts/batch=0/attempt=0")
    customer_bucket = slots_df.where("customer_id = 7").first().bucket
    due_slot = ((day(401 - 90).date() - date(1970, 1, 1)).days) // 90
    pruned_files = {
        path: path.read_bytes()
        for path in Path(folder).rglob("*.parquet")
        if not {f"bucket={customer_bucket}", f"slot={due_slot}"} & set(path.parts)
    }
    for path in pruned_files:
        path.write_text("made-up damage that fails any read")

    job.save(transactions(spark, [line(7, day(401)), line(7, day(50))]), 0)

    for path, content in pruned_files.items():
        path.write_bytes(content)
    assert len(pruned_files) > 20 and job.read().count() == 120
    actual_df = job.read().where("customer_id = 7").select("last_purchase_ts")
    assert_same_rows(actual_df, [(day(50),), (day(200),)])


def test_batch_and_stream_agree_on_extreme_purchase_values(spark, tmp_path):
    values = [2e10, 0.00004, 5.0, 1e300, 0.0, None]
    events_df = create_small_df(
        spark, [(i, day(i), i, "purchase", v) for i, v in enumerate(values)], EVENTS
    )
    events_df.write.parquet(str(tmp_path / "events.parquet"))
    for query in (rfm_scores_from_events, stream_event_rfm):
        actual_df = query(spark, str(tmp_path)).select(
            "customer_id", "recency", "monetary"
        )
        assert_same_rows(actual_df, [(i, 4 - i, values[i]) for i in range(4)])


def test_duplicate_event_increases_monetary_but_not_frequency(
    spark, folder, two_batches
):
    first_batch = [(1, day(0), 7, "purchase", 2.0), (2, day(9), 7, "view", 1.0)]
    invalid_rows = [
        (3, day(9), 7, "purchase", float(value)) for value in ("nan", "inf", "0")
    ]
    second_batch = [
        first_batch[0],
        *invalid_rows,
        (4, day(1.5), 8, "purchase", 1.0),
        (5, None, 9, "purchase", 1.0),
    ]
    _, final_rows = two_batches(
        EventMetrics(spark, folder),
        "customer_totals",
        first_batch,
        second_batch,
        EVENTS,
    )
    expected = [
        (7, day(0), 2, 1, 4.0),
        (8, day(1.5), 1, 1, 1.0),
        (9, None, None, 1, 1.0),
    ]
    assert_same_rows(final_rows, expected)


def test_replay_runs_multiple_batches_and_restores_session_config(spark, tmp_path):
    deliveries_df = create_small_df(
        spark, [posted(i % 5) for i in range(12)], INVOICE_FEED
    )
    deliveries_df.repartition(4).write.parquet(str(tmp_path / "archive"))
    original_conf = spark.conf.getAll

    job = OrderValues(spark, str(tmp_path / "job"))
    orders_df = replay(job, str(tmp_path / "archive"), INVOICE_FEED, batches=2)

    assert_same_rows(orders_df, [("I1", 5, 5, day(0), day(0))])
    assert len(list((tmp_path / "job" / "order_values").glob("batch=*"))) == 2
    assert spark.conf.getAll == original_conf


def test_state_partition_count_grows_at_most_with_sqrt_of_input_size(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "100000"}):
        small_count, large_count = (
            _estimate_state_partitions(spark, size_mb << 20)
            for size_mb in (100, 10_000)
        )
    assert small_count < large_count and large_count**2 <= 100 * small_count**2
