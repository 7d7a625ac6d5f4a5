"""Test that incremental tables match a full recompute, including after replays and crashes."""

import pytest

from tests.builders import day, feed, line, lines, posted
from tests.compare import assert_same_rows
from tests.stops import crash_before_commit
from tillwise.errors import MissingInputError
from tillwise.incremental.cohorts import IncrementalCohorts
from tillwise.incremental.feed import merge_feed, iter_monthly_batches
from tillwise.incremental.ledger import Ledger
from tillwise.incremental.rfm import IncrementalRfm
from tillwise.operators import cleaning, cohorts, rfm
from tillwise.sources import batch_table

MIN_LINES = 3
EXTRACT = [
    *[line(1, day(40), "A")] * 2,
    line(2, day(70), "B"),
    line(2, day(5), "C", country="Isle"),
    line(3, day(5), "D", country="Nowhere"),
    line(4, None, None),
]
# The first batch adds a backdated line to invoice A, moving its customer's first purchase earlier.
# The second brings the country "Isle" up to the MIN_LINES threshold.
FIRST_BATCH = [
    *[posted(1, day(100), customer=1, at=day(-20), invoice="A")] * 2,
    posted(2, day(100), customer=5, at=day(99), invoice="E", country="Isle"),
    posted(3, day(101), customer=6, quantity=-1, country="Isle"),
]
SECOND_BATCH = [
    posted(4, day(130), customer=5, at=day(130), invoice="E", country="Isle"),
    posted(5, day(130), customer=4, at=day(200), invoice="A"),
    posted(6, day(130), customer=4, at=day(200), invoice="A"),
]


@pytest.fixture
def ledger(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path), MIN_LINES)
    ledger.start(lines(spark, EXTRACT))
    return ledger


def _recompute_in_full(spark, feed_rows):
    combined_df = cleaning.combine_with_feed(
        lines(spark, EXTRACT), feed(spark, feed_rows)
    )
    return cleaning.clean_lines(combined_df, MIN_LINES)


def test_ledger_merge_is_idempotent_and_recovers_from_crash(spark, ledger):
    for _ in range(2):
        ledger.merge(feed(spark, FIRST_BATCH))
        assert_same_rows(ledger.transactions(), _recompute_in_full(spark, FIRST_BATCH))
    with crash_before_commit("transactions"):
        ledger.merge(
            feed(spark, [posted(9, country="Nowhere"), posted(10, country="Nowhere")])
        )

    restarted = Ledger(spark, ledger.folder, MIN_LINES)
    restarted.start(lines(spark, EXTRACT))
    restarted.merge(feed(spark, FIRST_BATCH + SECOND_BATCH))

    assert_same_rows(
        restarted.transactions(), _recompute_in_full(spark, FIRST_BATCH + SECOND_BATCH)
    )
    assert restarted.next_batch() == 3
    assert_same_rows(restarted.held_after(2).select("country"), [("Nowhere",)])


def test_incremental_rfm_recovers_from_crash(spark, ledger):
    IncrementalRfm(ledger).catch_up()
    ledger.merge(feed(spark, FIRST_BATCH))
    with crash_before_commit("customer_totals"):
        IncrementalRfm(ledger).catch_up()
    after_crash = IncrementalRfm(ledger).read()
    assert_same_rows(
        after_crash.drop("is_new"), rfm.build_rfm_table(_recompute_in_full(spark, []))
    )

    ledger.merge(feed(spark, SECOND_BATCH))
    for _ in range(2):
        IncrementalRfm(ledger).catch_up()

    rfm_df = IncrementalRfm(ledger).read()
    assert_same_rows(
        rfm_df.drop("is_new"),
        rfm.build_rfm_table(_recompute_in_full(spark, FIRST_BATCH + SECOND_BATCH)),
    )
    assert_same_rows(rfm_df.where("is_new").select("customer_id"), [(5,)])


def test_late_and_backfilled_lines_move_customers_to_earlier_cohorts(spark, ledger):
    table = IncrementalCohorts(ledger)
    table.catch_up()
    ledger.merge(feed(spark, FIRST_BATCH))
    with crash_before_commit("retention"):
        table.catch_up()
    ledger.merge(feed(spark, SECOND_BATCH))
    for _ in range(2):
        table.catch_up()

    expected = cohorts.retention(
        cohorts.count_active_customers(
            _recompute_in_full(spark, FIRST_BATCH + SECOND_BATCH)
        )
    )
    assert_same_rows(table.read(), expected)
    empty_cohorts = table.restatement().where("active = 0")
    assert_same_rows(
        empty_cohorts, [("2024-02", 0, 1, 0, 0, None), ("2024-03", 0, 1, 0, 0, None)]
    )


def test_snapshot_compaction_preserves_results(spark, ledger, monkeypatch):
    monkeypatch.setattr(batch_table, "CHANGES_PER_SNAPSHOT", 0)
    scores = IncrementalRfm(ledger)
    retention = IncrementalCohorts(ledger)

    merge_feed(feed(spark, FIRST_BATCH + SECOND_BATCH), ledger, [scores, retention])

    recomputed = _recompute_in_full(spark, FIRST_BATCH + SECOND_BATCH)
    assert_same_rows(scores.read().drop("is_new"), rfm.build_rfm_table(recomputed))
    assert_same_rows(
        retention.read(), cohorts.retention(cohorts.count_active_customers(recomputed))
    )


def test_merge_requires_initialized_ledger(spark, tmp_path):
    with pytest.raises(MissingInputError, match="extract"):
        Ledger(spark, str(tmp_path)).merge(feed(spark, FIRST_BATCH))


def test_splits_feed_into_calendar_month_batches(spark):
    feed_df = feed(
        spark, [posted(3, day(95)), posted(2, day(31)), posted(1, day(30.99999))]
    )
    batches = [
        [row.line_id for row in batch.collect()]
        for batch in iter_monthly_batches(feed_df)
    ]
    assert batches == [[1], [2], [3]]
