"""Tests for result tables and batch tables: round trips, retries and partial writes."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import measures
from tests.compare import assert_same_rows
from tests.stops import crash_before_publish
from tillwise import schemas
from tillwise.errors import (
    MissingColumnsError,
    MissingResultError,
    OccupiedFolderError,
    UnreadableInputError,
)
from tillwise.operators.quintiles import score_customers
from tillwise.plans.materialize import create_small_df
from tillwise.sources import batch_table
from tillwise.sources.batch_table import BatchTable
from tillwise.sources.results import FORMATS, RFM, TRANSACTIONS, ResultStore

# Synthetic strings covering CSV writer edge cases.
TEXTS = [
    None,
    "",
    " padded ",
    'a "b", c',
    "back\\slash\\",
    "two\nlines\r\n",
    "#1 📦",
    '""',
]
KEY_VALUE_SCHEMA = schemas.schema(key=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def awkward(spark):
    ts = datetime(2024, 3, 10, 2, 30, 0, 123456)
    price = Decimal("0.0001")
    rows = [(text, text, text, 3, ts, price, 2**62, text, 3 * price) for text in TEXTS]
    return create_small_df(spark, rows, schemas.TRANSACTIONS)


@pytest.mark.parametrize("file_format", FORMATS)
def test_results_round_trip_losslessly(spark, tmp_path, awkward, file_format):
    scores_df = score_customers(measures(spark, [(1, 2, 3.5), (None, 0, 1)]))
    for table, df in [(TRANSACTIONS, awkward), (RFM, scores_df)]:
        ResultStore(spark, str(tmp_path / "new"), file_format).write(table, df)
        actual_df = ResultStore(spark, str(tmp_path / "new")).read(table)
        assert actual_df.dtypes == df.dtypes
        assert_same_rows(actual_df, df)


def test_write_replaces_table_without_deleting_files(spark, tmp_path, awkward):
    (tmp_path / "notes.txt").write_text("keep me")
    store = ResultStore(spark, str(tmp_path))
    store.write(TRANSACTIONS, awkward)
    store.write(TRANSACTIONS, awkward.where("invoice_id = ''"))
    assert store.read(TRANSACTIONS).count() == 1 and (tmp_path / "notes.txt").exists()
    old_path, new_path = sorted(map(str, (tmp_path / "transactions").iterdir()))
    assert (
        store.location(TRANSACTIONS) == new_path
        and spark.read.parquet(new_path).count() == 1
    )
    assert_same_rows(spark.read.parquet(old_path), awkward)
    with pytest.raises(MissingColumnsError, match="line_total"):
        store.write(TRANSACTIONS, awkward.drop("line_total"))


def test_failed_rewrite_leaves_previous_version_readable(spark, tmp_path, awkward):
    store = ResultStore(spark, str(tmp_path))
    store.write(TRANSACTIONS, awkward, source="a")
    with pytest.raises(Exception, match="lost"):
        store.write(
            TRANSACTIONS, store.read(TRANSACTIONS).where(F.raise_error("lost").isNull())
        )
    assert store.is_current(TRANSACTIONS, source="a")
    assert_same_rows(store.read(TRANSACTIONS), awkward)


def test_multi_table_write_is_published_atomically(spark, tmp_path, awkward):
    store = ResultStore(spark, str(tmp_path))
    with store.all_or_nothing() as staging_store:
        staging_store.write(TRANSACTIONS, awkward)
        staging_store.write(RFM, create_small_df(spark, [], schemas.RFM))
        assert staging_store.is_current(RFM) and not store.is_current(TRANSACTIONS)
    assert store.is_current(TRANSACTIONS) and store.is_current(RFM)


def test_write_rejects_directory_with_unrelated_data(spark, tmp_path, awkward):
    (tmp_path / "transactions").mkdir()
    (tmp_path / "transactions" / "desk.csv").write_text("keep me")
    with pytest.raises(OccupiedFolderError):
        ResultStore(spark, str(tmp_path)).write(TRANSACTIONS, awkward)
    assert (tmp_path / "transactions" / "desk.csv").exists()


def test_read_raises_on_partial_write_or_corrupt_manifest(spark, tmp_path, awkward):
    store = ResultStore(spark, str(tmp_path))
    with crash_before_publish():
        store.write(TRANSACTIONS, awkward)
    with pytest.raises(MissingResultError, match="Run the preprocess stage first"):
        store.read(TRANSACTIONS)
    store.write(TRANSACTIONS, awkward)
    # Simulate a truncated manifest.
    Path(store.location(TRANSACTIONS), "_manifest.json").write_text('{"version": ')
    assert not store.is_current(TRANSACTIONS)
    with pytest.raises(UnreadableInputError):
        store.read(TRANSACTIONS)


def test_result_is_stale_when_upstream_table_or_source_changes(
    spark, tmp_path, awkward
):
    store = ResultStore(spark, str(tmp_path))
    store.write(TRANSACTIONS, awkward, source="a")
    store.write(RFM, create_small_df(spark, [], schemas.RFM))
    assert store.is_current(TRANSACTIONS, source="a") and store.is_current(RFM)
    store.write(TRANSACTIONS, awkward, source="b")
    assert not store.is_current(TRANSACTIONS, source="a") and not store.is_current(RFM)


def test_retried_batch_replaces_previous_attempt_and_failed_batch_has_no_effect(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.next_batch() == 0 and table.read().count() == 0
    table.append(create_small_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    for value in (2, 3):
        table.append(create_small_df(spark, [("a", value)], KEY_VALUE_SCHEMA), 1)

    failing_df = spark.range(1).select(
        F.raise_error("lost").alias("key"), F.col("id").alias("value")
    )
    for batch_id in (1, 2):
        with pytest.raises(Exception, match="lost"):
            table.append(failing_df, batch_id)

    assert table.next_batch() == 2
    assert_same_rows(table.read(), [("a", 1), ("a", 3)])
    assert_same_rows(table.before(1).read(), [("a", 1)])


def test_appended_batches_are_compacted_into_few_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "CHANGES_PER_SNAPSHOT", 1)
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, partition_by=["key"])
    rows = [("ab"[batch_id % 2], batch_id) for batch_id in range(13)]
    for batch_id in [*range(13), 12]:
        table.append(
            create_small_df(spark, [rows[batch_id]], KEY_VALUE_SCHEMA), batch_id
        )

    assert len(table.folders()) <= 4
    assert_same_rows(table.history(), [(*row, row[1]) for row in rows])
    assert_same_rows(table.before(7).read(), rows[:7])
    assert_same_rows(table.read_batch(3), [rows[3]])


def test_appends_are_compacted_into_retryable_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "CHANGES_PER_SNAPSHOT", 1)
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for batch_id, value in [(0, 1), (1, 1), (2, 2), (2, 3)]:
        table.append(create_small_df(spark, [("a", value)], KEY_VALUE_SCHEMA), batch_id)

    assert table.folders() == [f"{tmp_path}/batch=2/attempt=1"]
    assert {path.name.split("=")[0] for path in tmp_path.iterdir()} == {
        "_commits",
        "batch",
    }
    assert_same_rows(table.history(), [("a", 1, 0), ("a", 1, 1), ("a", 3, 2)])
    assert_same_rows(table.read_batch(2), [("a", 3)])
    assert_same_rows(table.before(2).read(), [("a", 1), ("a", 1)])


def test_upserts_keep_latest_row_and_are_compacted_into_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "CHANGES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(batch_table, "BATCHES_PER_SHELF", 2)
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    for batch_id, keys in enumerate(["ab", "bc", "", "ad", "d"]):
        changes = dict.fromkeys(keys, batch_id)
        table.upsert(
            create_small_df(spark, changes.items(), KEY_VALUE_SCHEMA), batch_id
        )
        expected |= changes
        assert_same_rows(table.read(), expected.items())

    assert table.history().agg(F.min("batch")).first()[0] == 3
    assert_same_rows(table.lookup(spark.sql("SELECT 'd' AS key")), [("d", 4)])
