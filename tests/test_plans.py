"""Test that the query plan helpers return exact results on partitioned, skewed data."""

import random
from contextlib import ExitStack
from datetime import date
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.tasks import write_synthetic_lines
from tillwise.errors import ConfigurationError
from tillwise.plans import joins
from tillwise.plans.calendar import fill_months
from tillwise.plans.concurrency import run_concurrently
from tillwise.plans.materialize import get_checkpoint_dir, create_small_df
from tillwise.plans.ranking import rank_rows, collect_rows_at_positions, top_rows
from tillwise.plans.sizing import small_tasks
from tillwise.schemas import DATE, LONG, TEXT, schema

_RANDOM = random.Random(1)
# Skewed data: most rows share one group and one value.
ROWS = [
    (_RANDOM.choice("aaab"), _RANDOM.choice([5] * 30 + [*range(10)]), i)
    for i in range(400)
]


@pytest.fixture
def skewed(spark, like_a_cluster):
    return create_small_df(spark, ROWS, schema(group=TEXT, value=LONG, id=LONG))


def _sorted_group_rows(group):
    return sorted(
        (row for row in ROWS if row[0] == group), key=lambda row: (-row[1], row[2])
    )


def _max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_ranks_and_running_totals_match_in_memory_sort(skewed):
    ranked = rank_rows(skewed, [F.desc("value"), "id"], ["group"], accumulate=["value"])
    expected = []
    for rows in map(_sorted_group_rows, "ab"):
        cumsum = list(accumulate(value for _, value, _ in rows))
        expected += [
            (*row, i + 1, len(rows), cumsum[i], cumsum[-1])
            for i, row in enumerate(rows)
        ]
    assert_same_rows(ranked, expected)


def test_ranking_distributes_skewed_value_across_partitions(skewed):
    assert (
        _max_partition_rows(rank_rows(skewed, ["value", "id"], ["group"]))
        < len(ROWS) / 3
    )


def test_collects_rows_at_any_position(skewed):
    def get_all_positions(group_sizes):
        return {group: range(size) for group, size in group_sizes.items()}

    actual = collect_rows_at_positions(
        skewed, [F.desc("value"), "id"], ["group"], get_all_positions
    )
    for group in "ab":
        assert [row.id for row in actual[(group,)]] == [
            row[2] for row in _sorted_group_rows(group)
        ]


def test_top_rows_are_numbered(skewed):
    assert_same_rows(
        top_rows(skewed.select("id"), 2, [F.desc("id")], "n"), [(1, 399), (2, 398)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_join_matches_standard_join_without_partition_skew(
    spark, like_a_cluster, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    key_expr = "CASE id % 4 WHEN 0 THEN id % 97 WHEN 1 THEN NULL ELSE 6 END AS key"
    facts = spark.range(0, 2000, numPartitions=8).selectExpr("id", key_expr)
    lookup = spark.range(0, 97, 2).selectExpr("id AS key", "id * 10 AS found")

    joined = joins.join_lookup(facts, lookup, "key", how)

    assert_same_rows(joined, facts.join(lookup, "key", how))
    assert _max_partition_rows(joined) < joined.count() / 5


def test_size_in_bytes_includes_long_strings(spark):
    assert (
        joins.size_in_bytes(spark.range(10).selectExpr("repeat('x', 5000) AS text"))
        > 50_000
    )


def test_size_in_bytes_includes_array_elements(spark):
    assert (
        joins.size_in_bytes(spark.range(10).selectExpr("sequence(1, 1000) AS many"))
        > 80_000
    )


def test_fills_missing_months_through_latest_month_across_groups(spark):
    rows = [
        ("a", date(2023, 11, 1), 4),
        ("a", date(2024, 1, 1), 2),
        ("b", date(2024, 2, 1), 7),
    ]
    series = create_small_df(spark, rows, schema(group=TEXT, month=DATE, sales=LONG))
    gaps = [("a", date(2023, 12, 1), 0), ("a", date(2024, 2, 1), 0)]
    assert_same_rows(fill_months(series, ["sales"], ["group"]), rows + gaps)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def _mock_session(master, settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_checkpoint_dir_is_read_from_session_config():
    session = _mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_checkpoint_dir(session) == "hdfs:///scratch"


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_session("yarn", {}))


def test_partition_settings_are_restored_after_last_context_exits(
    spark, tmp_path, tiny_tasks
):
    def get_partition_settings():
        keys = ("files.maxPartitionBytes", "shuffle.partitions")
        return [spark.conf.get(f"spark.sql.{key}") for key in keys]

    lines_df = write_synthetic_lines(spark, tmp_path / "lines")
    original = get_partition_settings()
    with ExitStack() as outer_stack:
        outer_stack.enter_context(small_tasks(lines_df))
        with small_tasks(spark.range(1)):
            outer_stack.close()
            max_partition_bytes, shuffle_partitions = map(int, get_partition_settings())
            assert max_partition_bytes == 16 * 1024 and shuffle_partitions > 24
    assert get_partition_settings() == original
