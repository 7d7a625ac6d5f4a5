"""Test word hashing, union-find, key collisions and tiling against pure Python references."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_stored_df,
    shingle_set,
    find_component_roots,
    split_words,
)
from tillwise.llm import collisions, tiles
from tillwise.llm.arrays import Ragged, mix64
from tillwise.llm.components import connected_components, union_find
from tillwise.llm.overlap import intersection_sizes
from tillwise.llm.tables import stored
from tillwise.llm.text import Words, to_code_points, shingles
from tillwise.plans.materialize import get_checkpoint_dir

TEXTS = st.lists(st.text("aAbÉé\0 \t\n\x1c\xa0😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = Words.of(pa.array(texts)).hashes()
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes.values)))
        == len(set(words))
        == len(set(hashes.values))
    )


@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    actual = shingles(to_code_points(pa.array(texts)), width).distinct()
    expected = [shingle_set(text, width) for text in texts]
    assert actual.lengths.tolist() == list(map(len, expected))
    assert len(set(actual.values)) == len(set().union(*expected))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30))))
def test_union_find_uses_smallest_node_as_root(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert union_find(31, left, right).tolist() == find_component_roots(31, edges)


def test_intersections_count_rare_and_common_elements():
    rng = random.Random(1)
    sets = [
        {*rng.sample(range(2500), 1800), *rng.sample(range(10_000, 12_000), 100)}
        for _ in range(70)
    ]
    left, right = (
        Ragged.from_arrow(pa.array(map(sorted, part)))
        for part in (sets[:25], sets[20:])
    )
    expected = [
        [len(left_set & right_set) for right_set in sets[20:]] for left_set in sets[:25]
    ]
    assert intersection_sizes(left, right).tolist() == expected


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(1000), 1000)
    pairs = [*zip(chain, chain[1:]), *((1999, node) for node in range(1000, 1999))]
    pairs += [tuple(rng.sample(range(2000, 2600), 2)) for _ in range(300)]
    edges = [
        (src - 1500, dst - 1500) for src, dst in [*pairs, *pairs[:9], (2700, 2700)]
    ]
    roots = find_component_roots(2600, pairs)
    expected = {(node - 1500, roots[node] - 1500) for pair in pairs for node in pair}
    assert_same_rows(
        connected_components(create_stored_df(spark, edges, "node long, other long")),
        expected,
    )


def test_finds_shared_keys_within_and_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(collisions, "POSTINGS_PER_SHARD", 50)
    rng = random.Random(3)
    rows = [
        (rng.choice([7, rng.randrange(-900, 900)]), rng.randrange(400))
        for _ in range(2000)
    ]
    rows += [(5000, 1)] * 200

    def iter_postings(batch):
        for start in range(0, len(batch), 50):
            yield tuple(
                column.to_numpy() for column in batch[start : start + 50].columns
            )

    actual = collisions.find_shared_keys(
        create_stored_df(spark, rows, "key long, owner long"), iter_postings, len(rows)
    )
    keys = [key for key, _ in set(rows)]
    assert_same_rows(actual, [row for row in set(rows) if keys.count(row[0]) > 1])


@pytest.fixture
def one_large_group(spark, monkeypatch):
    """Return a fully connected 600-node group, its comparison function and a comparison counter."""
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 64)
    nodes = mix64(np.arange(600)).tolist()
    schema = "group long, node long, size long, home boolean"
    members_df = create_stored_df(spark, [(1, node, 5, True) for node in nodes], schema)
    contents_df = create_stored_df(
        spark, [(node, 2) for node in nodes], "node long, copies long"
    )
    comparison_count = spark.sparkContext.accumulator(0)

    def compare(_, index_pairs):
        for query_idx, candidate_idx in index_pairs:
            assert max(len(query_idx), len(candidate_idx)) < 2 * 64
            comparison_count.add(len(query_idx) * len(candidate_idx))
            left, right = (query_idx[:, None] != candidate_idx).nonzero()
            yield query_idx[left], candidate_idx[right]

    return (members_df, contents_df, compare), comparison_count


def test_tiles_have_bounded_size_and_cover_every_pair_once(one_large_group):
    args, comparison_count = one_large_group
    link_counts_df = tiles.link_groups(*args).groupBy("node").sum("n_links")
    assert [count for _, count in collect_rows(link_counts_df)] == [2 * 599] * 600
    assert comparison_count.value == 600 * 600


def test_connect_groups_avoids_all_pairs_comparison_for_near_duplicates(
    one_large_group,
):
    args, comparison_count = one_large_group
    component_sizes_df = (
        connected_components(tiles.connect_groups(*args)).groupBy("root").count()
    )
    assert [count for _, count in collect_rows(component_sizes_df)] == [600]
    assert comparison_count.value < 20 * 600


def test_connects_non_home_node_through_non_pivot_member(spark, one_large_group):
    (members_df, contents_df, _), _ = one_large_group
    neighbour = members_df.groupBy().max("node").first()[0]

    def compare(rows, index_pairs):
        nodes = rows["node"].to_numpy()
        for query_idx, candidate_idx in index_pairs:
            src = nodes[query_idx, None]
            dst = nodes[candidate_idx]
            left, right = (
                ((src != 7) & (dst != 7)) | (src ^ dst == neighbour ^ 7)
            ).nonzero()
            yield query_idx[left], candidate_idx[right]

    members_df = members_df.union(spark.sql("SELECT 1, 7, 5, false"))
    edges_df = tiles.connect_groups(
        members_df, contents_df.union(spark.sql("SELECT 7, 1")), compare
    )
    component_sizes_df = connected_components(edges_df).groupBy("root").count()
    assert [count for _, count in collect_rows(component_sizes_df)] == [601]


def test_stored_writes_to_checkpoint_dir_and_restores_config(spark):
    original_value = spark.conf.get(
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    )
    files = stored(spark.range(5)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in path for path in files
    )
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == original_value
    )
