"""Tests for the metric-space Jaccard join against a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpora
from tillwise.llm import jaccard_join as join
from tillwise.llm import queries, queries_sql, tiles
from tillwise.llm.tables import stored


def brute_force_jaccard_join(texts, shingle_size, threshold):
    shingle_sets = [
        corpora.shingle_set(corpora.split_words(text), shingle_size) for text in texts
    ]
    pairs = corpora.find_similar_pairs(shingle_sets, threshold)
    degrees = Counter(node for pair in pairs for node in pair)
    roots = corpora.find_component_roots(len(texts), pairs)
    return [(i, len(shingle_sets[i]), roots[i], degrees[i]) for i in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters, a transitive chain, texts sharing a passage and edge cases."""
    rng = random.Random(4)
    bases = [corpora.random_text(rng, 120) for _ in range(4)]
    near_duplicates = [
        corpora.make_near_duplicate(rng, base, rng.randrange(4))
        for base in bases
        for _ in range(40)
    ]
    words = corpora.random_text(rng, 700).split()
    passage = corpora.random_text(rng, 100)
    chain = [
        " ".join(words[start : start + 100])
        for start in sorted(rng.sample(range(600), 150))
    ]
    overlapping = [
        f"{passage} {corpora.random_text(rng, rng.randrange(2, 40))}" for _ in range(40)
    ]
    long_text = corpora.random_text(rng, 20_000)
    edge_cases = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one two",
        "ONE\ttwo\r\n",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    corpus = (
        near_duplicates
        + chain
        + overlapping
        + edge_cases
        + [long_text, corpora.make_near_duplicate(rng, long_text, 300)]
    )
    corpus += [long_text[:60_000] + corpora.random_text(rng, 10_000)]
    return rng.sample(corpus, len(corpus))


def test_recursive_partitioning_matches_brute_force(spark, texts, monkeypatch):
    calls, voronoi_regions = [], join._voronoi_regions
    monkeypatch.setattr(
        join,
        "_voronoi_regions",
        lambda *args: calls.append(1) or voronoi_regions(*args),
    )
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 16)
    result_df = join.jaccard_join(
        corpora.documents(spark, texts), 4, 0.85, pivots=12, region_size=12
    )
    assert_same_rows(result_df, brute_force_jaccard_join(texts, 4, "0.85"))
    assert len(calls) > 1


@pytest.mark.parametrize("threshold", ["0.85", "0.6"])
def test_similar_pairs_are_colocated_in_both_home_regions(spark, texts, threshold):
    shingle_sets = [
        corpora.shingle_set(corpora.split_words(text), 4)
        for text in texts
        if text and len(text) < 999
    ]
    rows = [
        (node, len(shingles), [hash(shingle) for shingle in shingles])
        for node, shingles in enumerate(shingle_sets)
        if shingles
    ]
    shingles_df = corpora.create_stored_df(
        spark, rows, "node long, size long, shingles array<long>"
    )
    members_df = shingles_df.select(
        F.lit(0).alias("group"), "node", "size", F.lit(True).alias("home")
    )
    members_df = members_df.withColumn("slots", F.lit(12))
    regions_df = join._voronoi_regions(members_df, shingles_df, 1 - float(threshold), 0)
    assignments = collect_rows(regions_df.select("node", "region", "home"))
    home_regions = {node: region for node, region, is_home in assignments if is_home}
    memberships = {(node, region) for node, region, _ in assignments}
    assert (
        sum(is_home for *_, is_home in assignments) == len(rows)
        and len(set(home_regions.values())) > 4
    )
    for left, right in corpora.find_similar_pairs(shingle_sets, threshold):
        assert (left, home_regions[right]) in memberships and (
            right,
            home_regions[left],
        ) in memberships


def test_dedup_keeps_one_document_per_component_and_preserves_columns(
    spark, texts, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr("tillwise.plans.joins.MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr("tillwise.plans.joins.MAX_HOT_KEYS", 5)
    extra_columns = {name: F.lit(name) for name in ("node", "document", "component_id")}
    documents_df = stored(corpora.documents(spark, texts).withColumns(extra_columns))
    root_ids = {root for _, _, root, _ in brute_force_jaccard_join(texts, 5, "0.8")}
    deduplicated_df = join.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df,
        [(doc_id, texts[doc_id], *extra_columns) for doc_id in root_ids],
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_inputs, link_groups = [], join.link_groups
    monkeypatch.setattr(
        join,
        "link_groups",
        lambda *args: tile_inputs.append(args[0]) or link_groups(*args),
    )
    text = corpora.random_text(random.Random(19), 100)
    result_df = join.jaccard_join(
        corpora.documents(spark, [f"{text} {i}" for i in range(5000)])
    )
    assert_same_rows(result_df, [(doc_id, 97, 0, 4999) for doc_id in range(5000)])
    assert tile_inputs[0].count() == 0


def test_single_shared_shingle_does_not_merge_candidate_groups(spark, monkeypatch):
    join_inputs, metric_join = [], join._metric_join
    monkeypatch.setattr(
        join,
        "_metric_join",
        lambda *args: join_inputs.append(args[0]) or metric_join(*args),
    )
    # Synthetic near-duplicate pairs. Each pair shares one shingle with the next.
    bodies = [" ".join(f"w{pair}-{word}" for word in range(100)) for pair in range(60)]
    texts = [
        body + f" stray{pair + side}" * 4
        for pair, body in enumerate(bodies)
        for side in (0, 1)
    ]
    result_df = join.jaccard_join(corpora.documents(spark, texts), 4, 0.85)
    assert_same_rows(result_df, brute_force_jaccard_join(texts, 4, "0.85"))
    assert (
        collect_rows(join_inputs[0].groupBy("group").count().select("count"))
        == [(2,)] * 60
    )


def test_replicated_rows_of_large_region_are_shuffled_in_batches(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    monkeypatch.setattr(tiles, "WAVE_SIZE", 2000)
    rows = [(0, node, 1, True) for node in range(320)]
    members_df = stored(
        corpora.create_stored_df(
            spark, rows, "group long, node long, size long, home boolean"
        )
    )
    replica_count = spark.sparkContext.accumulator(0)
    batch_sizes = []

    def match_all_pairs(table, blocks):
        replica_count.add(len(table))
        for probes, candidates in blocks:
            left, right = (probes[:, None] != candidates).nonzero()
            yield probes[left], candidates[right]

    def store_and_count(df):
        count_before = replica_count.value
        stored_df = stored(df)
        batch_sizes.append(replica_count.value - count_before)
        return stored_df

    monkeypatch.setattr(tiles, "stored", store_and_count)
    links_df = tiles.link_groups(
        members_df, members_df.selectExpr("node", "1L AS copies"), match_all_pairs
    )
    assert_same_rows(
        links_df.groupBy("node").sum("n_links"), [(node, 319) for node in range(320)]
    )
    assert sum(batch_sizes) == 320 * 19 and max(batch_sizes) < 2500


@pytest.mark.parametrize("threshold", ["1", "0.6", "0.3"])
def test_matches_brute_force_across_thresholds(spark, texts, threshold):
    result_df = join.jaccard_join(
        corpora.documents(spark, texts), 2, float(threshold), region_size=99
    )
    assert_same_rows(result_df, brute_force_jaccard_join(texts, 2, threshold))


def test_threshold_is_inclusive_and_null_ids_and_repeated_rows_count_as_duplicates(
    spark,
):
    words = corpora.random_text(random.Random(5), 23).split()
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[4:])
    )
    rows = [
        (3, full_text),
        (4, at_threshold),
        (4, at_threshold),
        (None, full_text),
        (1, below_threshold),
        (None, None),
    ]
    result_df = join.jaccard_join(
        corpora.create_stored_df(spark, rows, "doc_id long, text string"), 4, 0.85
    )
    linked_rows = [(3, 20, 3, 3), (4, 17, 3, 3), (4, 17, 3, 3), (None, 20, 3, 3)]
    assert_same_rows(result_df, [*linked_rows, (1, 16, 1, 0), (None, 0, None, 0)])


def test_empty_input(spark):
    assert collect_rows(join.jaccard_join(corpora.documents(spark, []))) == []


def test_query_matches_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)
