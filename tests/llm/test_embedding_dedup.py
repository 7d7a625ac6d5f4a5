"""Test lattice LSH deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import create_stored_df, find_component_roots
from tillwise.llm import tiles
from tillwise.llm.embedding_dedup import (
    LatticeLshConfig,
    dedup_embeddings,
    e8_neighbours,
    nearest_e8,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Randomly rotate each unit vector to have exactly this cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def deduplicate(spark, vectors, labels, lsh_config=LatticeLshConfig()):
    df = create_stored_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    return np.array(sorted(collect_rows(dedup_embeddings(df, lsh_config))))


def test_e8_decoding_returns_nearest_lattice_point():
    points = np.random.default_rng(1).normal(0, 3, (3000, 8))
    nearest = nearest_e8(points)
    neighbours = e8_neighbours()
    assert len(neighbours) == 240
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ neighbours.T <= 1).all()


def test_high_recall_at_threshold_and_no_matches_below_it(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.normal(size=(1200, 64)))
    rotated = [
        rotate_to_cosine(originals[:1000], 0.930001, rng),
        rotate_to_cosine(originals[1000:], 0.929999, rng),
    ]
    actual = deduplicate(
        spark, np.concatenate([originals, *rotated]), np.zeros(2400, int)
    )
    assert actual[:1000, 1].mean() > 0.99 and actual[:, 1].max() == 1
    assert not actual[1000:1200, 1].any()


def test_dense_cluster_counts_each_same_label_match_once(
    spark, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(tiles, "BLOCK_MEMBERS", 32)
    rng = np.random.default_rng(3)
    cluster = rotate_to_cosine(
        l2_normalize(rng.normal(size=(1, 32))).repeat(200, axis=0), 0.96, rng
    )
    vectors = np.concatenate(
        [cluster, 3 * cluster[:20], cluster[:20], rng.normal(size=(100, 32))]
    )
    labels = rng.integers(0, 2, len(vectors))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    actual = deduplicate(spark, vectors, labels, LatticeLshConfig(spread=0.05))
    assert actual[:, 1].tolist() == (adjacency.sum(axis=1) - 1).tolist()
    assert actual[:, 2].tolist() == find_component_roots(
        len(vectors), zip(*adjacency.nonzero())
    )
    assert (actual[:, 3] == (actual[:, 0] == actual[:, 2])).all()


def test_invalid_or_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    duplicate_rows = [
        (30, [1e300, 2e300], 1),
        (31, [1e-300, 2e-300], 1),
        (31, [1e-300, 2e-300], 1),
    ]
    duplicate_rows += [(None, [1.0, 2.0], 1)]
    df = create_stored_df(
        spark,
        [(*row, "x") for row in unmatched_rows + duplicate_rows],
        f"{SCHEMA}, node string",
    )
    expected = [(row[0], 0, row[0], True) for row in unmatched_rows]
    assert_same_rows(
        dedup_embeddings(df),
        expected + [(row[0], 3, 30, row[0] == 30) for row in duplicate_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_embeddings(create_stored_df(spark, [], SCHEMA))) == []
