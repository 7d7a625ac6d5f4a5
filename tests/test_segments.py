"""Tests for feature scaling, k-means, silhouette scores, segment naming and sampling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import generate_long_tailed_points, measures
from tests.compare import assert_same_rows, collect_rows
from tillwise.models import kmeans
from tillwise.models.scaler import Z_SCORE_COLUMNS, Scaler
from tillwise.models.segmentation import SegmentModel, compare_cluster_counts
from tillwise.models.silhouette import compute_silhouette_scores
from tillwise.operators import segments
from tillwise.operators.segments import AT_RISK, CHAMPIONS, LOST, PROMISING
from tillwise.plans.materialize import create_small_df
from tillwise.queries.common import FROZEN_SEGMENTS
from tillwise.schemas import DOUBLE, INT, schema

CHAMPIONS_CENTROID = (5, 50, 9000)
TRUE_CENTROIDS = {
    CHAMPIONS: CHAMPIONS_CENTROID,
    AT_RISK: (120, 10, 4000),
    LOST: (20, 3, 500),
    PROMISING: (250, 1, 100),
}


def _z_scores(points):
    return (points - points.mean(axis=0)) / points.std(axis=0)


def test_scaler_uses_population_stddev_and_zeroes_constant_features(spark):
    customers_df = measures(spark, [(1, 4, 0.1), (2, 4, 0.1), (3, 4, 0.1)])
    actual_df = (
        Scaler.fit(customers_df).transform(customers_df).select(*Z_SCORE_COLUMNS)
    )
    assert_same_rows(actual_df, [(z * 1.5**0.5, 0, 0) for z in (-1, 0, 1)])


@pytest.mark.parametrize(
    ("means", "names"),
    [
        (list(TRUE_CENTROIDS.values()), list(TRUE_CENTROIDS)),
        (
            [(250, 1, 100), (120, 3, 500), (20, 9, 900), CHAMPIONS_CENTROID],
            [AT_RISK, LOST, PROMISING, CHAMPIONS],
        ),
        (
            [CHAMPIONS_CENTROID, (300, 9, 900), (250, 2, 200), (20, 1, 100)],
            [CHAMPIONS, AT_RISK, PROMISING, LOST],
        ),
        ([(9, 1, 1), CHAMPIONS_CENTROID], [AT_RISK, CHAMPIONS]),
        ([CHAMPIONS_CENTROID] * 5, [CHAMPIONS, AT_RISK, LOST, PROMISING, PROMISING]),
    ],
)
def test_segment_names_are_assigned_in_order_with_ties_to_lowest_cluster_id(
    spark, means, names
):
    customers_df = measures(spark, means).withColumnRenamed("customer_id", "cluster")
    named_clusters = sorted(
        segments.name_clusters(segments.profile_clusters(customers_df)).collect()
    )
    assert [row.segment for row in named_clusters] == names
    assert sum(row.r_rank for row in named_clusters) == sum(range(len(means) + 1))


def test_stale_rule_labels_longest_inactive_cluster_as_lost(spark):
    customers_df = measures(spark, TRUE_CENTROIDS.values()).withColumnRenamed(
        "customer_id", "cluster"
    )
    named_clusters = sorted(
        segments.name_clusters(
            segments.profile_clusters(customers_df), "stale"
        ).collect()
    )
    assert [row.segment for row in named_clusters] == [
        CHAMPIONS,
        AT_RISK,
        PROMISING,
        LOST,
    ]


def test_synthetic_clusters_are_recovered_named_and_saved(spark, tmp_path):
    jitter = np.random.default_rng(0).uniform(0.99, 1.01, (100, 3))
    points = np.round(np.repeat(list(TRUE_CENTROIDS.values()), 25, axis=0) * jitter)
    customers_df = measures(spark, [*points, (None, 900, 10**6)])

    model = SegmentModel.fit(customers_df)
    model.save(spark, str(tmp_path / "model.json"))

    assert SegmentModel.load(spark, str(tmp_path / "model.json")) == model
    actual = [row.segment for row in sorted(model.assign(customers_df).collect())]
    assert actual == [*np.repeat(list(TRUE_CENTROIDS), 25), None]


def test_fit_converges_and_is_independent_of_partitioning(spark, like_a_cluster):
    points = generate_long_tailed_points(1500)
    customers_df = measures(spark, points)
    model = SegmentModel.fit(customers_df)

    assert (
        SegmentModel.fit(customers_df.repartition(7).checkpoint()).centres
        == model.centres
    )
    centroids = np.array(
        [model.scaler.standardise(centroid) for centroid in model.centres]
    )
    assert brute_force.lloyd(_z_scores(points), centroids, 1e-4)[1] == 1


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([(None, 1, 1)], 0),
        ([(3, 1, 1)] * 5 + [(9, 1, 1)], 2),
        ([(3, 1, 1), (3, 1, 1.0001), (3, 1, 1.0003), (3, 1, 10**6)], 4),
    ],
)
def test_small_input_yields_one_cluster_per_distinct_point(spark, points, clusters):
    customers_df = measures(spark, points)
    assigned_df = SegmentModel.fit(customers_df).assign(customers_df)
    assert assigned_df.agg(F.count_distinct("cluster")).first()[0] == clusters


def test_compare_cluster_counts_matches_brute_force(spark):
    points = generate_long_tailed_points(1200, seed=5)
    scaled = _z_scores(points)
    comparison_pdf = compare_cluster_counts(
        measures(spark, points), range(2, 9)
    ).toPandas()

    assert sorted(set(comparison_pdf.k)) == list(range(2, 9))
    for k, clusters_pdf in comparison_pdf.sort_values("cluster").groupby("k"):
        centroids = clusters_pdf[list(Z_SCORE_COLUMNS)].to_numpy()
        labels = brute_force.distances(scaled, centroids).argmin(axis=1)
        assert clusters_pdf.customers.tolist() == np.bincount(labels).tolist()
        assert clusters_pdf.inertia.iloc[0] == pytest.approx(
            brute_force.inertia(scaled, centroids)
        )
        assert clusters_pdf.inertia.iloc[0] <= 1.03 * brute_force.best_kmeans_inertia(
            scaled, k
        )
        exact = brute_force.silhouette(scaled, labels).mean()
        assert clusters_pdf.silhouette.iloc[0] == pytest.approx(exact, abs=0.005)


def test_compare_cluster_counts_skips_k_at_or_above_distinct_point_count(spark):
    customers_df = measures(spark, [(1, 1, 1), (2, 1, 1), (9, 1, 1)] * 2)
    assert {
        row.k for row in compare_cluster_counts(customers_df, range(2, 9)).collect()
    } == {2}


def test_refit_matches_lloyd_iterations_and_preserves_empty_cluster_centroid(spark):
    points = generate_long_tailed_points(400)[1:]
    scaler = FROZEN_SEGMENTS.scaler
    initial_centroids = (*FROZEN_SEGMENTS.centres, (5000, 1, 1))
    scales = np.array(scaler.scales)
    centroids, iterations = brute_force.lloyd(
        points / scales, initial_centroids / scales, 1e-4
    )

    result = kmeans.refit(
        measures(spark, [*points, (None, 1, 1)]), scaler, initial_centroids
    )

    assert np.allclose(result.centres, centroids * scales)
    assert (result.iterations, sum(result.sizes), result.sizes[-1]) == (
        iterations,
        len(points),
        0,
    )


def test_equidistant_customer_is_assigned_to_lowest_cluster_id(spark):
    model = SegmentModel(Scaler((2, 1, 1)), ((8, 1, 1), (2, 1, 1)), (LOST, PROMISING))
    assert model.assign(measures(spark, [(5, 1, 1)])).first()[-3:] == (0, LOST, 1.5)


def test_silhouette_matches_pairwise_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(1)
    blob = rng.normal(size=(800, 3))
    split_labels = np.arange(800) // 400
    collinear_points = np.outer([0, 1, 4, 6, 20], [1.0, 0, 0])
    cases = [
        (collinear_points, np.array([0, 0, 1, 1, 2])),
        (blob, split_labels),
        (blob, (blob[:, 0] > 0) + 2 * (blob[:, 1] > 1)),
        (blob * [1, 0, 0], (blob[:, 0] > 0) * 1),
        (blob * np.where(split_labels, 1e-4, 1)[:, None], split_labels),
        (np.vstack([blob[1:], [1e5, 0, 0]]), np.append(blob[1:, 0] > 0, 1)),
        (np.vstack([blob[1:], [500, 0, 0]]), np.append(blob[1:, 0] > 0, 1)),
        (rng.standard_cauchy((800, 3)), split_labels),
        (np.round(blob), (np.round(blob[:, 2]) > 0) * 1),
        (np.full((6, 3), 0.1), np.array([0, 0, 0, 1, 1, 2])),
    ]
    rows, expected = [], {}
    for case_id, (points, labels) in enumerate(cases):
        rows += [(case_id, label, *point) for label, point in zip(labels, points)]
        scores = brute_force.silhouette(points, labels)
        expected[case_id, None] = scores.mean()
        expected |= {
            (case_id, label): scores[labels == label].mean() for label in set(labels)
        }
    points_schema = schema(clustering=INT, cluster=INT, x=DOUBLE, y=DOUBLE, z=DOUBLE)

    actual_df = compute_silhouette_scores(
        create_small_df(spark, rows, points_schema), ["x", "y", "z"]
    )

    assert {row[:2]: row[3] for row in collect_rows(actual_df)} == pytest.approx(
        expected, abs=0.005
    )


def test_silhouette_is_null_for_single_segment(spark):
    actual_df = FROZEN_SEGMENTS.separation(
        measures(spark, [(300, 1, 5), (310, 1, 9), (None, 1, 1)])
    )
    assert_same_rows(actual_df, [("all", 2, None), (LOST, 2, None)])


def test_silhouette_of_dispersed_points_is_independent_of_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(2500, 3)) * 10 ** rng.uniform(-2, 4, (2500, 3))
    labels = (points[:, 0] > 1) + 2 * (np.abs(points[:, 1]) > 500)
    points_schema = schema(clustering=INT, cluster=INT, x=DOUBLE, y=DOUBLE, z=DOUBLE)
    points_df = create_small_df(
        spark,
        [(0, label, *point) for label, point in zip(labels, points)],
        points_schema,
    )
    scores = brute_force.silhouette(points, labels)
    expected = {None: scores.mean()} | {
        label: scores[labels == label].mean() for label in range(4)
    }

    actual = collect_rows(compute_silhouette_scores(points_df, ["x", "y", "z"]))
    assert {row[1]: row[3] for row in actual} == pytest.approx(expected, abs=0.005)
    monkeypatch.setattr("tillwise.models.silhouette._CELLS_PER_BLOCK", 100)
    assert_same_rows(compute_silhouette_scores(points_df, ["x", "y", "z"]), actual)


def test_stratified_sample_is_uniform_deterministic_and_keeps_small_segments(spark):
    segment_expr = F.expr(
        "CASE WHEN customer_id < 9000 THEN 'a' WHEN customer_id < 9040 THEN 'b' END"
    )
    customers_df = measures(spark, generate_long_tailed_points(9050)).withColumn(
        "segment", segment_expr
    )
    sample_df = segments.sample_by_segment(customers_df)

    assert_same_rows(segments.sample_by_segment(customers_df.repartition(5)), sample_df)
    large_pdf, small_pdf = (
        pdf for _, pdf in sample_df.toPandas().groupby("segment", dropna=False)
    )
    assert sorted(large_pdf.point) == list(range(1, 501)) and set(large_pdf.weight) == {
        18.0
    }
    assert sorted(small_pdf.point) == list(range(1, 41)) and set(small_pdf.weight) == {
        1.0
    }
    assert (
        np.abs(np.sort(large_pdf.customer_id) / 9000 - np.arange(500) / 500).max()
        < 0.08
    )


def test_silhouette_evaluates_each_input_row_once(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    points_df = spark.range(40).selectExpr(
        "0 clustering", "int(id % 2) cluster", "double(id % 2) x"
    )
    scores_df = compute_silhouette_scores(
        points_df.mapInArrow(count_rows, points_df.schema), ["x"]
    )
    assert_same_rows(
        scores_df.select("customers", "silhouette"), [(20, 1.0), (20, 1.0), (40, 1.0)]
    )
    assert rows_evaluated.value == 40
