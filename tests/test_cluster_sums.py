"""Tests for the per-cluster sums of one k-means iteration against per-point assignment in SQL."""

import pytest
from pyspark.sql import functions as F

from tests.builders import generate_long_tailed_points, measures
from tillwise.models import kmeans
from tillwise.models.cluster_sums import cluster_sums
from tillwise.models.scaler import Scaler
from tillwise.schemas import DIMENSIONS

SCALER = Scaler((100.0, 5.0, 1500.0))
# The second candidate has a duplicate centroid, so every point is tied between its two clusters.
CANDIDATE_CENTROIDS = [
    ((10.0, 9.0, 900.0), (200.0, 1.0, 50.0), (60.0, 3.0, 1.0)),
    ((1.0, 1.0, 1.0),) * 2,
]


@pytest.mark.parametrize(
    "amount",
    [
        "CAST(monetary AS decimal(12, 4)) * 1000000000000000000001 + 0.0001",
        "CAST(monetary - 400.0001 AS decimal(14, 4))",
        "frequency * 10000000001",
        "double(monetary) / 4",
    ],
)
def test_sums_are_exact_and_ties_resolve_to_lowest_cluster_id(spark, amount):
    cast_exprs = [f"double({name}) AS {name}" for name in DIMENSIONS]
    points_df = measures(spark, generate_long_tailed_points(500)).selectExpr(
        *cast_exprs, f"{amount} AS amount"
    )
    by_cluster = kmeans.assign_each(points_df, SCALER, CANDIDATE_CENTROIDS).groupBy(
        "candidate", "cluster"
    )
    expected_df = by_cluster.agg(
        F.count("*"), F.sum(F.array_min("distances")), F.sum("amount")
    )
    result_df = cluster_sums(points_df, SCALER.scales, CANDIDATE_CENTROIDS, ["amount"])
    assert sorted(map(tuple, result_df.collect())) == [
        (*leading_fields, pytest.approx(inertia), total)
        for *leading_fields, inertia, total in sorted(expected_df.collect())
    ]


def test_refit_does_not_explode_rows_per_candidate(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "assign_each", lambda *_: pytest.fail("The rows were multiplied.")
    )
    customers_df = measures(spark, [(10, 8, 800), (20, 10, 1000), (200, 1, 50)])
    result = kmeans.refit(customers_df, SCALER, CANDIDATE_CENTROIDS[0][:2])
    assert (result.centres, result.sizes) == (((15, 9, 900), (200, 1, 50)), (2, 1))
