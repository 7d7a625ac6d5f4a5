"""Tests for RFM metrics, quintile scores and monthly history."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    day,
    line,
    lines,
    generate_long_tailed_points,
    measures,
    build_small_shop,
    transactions,
)
from tests.compare import assert_same_rows
from tillwise.operators import campaigns, history, quintiles, rfm
from tillwise.operators.cleaning import clean_lines
from tillwise.schemas import DIMENSIONS

SCORE_COLUMNS = ["r_score", "f_score", "m_score"]


def _to_sorted_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values("customer_id", ignore_index=True)


def test_scores_for_small_shop(spark):
    rfm_df = rfm.build_rfm_table(clean_lines(build_small_shop(spark))).drop(
        *SCORE_COLUMNS
    )
    expected = [
        (1, 1, 3, 235, "555"),
        (2, 172, 1, 60, "114"),
        (3, 91, 2, 30, "142"),
        (4, 90, 1, 40, "213"),
        (5, 2, 2, 90, "555"),
        (6, 31, 1, 5, "321"),
        (7, 21, 1, 15, "431"),
    ]
    assert_same_rows(rfm_df, expected)


def test_recency_counts_24_hour_periods_across_dst_transition(spark):
    latest_ts = datetime(2024, 3, 11, 2, 30)
    prev_day_ts = latest_ts - timedelta(days=1)
    rows = [
        line(1, latest_ts),
        line(2, prev_day_ts),
        line(3, prev_day_ts + timedelta.resolution),
    ]
    actual_df = rfm.compute_customer_metrics(transactions(spark, rows)).select(
        "customer_id", "recency"
    )
    assert_same_rows(actual_df, [(1, 1), (2, 2), (3, 1)])


@pytest.mark.parametrize("count", [7, 23, 504])
def test_scores_match_pandas_qcut(spark, like_a_cluster, count):
    points = generate_long_tailed_points(count)
    actual_pdf = _to_sorted_pandas(quintiles.score_customers(measures(spark, points)))
    recency, frequency, monetary = (pd.Series(values) for values in points.T)
    frequency_rank = frequency.rank(method="first")

    assert actual_pdf.r_score.tolist() == (5 - pd.qcut(recency, 5, False)).tolist()
    assert (
        actual_pdf.f_score.tolist() == (1 + pd.qcut(frequency_rank, 5, False)).tolist()
    )
    assert actual_pdf.m_score.tolist() == (1 + pd.qcut(monetary, 5, False)).tolist()


@pytest.mark.parametrize(
    "score", [quintiles.score_customers, quintiles.score_customers_approximately]
)
@pytest.mark.parametrize(
    ("points", "codes"),
    [
        ([], []),
        ([(9, 1, 5)], ["511"]),
        ([(9, 1, 5)] * 3, ["511", "531", "551"]),
        ([(None, 0, 5), (None, 1, 6)], [None, None]),
        ([(None, 9, 9), (1, 2, 2), (5, 1, 1)], [None, "533", "111"]),
    ],
)
def test_scoring_handles_small_inputs_ties_and_null_recency(
    spark, score, points, codes
):
    assert _to_sorted_pandas(score(measures(spark, points))).rfm_code.tolist() == codes


def test_approximate_scores_differ_only_near_quintile_boundaries(spark):
    count = 60_000
    # IDs too large to distinguish at double precision, plus one outlier.
    large_id_expr = F.expr(
        f"if(customer_id = 5, {1 - 2**63}, {9 * 10**18} + customer_id)"
    )
    customers_df = measures(spark, generate_long_tailed_points(count)).withColumn(
        "customer_id", large_id_expr
    )
    actual_pdf = _to_sorted_pandas(
        quintiles.score_customers_approximately(customers_df)
    )

    def to_quintile(rank):
        return np.clip(np.ceil(5 * (rank - 1) / (count - 1)), 1, 5)

    for bucket, rank in [
        (6 - actual_pdf.r_score, actual_pdf.recency.rank(method="min")),
        (actual_pdf.f_score, actual_pdf.frequency.rank(method="first")),
        (actual_pdf.m_score, actual_pdf.monetary.astype(float).rank(method="min")),
    ]:
        assert bucket.between(
            to_quintile(rank - count / 1000), to_quintile(rank + count / 1000)
        ).all()


@pytest.mark.parametrize("far", [10**12, 10**16, 9 * 10**18])
def test_frequency_ties_break_by_id_across_distant_id_ranges(spark, far):
    id_expr = F.expr(
        f"if(customer_id < 3000, customer_id - {far}, customer_id + {far})"
    )
    customers_df = measures(spark, [(1, 1, 1)] * 5000).withColumn(
        "customer_id", id_expr
    )
    exact = np.clip(np.ceil(5 * np.arange(5000) / 4999), 1, 5)
    assert (
        _to_sorted_pandas(quintiles.score_customers(customers_df)).f_score == exact
    ).all()
    approx = _to_sorted_pandas(
        quintiles.score_customers_approximately(customers_df)
    ).f_score
    assert (
        np.abs(approx.searchsorted(range(1, 6)) - exact.searchsorted(range(1, 6))).max()
        <= 6
    )


def test_quintile_edges_match_interpolated_quantiles(spark, like_a_cluster):
    points = generate_long_tailed_points(48)
    expected = [
        (dimension, edge, float(np.quantile(values, edge / 5)))
        for dimension, values in zip(DIMENSIONS, points.T)
        for edge in range(6)
    ]
    assert_same_rows(
        quintiles.compute_quintile_edges(measures(spark, points)), expected
    )


def test_history_skips_inactive_months_and_counts_cross_month_invoice_once(spark):
    rows = [
        line(1, day(30), "A"),
        line(1, day(31), "A"),
        line(2, day(130), "B"),
        line(2, None),
    ]
    expected = [
        (date(2024, 1, 1), 1, 1, 1, 1),
        (date(2024, 2, 1), 1, 1, 1, 2),
        (date(2024, 5, 1), 1, 100, 1, 2),
        (date(2024, 5, 1), 2, 1, 1, 1),
    ]
    assert_same_rows(
        history.compute_monthly_metrics(transactions(spark, rows)), expected
    )


def test_lapsing_customers_have_recency_between_reorder_gap_and_churn_cutoff(spark):
    points = [(30, 1, 9), (31, 1, 5), (90, 1, 7), (91, 1, 9), (None, 1, 9), (60, 1, 7)]
    lapsing_df = campaigns.find_lapsing_high_spenders(
        measures(spark, points).withColumn("m_score", F.lit(5))
    )
    actual_df = lapsing_df.select("customer_id", "days_to_churn", "priority")
    assert_same_rows(actual_df, [(2, 1, 1), (5, 31, 2), (1, 60, 3)])


def test_attributes_break_ties_lexicographically_and_treat_null_timestamps_as_oldest(
    spark,
):
    rows = [
        line(1, None, country="A", product="Z", price=2),
        line(1, day(1), country="C", product="b"),
        line(1, day(1), country="B", product="b"),
        line(1, day(40), product=None, price=9),
        line(2, None, product=None),
    ]
    cleaned_df = clean_lines(lines(spark, rows), min_country_lines=1)
    profiles_df = campaigns.compute_metrics_with_attributes(cleaned_df)
    actual_df = profiles_df.select(
        "customer_id", "cohort_month", "country", "top_product"
    )
    assert_same_rows(actual_df, [(1, "2024-01", "B", "Z"), (2, None, None, None)])
