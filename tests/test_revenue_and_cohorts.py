"""Tests for revenue reports, sketch-based estimates and cohort retention."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import day, line, build_small_shop, transactions
from tests.compare import assert_same_rows, collect_rows
from tillwise.operators import cohorts, revenue
from tillwise.operators.cleaning import clean_lines
from tillwise.plans import joins


@pytest.fixture(scope="module")
def shop(spark):
    return clean_lines(build_small_shop(spark))


def test_overview_for_small_shop(shop):
    expected = (7, 475, 11, 475 / 11, date(2021, 1, 10), date(2021, 6, 30))
    assert_same_rows(revenue.overview(shop), [expected])
    assert_same_rows(revenue.top_countries(shop), [(1, "UK", 460)])


def test_overview_handles_multi_customer_invoice_and_null_invoice_id(spark):
    rows = [line(1, price=2), line(2, price=4), line(2, invoice=None, price=10)]
    assert revenue.overview(transactions(spark, rows)).first()[:4] == (2, 16, 1, 6.0)


def test_reports_handle_empty_input(spark):
    empty_df = transactions(spark, [])
    assert_same_rows(revenue.overview(empty_df), [(0, 0, 0, None, None, None)])
    assert_same_rows(
        revenue.order_value_quantiles(empty_df), [("all", 0, None, None, None, None)]
    )
    assert revenue.monthly_revenue(empty_df).count() == 0
    assert revenue.estimate_active_customers(empty_df).count() == 0


def test_month_without_sales_has_zero_revenue(shop):
    expected = [
        (date(2021, i + 1, 1), amount)
        for i, amount in enumerate([95, 90, 0, 60, 5, 225])
    ]
    assert_same_rows(revenue.monthly_revenue(shop), expected)


def test_active_customer_estimates_are_close_to_exact_counts(spark):
    rng = np.random.default_rng(3)
    purchases = list(
        zip(rng.integers(0, 30_000, 50_000), rng.integers(0, 40, 50_000).tolist())
    )
    purchases += [(1, 200), (1, 200)]
    rows = [line(customer, day(offset + 0.5)) for customer, offset in purchases] + [
        line(at=None)
    ]
    customers_by_date = defaultdict(set)
    for customer, offset in purchases:
        customers_by_date[day(offset).date()].add(customer)

    actual = sorted(
        collect_rows(revenue.estimate_active_customers(transactions(spark, rows)))
    )

    assert [row[0] for row in actual] == [day(offset).date() for offset in range(201)]
    for end_date, *estimates in actual:
        for window_days, estimate in zip((1, 30, 90), estimates):
            active = set().union(
                *[
                    customers_by_date[end_date - timedelta(days=lag)]
                    for lag in range(window_days)
                ]
            )
            assert estimate == pytest.approx(len(active), rel=0.05)


def test_order_value_quantiles_are_within_rank_error(spark):
    num_orders = 30_000
    values = np.random.default_rng(4).permutation(num_orders) + 1
    rows = [line(invoice=f"I{value}", price=value) for value in values]
    rows += [
        line(at=None, invoice="undated", price=num_orders + 1),
        line(invoice=None, price=10**9),
    ]

    actual = sorted(
        collect_rows(revenue.order_value_quantiles(transactions(spark, rows)))
    )

    assert [row[:2] for row in actual] == [
        ("2024-01", num_orders),
        ("all", num_orders + 1),
    ]
    for _, orders, mean, *quantiles in actual:
        assert mean == (orders + 1) / 2
        assert quantiles == pytest.approx(
            [q * orders for q in (0.5, 0.9, 0.99)], abs=orders / 1000
        )


def test_retention_matrix_for_small_shop(shop):
    retention_df = cohorts.retention(cohorts.count_active_customers(shop))
    matrix_df = cohorts.to_matrix(retention_df, range(6))
    expected = [
        ("2021-01", 100.0, 33.3, None, 33.3, None, 33.3),
        ("2021-02", 100.0, None, None, None, 100.0, None),
        *[(month, 100.0, *[None] * 5) for month in ("2021-04", "2021-05", "2021-06")],
    ]
    assert_same_rows(matrix_df, expected)
    assert_same_rows(
        cohorts.from_matrix(matrix_df), retention_df.drop("active", "cohort_size")
    )


def test_retention_rounds_half_to_even_and_spans_year_boundary(spark):
    rows = [line(customer, day(-0.001)) for customer in range(16)] + [
        line(0, day(0))
    ] * 2
    retention_df = cohorts.retention(
        cohorts.count_active_customers(transactions(spark, [*rows, line(99, None)]))
    )
    assert_same_rows(
        retention_df, [("2023-12", 0, 16, 16, 100.0), ("2023-12", 1, 1, 16, 6.2)]
    )


def test_cohort_columns_are_added_when_customers_exceed_broadcast_limit(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    rows = [
        line(1, day(-1)),
        line(1, day(35)),
        line(1, None),
        line(2, None),
        line(3, day(0)),
    ]
    enriched_df = cohorts.with_cohort_columns(transactions(spark, rows))
    expected = [
        (1, "2023-12", "2023-12", 0),
        (1, "2024-02", "2023-12", 2),
        (1, None, "2023-12", None),
        (2, None, None, None),
        (3, "2024-01", "2024-01", 0),
    ]
    actual_df = enriched_df.select(
        "customer_id", "invoice_month", "cohort_month", "period"
    )
    assert_same_rows(actual_df, expected)


def test_customers_lapse_in_month_without_sales_and_reactivate_later(spark):
    rows = [
        line(1, day(0)),
        line(1, day(31)),
        line(2, day(31)),
        line(2, day(95), price=5),
    ]
    expected = [
        (date(2024, 1, 1), 1, 1, 0, 0, 0, 1, 0),
        (date(2024, 2, 1), 2, 1, 1, 0, 0, 1, 1),
        (date(2024, 3, 1), 0, 0, 0, 0, 2, 0, 0),
        (date(2024, 4, 1), 1, 0, 0, 1, 0, 0, 5),
    ]
    assert_same_rows(cohorts.growth_accounting(transactions(spark, rows)), expected)
