"""End-to-end query tests on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import day, feed, line, lines, posted
from tests.compare import assert_same_rows
from tillwise.operators.segments import AT_RISK, PROMISING
from tillwise.queries.catalog import all_queries
from tillwise.sources.results import ResultStore

JAN, FEB, APR, MAY = (date(2024, month, 1) for month in (1, 2, 4, 5))

# Customers 1 and 2 tie on every metric and put the UK exactly at the ten-line minimum. Customers 3
# and 5 have recencies of 91 and 90 days. Customer 6 has a null date; 8 has only misspelt countries.
EXTRACT = [
    *[
        line(customer, day(0), f"{customer}-{n}", price=200, country="UK")
        for customer in (1, 2)
        for n in range(5)
    ],
    line(3, day(31), "C", price=30),
    line(4, day(0), "D", price=10),
    line(4, day(121), "E", price=20),
    line(5, day(32), None, price=40),
    line(6, None, "F", price=100),
    line(7, day(100), "G", price=5),
    *[line(8, country=spelling) for spelling in ("uk", " ÚK", "Elsewhere")],
]
# Only customers 1 and 4 buy in the 90 days after day 121.
FEED = [
    *[posted(1, customer=1, at=day(211), price=8)] * 2,
    posted(2, customer=2, at=day(211) + timedelta.resolution),
    posted(3, customer=3, at=day(121)),
    posted(4, customer=4, at=day(130), price=4),
    posted(5, customer=5, at=None),
]

EXPECTED = {
    "country_month_kpis": [
        ("country_month", "UK", JAN, 2, 10, 2000.0, 200.0),
        ("country", "UK", None, 2, 10, 2000.0, 200.0),
        ("month", None, JAN, 3, 11, 2010.0, 2010 / 11),
        ("month", None, FEB, 2, 1, 70.0, 30.0),
        ("month", None, APR, 1, 1, 5.0, 5.0),
        ("month", None, MAY, 1, 1, 20.0, 20.0),
        ("all", None, None, 7, 15, 2205.0, 2165 / 15),
    ],
    "revenue_concentration": [
        (15, 1, 1000.0, 1000.0, 1000 / 2205),
        (29, 1, 1000.0, 1000.0, 2000 / 2205),
        (43, 1, 100.0, 100.0, 2100 / 2205),
        (58, 1, 40.0, 40.0, 2140 / 2205),
        (72, 1, 30.0, 30.0, 2170 / 2205),
        (86, 1, 30.0, 30.0, 2200 / 2205),
        (100, 1, 5.0, 5.0, 1.0),
    ],
    "cohort_revenue": [
        ("2024-01", 0, 3, 2010.0, 670.0),
        *[("2024-01", period, 3, 0.0, 670.0) for period in (1, 2, 3)],
        ("2024-01", 4, 3, 20.0, 2030 / 3),
        ("2024-02", 0, 2, 70.0, 35.0),
        *[("2024-02", period, 2, 0.0, 35.0) for period in (1, 2, 3)],
        ("2024-04", 0, 1, 5.0, 5.0),
        ("2024-04", 1, 1, 0.0, 5.0),
    ],
    "rfm_code_summary": [
        ("255", 2, 2000.0, 122.0, 5.0, 1000.0, 2000 / 2105),
        ("311", 1, 30.0, 91.0, 1.0, 30.0, 30 / 2105),
        ("413", 1, 40.0, 90.0, 0.0, 40.0, 40 / 2105),
        ("531", 1, 5.0, 22.0, 1.0, 5.0, 5 / 2105),
        ("541", 1, 30.0, 1.0, 2.0, 30.0, 30 / 2105),
    ],
    "segment_migration": [
        (JAN, "New", PROMISING, 3, 2010.0),
        (FEB, "New", PROMISING, 2, 70.0),
        (FEB, PROMISING, PROMISING, 3, 2010.0),
        (APR, "New", PROMISING, 1, 5.0),
        (APR, PROMISING, AT_RISK, 2, 2000.0),
        (APR, PROMISING, PROMISING, 3, 80.0),
        (MAY, AT_RISK, AT_RISK, 2, 2000.0),
        (MAY, PROMISING, PROMISING, 4, 105.0),
    ],
    "segment_outcomes": [
        (AT_RISK, 2, 1, 0.5, 8.0, 4.0),
        (PROMISING, 4, 1, 0.25, 4.0, 1.0),
    ],
    "win_back_list": [(1, 122, 5, 1000.0, 1, 0.5), (2, 122, 5, 1000.0, 2, 1.0)],
    "churn_rate_breakdown": [
        ("country", "UK", 2, 2, 1.0, 2000.0),
        ("cohort_month", "2024-01", 3, 2, 2 / 3, 2000.0),
        ("cohort_month", "2024-02", 2, 1, 0.5, 30.0),
        ("cohort_month", "2024-04", 1, 0, 0.0, 0.0),
        ("segment", AT_RISK, 2, 2, 1.0, 2000.0),
        ("segment", PROMISING, 4, 1, 0.25, 30.0),
        ("f_score", "1", 2, 1, 0.5, 30.0),
        ("f_score", "3", 1, 0, 0.0, 0.0),
        ("f_score", "4", 1, 0, 0.0, 0.0),
        ("f_score", "5", 2, 2, 1.0, 2000.0),
        ("m_score", "1", 3, 1, 1 / 3, 30.0),
        ("m_score", "3", 1, 0, 0.0, 0.0),
        ("m_score", "5", 2, 2, 1.0, 2000.0),
    ],
    "churn_cutoff_sweep": [
        (1, 5, 5 / 6, 1, 1.0, 0.5),
        (22, 4, 4 / 6, 1, 0.75, 0.5),
        (90, 3, 3 / 6, 1, 0.5, 0.5),
        (91, 2, 2 / 6, 1, 0.25, 0.5),
        (122, 0, 0.0, 0, 0.0, 0.0),
    ],
    "churn_feature_auc": [
        ("r_score", 3, 3, 1.0),
        ("f_score", 3, 3, 2.5 / 9),
        ("m_score", 3, 3, 2 / 9),
        ("line_count", 3, 3, 1.5 / 9),
        ("avg_line_value", 3, 3, 1 / 9),
        ("unique_products", 3, 3, 0.5),
    ],
    "monthly_churn_trend": [
        (JAN, 3, 0, 0.0, 0, 0),
        (FEB, 5, 0, 0.0, 0, 0),
        (APR, 6, 3, 0.5, 3, 0),
        (MAY, 6, 3, 0.5, 1, 1),
    ],
    "country_spelling_audit": [("uk", "UK", 1, True), (" ÚK", "UK", 1, True)],
}


def _run_query(spark, name, input_dir, **tables):
    for table_name, data in tables.items():
        arrow_table = pa.table(data) if isinstance(data, dict) else data.toArrow()
        pq.write_table(arrow_table, input_dir / f"{table_name}.parquet")
    return all_queries()[name](spark, str(input_dir))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, tmp_path, name):
    tables = {"invoice_lines": lines(spark, EXTRACT), "invoice_feed": feed(spark, FEED)}
    assert_same_rows(_run_query(spark, name, tmp_path, **tables), EXPECTED[name])


def test_retention_trend_flags_only_strict_declines_in_complete_months(spark, tmp_path):
    purchases = [(1, 0), (1, 31), (1, 60), (1, 121), (2, 30), (3, 31), (3, 60), (4, 59)]
    df = lines(
        spark,
        [
            *[line(customer, day(offset)) for customer, offset in purchases],
            line(5, None),
        ],
    )
    expected = [
        ("2024-01", 1, 1, 2, 50.0, None, None),
        ("2024-01", 2, 1, 2, 50.0, None, None),
        ("2024-01", 3, 0, 2, 0.0, None, None),
        ("2024-02", 1, 1, 2, 50.0, 50.0, False),
        ("2024-02", 2, 0, 2, 0.0, 50.0, True),
    ]
    assert_same_rows(
        _run_query(spark, "cohort_retention_trend", tmp_path, invoice_lines=df),
        expected,
    )


def test_rfm_from_events_ties_equal_spend_despite_float_error(spark, tmp_path):
    events = {
        "event_id": [1, 1, 2, 3, 4, 5],
        "ts": [day(0), day(1), day(2), None, day(9), day(9)],
        "user_id": [1, 1, 2, 3, None, 1],
        "event_type": ["purchase"] * 5 + ["view"],
        "value": [0.1, 0.2, 0.3, 7.0, 1.0, 1.0],
    }
    expected = [
        (1, 2, 1, 0.3, 1, 1, 1, "111"),
        (2, 1, 1, 0.3, 5, 3, 1, "531"),
        (3, None, 1, 7.0, None, 5, 5, None),
    ]
    assert_same_rows(
        _run_query(spark, "rfm_scores_from_events", tmp_path, events=events), expected
    )


def test_rfm_from_orders_excludes_unmatched_and_invalid_lines(spark, tmp_path):
    # (order, part, quantity). Nation 1 has exactly ten valid lines; nation 2 has one.
    items = [(1, 1, 1.0)] * 4 + [(2, 1, 2.0), (3, 1, 2.0)] + [(4, 1, 3.0)] * 4
    items += [(5, 1, 1.0), (9, 1, 1.0), (1, 9, 1.0), (1, 1, None), (1, 1, 0.00004)]
    tables = {
        "lineitem": dict(zip(["l_orderkey", "l_partkey", "l_quantity"], zip(*items))),
        "orders": {
            "o_orderkey": [1, 2, 3, 4, 5],
            "o_custkey": [1, 2, 2, 3, 4],
            "o_orderdate": [day(0), day(1), day(5), None, day(9)],
        },
        "part": {"p_partkey": [1], "p_retailprice": [2.5]},
        "customer": {"c_custkey": [1, 2, 3, 4], "c_nationkey": [1, 1, 1, 2]},
        "nation": {"n_nationkey": [1, 2], "n_name": ["Home", "Away"]},
    }
    expected = [
        (1, 6, 1, 10.0, 1, 1, 1, "111"),
        (2, 1, 2, 10.0, 5, 5, 1, "551"),
        (3, None, 1, 30.0, None, 3, 5, None),
    ]
    assert_same_rows(
        _run_query(spark, "rfm_scores_from_orders", tmp_path, **tables), expected
    )


@pytest.mark.parametrize("name", ["churn_features", "customer_profile"])
def test_customer_query_scans_invoice_lines_twice(spark, tmp_path, monkeypatch, name):
    df_class, scan_counts = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def record_scan_count(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        scan_counts.append(plan.count("FileScan"))

    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: record_scan_count(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(ResultStore, "publish", lambda _store, _table, df: df)
    record_scan_count(
        _run_query(spark, name, tmp_path, invoice_lines=lines(spark, EXTRACT))
    )
    assert scan_counts == [1, 1, 0]
