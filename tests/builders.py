"""Test data builders. All shops, customers and orders are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tillwise import schemas
from tillwise.operators.cleaning import clean_lines
from tillwise.plans.materialize import create_small_df

HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)

# Cleaning keeps 13 of these lines, including a duplicate and one with a null country, and drops 5.
SMALL_SHOP_CSV = """\
I01,A,,2,2021-01-31 18:00:00,10,1,UK
I01,B,,1,2021-01-31 18:00:00,5,1,UK
I02,A,,1,2021-02-01 09:00:00,10,1,UK
I03,C,,10,2021-06-30 12:00:00,20,1,UK
I04,A,,3,2021-01-10 10:00:00,10,2,UK
I04,A,,3,2021-01-10 10:00:00,10,2,UK
I05,B,,2,2021-01-20 10:00:00,5,3,UK
I06,C,,1,2021-04-01 12:00:00,20,3,UK
I07,B,,8,2021-04-01 12:01:00,5,4,UK
I08,C,,4,2021-02-15 08:00:00,20,5,UK
I09,A,,1,2021-06-28 13:00:00,10,5,UK
I10,B,,1,2021-05-31 12:00:00,5,6,UK
I11,B,,3,2021-06-10 12:00:00,5,7,
I12,A,,1,2021-07-15 09:00:00,10,,UK
C13,A,,-1,2021-03-05 09:00:00,10,1,UK
I14,B,,0,2021-03-06 09:00:00,5,2,UK
I15,B,,1,2021-03-07 09:00:00,0,2,UK
I16,C,,1,2021-03-08 09:00:00,20,8,FR
"""


def day(number: float) -> datetime:
    """Return the timestamp `number` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=number)


def line(
    customer=1, at=day(0), invoice="I1", quantity=1, price=1, country=None, product="P"
):
    """Build an invoice line. The country defaults to null, which is never treated as rare."""
    price = None if price is None else Decimal(str(price))
    return (invoice, product, None, quantity, at, price, customer, country)


def posted(line_id: int, posted_at=day(0), **line_kwargs):
    """Build an invoice feed record."""
    return (line_id, posted_at, *line(**line_kwargs))


def lines(spark, rows):
    return create_small_df(spark, rows, schemas.INVOICE_LINES)


def feed(spark, rows):
    return create_small_df(spark, rows, schemas.INVOICE_FEED)


def transactions(spark, rows):
    return clean_lines(lines(spark, rows))


def build_small_shop(spark):
    """Parse `SMALL_SHOP_CSV` into a DataFrame of typed invoice lines."""
    rows = []
    for csv_line in SMALL_SHOP_CSV.splitlines():
        invoice, product, _, quantity, at, price, customer, country = csv_line.split(
            ","
        )
        customer = int(customer) if customer else None
        at = datetime.fromisoformat(at)
        rows.append(
            line(customer, at, invoice, int(quantity), price, country or None, product)
        )
    return lines(spark, rows)


def measures(spark, points):
    """Build a metrics DataFrame from (recency, frequency, monetary), with customer ids from 0."""
    rows = [
        (
            i,
            None if recency is None else int(recency),
            int(frequency),
            Decimal(f"{monetary:.4f}"),
        )
        for i, (recency, frequency, monetary) in enumerate(points)
    ]
    return create_small_df(spark, rows, schemas.METRICS)


def generate_long_tailed_points(count: int, seed: int = 0) -> np.ndarray:
    """Generate realistic RFM metrics with many ties, a long tail and one extreme outlier."""
    rng = np.random.default_rng(seed)
    frequency = rng.geometric(0.3, count)
    spend = np.round(frequency * rng.lognormal(4, 1, count))
    points = np.column_stack(
        [1 + rng.integers(0, 365, count) // frequency, frequency, spend]
    )
    points[0] = (1, 400, 500_000)
    return points


def write_synthetic_shop(spark, output_dir: Path, n_customers: int = 1800) -> None:
    """Write a one-year extract, its CSV export archive, and a feed covering the next 100 days.

    Each customer purchases at their own rate until they churn. Customer 0 is a reseller. Some lines
    are duplicated or contain nulls. Customer -1 has no invoice date and -2 has no invoice number.
    """
    rng, sales = np.random.default_rng(11), []
    for customer in range(n_customers):
        order_day, mean_interval = rng.uniform(0, 440), rng.lognormal(3.8, 0.9)
        churn_day = min(order_day + rng.exponential(300), 465)
        if customer == 0:
            order_day, mean_interval, churn_day = 0, 0.5, 465
        while order_day < churn_day:
            for product in rng.integers(1, 60, rng.integers(1, 6)):
                item = (rng.integers(1, 9), product, "UK", f"P{product}")
                sales.append(
                    (order_day, line(customer, day(order_day), f"I{order_day}", *item))
                )
            order_day += rng.exponential(mean_interval)

    edge_cases = [
        line(None),
        line(1, quantity=-3),
        line(2, price=None),
        line(3, country="Typo"),
    ]
    edge_cases += [
        line(-1, None),
        line(-2, invoice=None, product=None),
        line(4, None),
        line(5, day(-200)),
    ]
    extract = [sale for order_day, sale in sales if order_day < 365] + edge_cases
    incremental_sales = [
        sale for order_day, sale in sales if order_day >= 365
    ] + edge_cases
    feed_rows = [(i, day(465), *sale) for i, sale in enumerate(incremental_sales)]
    csv_lines = [",".join(map(_to_csv_field, sale)) for sale in extract] + [
        HEADER,
        None,
        "cut,off",
    ]
    archive = [(i, f"desk{i % 3}.csv", text) for i, text in enumerate(csv_lines)]
    tables = {
        "invoice_lines": lines(spark, extract + extract[::40]),
        "invoice_feed": feed(spark, feed_rows + feed_rows[::20]),
        "invoice_exports": create_small_df(spark, archive, schemas.EXPORT_ARCHIVE),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")


def _to_csv_field(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", "seconds")
    return "" if value is None else str(value)
