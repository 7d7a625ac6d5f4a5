"""Test return-to-sale matching against a reference LIFO stack per customer and product."""

import random
from collections import Counter, defaultdict

from tests.builders import day, line, lines
from tests.compare import assert_same_rows
from tests.tasks import recorded_tasks, write_synthetic_lines
from tillwise.operators.returns import match_returns


def _brute_force_match_returns(rows):
    sold = Counter()
    returned = Counter()
    unmatched = Counter()
    stacks = defaultdict(list)

    def get_sort_key(row):
        invoice, _, _, quantity, ts, price, _, _ = row
        return (ts or day(0), quantity < 0, invoice is not None, invoice or "", price)

    for invoice, product, _, quantity, ts, price, customer, _ in sorted(
        rows, key=get_sort_key
    ):
        stack = stacks[customer, product] if product and ts else []
        sale = (customer, product, ts, invoice, price)
        sold[sale] += max(quantity, 0)
        stack += [sale] * quantity
        for _ in range(-quantity):
            if stack:
                returned[stack.pop()] += 1
            else:
                unmatched[customer, product] += 1
    net_sales = [
        (*sale, qty, returned[sale], (qty - returned[sale]) * sale[4])
        for sale, qty in (+sold).items()
    ]
    return net_sales, [(*key, qty) for key, qty in unmatched.items()]


def test_return_matches_latest_prior_sale(spark):
    rows = [line(at=day(1), quantity=5, price=2), line(at=day(2), quantity=3)]
    rows += [
        line(at=day(2), quantity=-4),
        line(at=day(0), quantity=-7),
        line(at=day(3)),
    ]
    rows += [
        line(at=day(2), quantity=9, country="Typo"),
        line(at=day(4), quantity=-1, price=0),
    ]
    result = match_returns(lines(spark, rows))
    actual_df = result.net_sales.select(
        "invoice_ts", "quantity", "returned_quantity", "net_total"
    )
    assert_same_rows(
        actual_df, [(day(1), 5, 1, 8), (day(2), 3, 3, 0), (day(3), 1, 0, 1)]
    )
    assert_same_rows(result.unmatched, [(1, "P", 7)])


def test_skewed_key_is_matched_across_range_partitions(spark, like_a_cluster):
    rng = random.Random(1)
    rows = [
        line(
            rng.choice([1] * 12 + [0, 2]),
            rng.choice([None, *map(day, range(40))]),
            rng.choice([None, "", "A", "b", "É"]),
            rng.choice([1, 2, 3, 5, -1, -2, -6]),
            rng.choice([1, 2]),
            product=rng.choice(["P"] * 12 + ["Q", None]),
        )
        for _ in range(1500)
    ]
    rows += [line(1, day(38), quantity=-250), line(1, day(2), quantity=-150)]
    result = match_returns(lines(spark, rows))
    expected = _brute_force_match_returns(rows)
    for actual_df, expected_rows in zip(result, expected):
        assert_same_rows(actual_df, expected_rows)


def test_lines_of_non_skewed_keys_are_shuffled_once(spark, tmp_path):
    returns_df = lines(spark, [line(7, day(1), quantity=-3, product="57")])
    lines_df = write_synthetic_lines(spark, tmp_path / "lines").union(returns_df)
    with recorded_tasks(spark) as tasks:
        result = match_returns(lines_df)
        counts_df = result.net_sales.groupBy("returned_quantity").count()
        assert_same_rows(counts_df, [(0, 23_999), (2, 1)])
        assert_same_rows(result.unmatched, [(7, "57", 1)])
    assert sum(task.rows_shuffled for task in tasks) < 1.2 * 24_000


def test_empty_input_produces_empty_results(spark):
    assert [df.count() for df in match_returns(lines(spark, []))] == [0, 0]
