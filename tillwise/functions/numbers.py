"""Numeric helpers for sums, ratios, rounding and deterministic random numbers."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import MONEY


def as_double(value: Column | str) -> Column:
    """Cast a column, given as an expression or by name, to double."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0.

    Casts first because dividing high-precision decimals would keep only six decimal places.
    """
    return F.try_divide(as_double(numerator), as_double(denominator))


def clamped_mean(value: Column | str) -> Column:
    """Return the mean clamped to [min, max]; `avg` of doubles can be inexact even for constants."""
    return F.least(F.max(value), F.greatest(F.min(value), F.avg(value)))


def divide_money(total: Column, count: Column) -> Column:
    """Divide a monetary amount by a count, returning a double, or null if the count is 0.

    The amount is scaled to integer ten-thousandths, which a double represents exactly. Only the
    division then loses precision, so mathematically equal means compare equal.
    """
    factor = F.lit(10**MONEY.scale)
    return F.coalesce(
        ratio(F.try_multiply(total, factor), count * factor), ratio(total, count)
    )


def mean_money(amount: Column | str) -> Column:
    """Return the mean of a monetary column as a double."""
    return divide_money(F.sum(amount), F.count(amount))


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to `decimals` places by scaling, rounding half to even, and scaling back."""
    factor = float(10**decimals)
    return F.rint(value * factor) / factor


def log_bucket(value: Column | str) -> Column:
    """Return a log-scale bucket index, non-decreasing in `value`. Each bucket spans about 1%."""
    number = as_double(value)
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * 128)


def allocate_proportionally(sizes: Mapping, total: int) -> dict:
    """Allocate `total` across groups in proportion to size, using the largest remainder method."""
    quotas = {
        group: Fraction(total * size, sum(sizes.values()))
        for group, size in sizes.items()
    }
    allocations = {group: math.floor(quota) for group, quota in quotas.items()}
    by_remainder = sorted(
        quotas, key=lambda group: (allocations[group] - quotas[group], group)
    )
    for group in by_remainder[: total - sum(allocations.values())]:
        allocations[group] += 1
    return allocations


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on `key` and `seed`.

    Unlike `rand`, the result is unaffected by partitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)
