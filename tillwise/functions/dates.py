"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.schemas import TIMESTAMP


def timestamp_literal(moment: datetime | None) -> Column:
    """Return a timezone-naive literal; `F.lit` would interpret `moment` in the local time zone."""
    return F.lit(moment.isoformat() if moment else None).cast(TIMESTAMP)


def days(num_days: int) -> Column:
    """Return an interval of `num_days` 24-hour days."""
    return F.make_dt_interval(F.lit(num_days))


def interval_since_epoch(moment: Column) -> Column:
    """Return the interval from the Unix epoch to `moment`."""
    return moment - timestamp_literal(datetime(1970, 1, 1))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count elapsed full 24-hour days, unlike `datediff`, which counts date boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(moment), "month")


def month_label(moment: Column | str) -> Column:
    """Format the month as a `yyyy-MM` string, such as 2024-03."""
    return F.date_format(F.to_date(moment), "yyyy-MM")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months; for example, 31 January to 1 February is 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
