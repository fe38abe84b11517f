"""Calendar month expressions. Jobs group by the month's start date and format it only after aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MONTH_PARTITION = "none"


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_key(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def month_partition(date: Column | str) -> Column:
    """Return a date's partition value: its :func:`month_key`, or ``NULL_MONTH_PARTITION`` for null."""
    return F.coalesce(month_key(date), F.lit(NULL_MONTH_PARTITION))


def month_index(date: Column | str) -> Column:
    """Return a sequential month number, for range frames and month differences across year boundaries."""
    return F.year(date) * 12 + F.month(date)
