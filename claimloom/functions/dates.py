"""Date functions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date: Column | str) -> Column:
    """Format a date as a yyyyMM string."""
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def extract_year(year_month_col: Column | str) -> Column:
    """Extract the year from a yyyyMM string as an integer."""
    return F.substring(year_month_col, 1, 4).cast("int")


def calendar_month_diff(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
