"""Calendar-month arithmetic and ranges."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.columns import ColumnOrName, as_column


def month_start(date: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months between two dates, ignoring days: 31 January to 1 February is 1."""
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def inclusive_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the integers or dates from ``start`` to ``end`` inclusive, or null if ``end < start``.

    ``sequence`` alone would return a descending range in that case.
    """
    return F.when(as_column(start) <= as_column(end), F.sequence(start, end))
