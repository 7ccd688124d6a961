"""UTC date functions on epoch seconds.

Dates are derived from epoch days rather than timestamps, so the session time zone has no effect.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweir.functions.columns import ColumnOrName, as_column

DAY_SECONDS = 86_400


def utc_day(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_seconds) / DAY_SECONDS).cast("int")
    )


def month_start(epoch_seconds: ColumnOrName) -> Column:
    """Return the first day of the UTC month containing ``epoch_seconds``."""
    return F.trunc(utc_day(epoch_seconds), "month")


def format_month(date: ColumnOrName) -> Column:
    """Format a date as a month label, e.g. ``01 2018``."""
    return F.date_format(date, "MM yyyy")


def format_month_short(date: ColumnOrName) -> Column:
    """Format a date as a short month label, e.g. ``01 18``. Labels repeat every century."""
    return F.date_format(date, "MM yy")


def month_label(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as a UTC month label, e.g. ``01 2018``."""
    return format_month(month_start(epoch_seconds))


def month_label_short(epoch_seconds: ColumnOrName) -> Column:
    """Format epoch seconds as a short UTC month label, e.g. ``01 18``."""
    return format_month_short(month_start(epoch_seconds))


def months_apart(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
