"""Date and time expressions. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, sequence, trunc, weekday, when

from pricewarden.functions.numeric import ColumnOrName, to_column


def month_start(timestamp: ColumnOrName) -> Column:
    return trunc(to_column(timestamp).cast("date"), "month")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour without ``date_trunc``'s time zone conversion."""
    midnight = to_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive; null if ``sequence`` would descend."""
    return when(to_column(start) <= to_column(end), sequence(start, end))


def is_weekday(day: ColumnOrName) -> Column:
    return weekday(day) < 5
