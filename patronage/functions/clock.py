"""Wall-clock date and time arithmetic, independent of the session time zone and daylight saving."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.basics import ColumnOrName, column


def instant(value: datetime | str | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``None`` (an empty table's bound) matches no rows."""
    return F.expr(
        f"TIMESTAMP_NTZ '{value}'" if value else "CAST(NULL AS TIMESTAMP_NTZ)"
    )


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return F.expr(f"INTERVAL {num_days:d} DAYS")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count full 24-hour periods between two timestamps: 23:00 to 01:00 the next day is 0."""
    return F.extract(F.lit("DAY"), F.try_subtract(end, start)).cast("bigint")


def just_before(timestamp: ColumnOrName) -> Column:
    """Subtract one microsecond, so a boundary timestamp falls in the period that ends there."""
    return column(timestamp) - F.expr("INTERVAL 1 MICROSECOND")


def negate_time(timestamp: str) -> Column:
    """Reflect a timestamp around a fixed date, turning a lookback into a lookahead."""
    return F.expr(
        f"TIMESTAMP_NTZ '5000-01-01' + (TIMESTAMP_NTZ '5000-01-01' - {timestamp})"
    )


def period_number(origin: Column, timestamp: ColumnOrName, length_days: int) -> Column:
    """Return the 1-based period index of a timestamp after ``origin``. Periods are end-inclusive."""
    return (
        F.floor(elapsed_days(origin, just_before(timestamp)) / length_days) + 1
    ).cast("int")


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to its wall-clock date."""
    return column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(date_of(timestamp), "month")


def month_number(timestamp: ColumnOrName) -> Column:
    """Return calendar months since year 0, so months can be subtracted and enumerated."""
    date = date_of(timestamp)
    return F.year(date) * 12 + F.month(date) - 1


def start_of_month_number(index: ColumnOrName) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.make_date(
        F.floor(column(index) / 12).cast("int"), column(index) % 12 + 1, F.lit(1)
    )


def time_block(timestamp: ColumnOrName, length_days: int) -> Column:
    """Return the index of the fixed-length time bucket containing the timestamp."""
    return F.floor(F.unix_date(date_of(timestamp)) / length_days)


def hour_number(timestamp: ColumnOrName) -> Column:
    """Return wall-clock hours since the Unix epoch."""
    return F.unix_date(date_of(timestamp)) * 24 + F.hour(timestamp)


def minute_number(timestamp: ColumnOrName) -> Column:
    """Return wall-clock minutes since the Unix epoch."""
    return hour_number(timestamp).cast("bigint") * 60 + F.minute(timestamp)
