"""Date and TIMESTAMP_NTZ helpers. No expression here depends on the session time zone."""

from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

# Lookback for incremental reads, since a row can be committed some time after its timestamp.
WATERMARK_OVERLAP = timedelta(hours=1)


class DateRange(NamedTuple):
    """An inclusive range of calendar days from `first` to `last`."""

    first: date
    last: date

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def holds(self, column: str) -> Column:
        """Return whether the date in `column` is within the range."""
        return expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def as_array(self) -> Column:
        """Return an array column of all dates in the range, in order."""
        return expr(f"sequence(DATE '{self.first}', DATE '{self.last}')")


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `F.lit` would apply the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"The warehouse's times have no zone, but {value} has one")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def midnight_before(today: date, days: int) -> datetime:
    """Return the start of the day `days` days before `today`."""
    return datetime.combine(today - timedelta(days=days), time.min)


def end_of_day(day: date) -> datetime:
    """Return the last instant of `day`.

    Daily jobs use this as their run time, so any other run that day sees them as complete.
    """
    return datetime.combine(day, time.max)


def changed_since(
    column: str,
    last_run: datetime | None,
    until: datetime | None = None,
    overlap: timedelta = WATERMARK_OVERLAP,
) -> Column:
    """Return whether `column` is between `last_run - overlap` and `until`, inclusive.

    A bound of None leaves that side unbounded. Null timestamps never match.
    """
    changed_at = col(column)
    condition = (
        changed_at.isNotNull()
        if last_run is None
        else changed_at >= timestamp_ntz_lit(last_run - overlap)
    )
    return (
        condition
        if until is None
        else condition & (changed_at <= timestamp_ntz_lit(until))
    )


def changed_in_last_days(column: str, today: date, days: int = 7) -> Column:
    """Return whether `column` is at or after the start of the day `days` days before `today`."""
    return col(column) >= timestamp_ntz_lit(midnight_before(today, days))


def parse_date(column: str) -> Column:
    """Parse a strict year-month-day string (zero padding optional); null for any other input."""
    is_well_formed = col(column).rlike(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
    return when(is_well_formed, expr(f"try_cast({column} AS DATE)"))


def seconds_between(start: str, end: str) -> Column:
    """Return the exact seconds between two TIMESTAMP_NTZ columns, negative if `end` is earlier."""
    return expr(f"CAST({end} - {start} AS DECIMAL(18, 6))")
