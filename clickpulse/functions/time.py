"""Calendar expressions over zoneless event times.

All buckets are DateType: day, Monday-start week and first day of the month.
Arithmetic on TIMESTAMP_NTZ never consults a time zone, so results do not
depend on the session zone or on daylight-saving changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.functions.text import strip_pad

# Accepted event-time text: date, a space or 'T', time, optional 1-6 fraction digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col: Column | str) -> Column:
    """Device time text to TIMESTAMP_NTZ; NULL unless well-formed and a real date and time."""
    text = strip_pad(col)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_date(ts: Column | str) -> Column:
    return F.to_date(_c(ts))


def week_start(ts: Column | str) -> Column:
    """Monday on or before the event's calendar date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def month_offset(start: Column | str, end: Column | str) -> Column:
    """Calendar month boundaries crossed from start to end (31 Jan to 1 Feb is 1)."""
    a, b = _c(start), _c(end)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("long")


def weeks_between(start_week: Column | str, end_week: Column | str) -> Column:
    """Whole weeks between two Monday dates."""
    return (F.datediff(_c(end_week), _c(start_week)) / 7).cast("long")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed minutes, fractions kept."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)) / F.lit(60_000_000.0)
