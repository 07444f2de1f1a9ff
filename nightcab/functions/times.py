"""Wall-clock time parsing for the trip extracts.

Trip times are local wall-clock text.  They are read into TIMESTAMP_NTZ so
that a time inside the spring-forward gap keeps its written value instead of
being shifted by a session time zone.  Parsing is strict: anything that is
not exactly ``yyyy-MM-dd HH:mm:ss`` with a real calendar date and time of day
gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WALLCLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}\z"

# Hour windows used by the project: late night wraps past midnight.
NIGHT_HOURS = (22, 3)
EVENING_HOURS = (20, 23)


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_wallclock(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ, null when not valid."""
    s = _c(text)
    return F.when(s.rlike(WALLCLOCK_PATTERN), s.try_cast("timestamp_ntz"))


def parse_us_date(text: Column | str) -> Column:
    """``MM/dd/yyyy`` text to DATE, null when not a real date."""
    s = _c(text)
    return F.when(s.rlike(US_DATE_PATTERN), F.try_to_date(s, "MM/dd/yyyy"))


def in_hours(hour: Column | str, start: int, end: int) -> Column:
    """Hour-of-day window, inclusive; wraps past midnight when start > end.

    Null hours are outside the window.
    """
    hours = list(range(start, end + 1)) if start <= end else list(range(start, 24)) + list(range(0, end + 1))
    return F.coalesce(_c(hour).isin(hours), F.lit(False))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from one wall-clock timestamp to another."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def file_month(source_file: Column | str) -> Column:
    """``yyyy-MM`` taken from a monthly extract name such as ``x_tripdata_2015-03.csv``."""
    m = F.regexp_extract(_c(source_file), r"(\d{4}-\d{2})", 1)
    return F.when(m != "", m)
