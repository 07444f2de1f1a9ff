"""Weekly opening hours as intervals of minutes since Monday 00:00.

An opening belongs to the day it begins on and repeats every week; it may run
past midnight, and on Sunday into Monday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 60
WEEK = 7 * DAY

_CLOCK = r"^([01]\d|2[0-3]):[0-5]\d\z"


def clock_minutes(text: str) -> Column:
    """Minutes since midnight of an ``HH:mm`` time from 00:00 to 23:59, null when not valid."""
    part = [F.substring(text, at, 2).try_cast("int") for at in (1, 4)]
    return F.when(F.col(text).rlike(_CLOCK), part[0] * 60 + part[1])


def minute_of_week(ts: str) -> Column:
    return F.weekday(ts) * DAY + F.hour(ts) * 60 + F.minute(ts)


def openings(hours: DataFrame) -> DataFrame:
    """The valid rows of ``hours`` as venue_id, start and end; an end beyond WEEK lies in the next week.

    Closing at or before the opening time means the next day, so equal times are 24 hours.
    """
    opens, closes = clock_minutes("opens"), clock_minutes("closes")
    valid = hours.where(opens.isNotNull() & closes.isNotNull() & F.col("day").between(0, 6))
    length = closes - opens + F.when(closes <= opens, DAY).otherwise(0)
    start = F.col("day") * DAY + opens
    return valid.select("venue_id", start.alias("start"), (start + length).alias("end"))


def open_during(start_hour: int, end_hour: int) -> Column:
    """Whether an opening has a moment from ``start_hour`` until just before ``end_hour``, on any day.

    The window wraps past midnight when its end is not after its start.
    """
    first, last = start_hour * 60, end_hour * 60 + (DAY if end_hour <= start_hour else 0)
    at, length = F.col("start") % DAY, F.col("end") - F.col("start")
    hit = F.lit(False)
    for shift in (-DAY, 0, DAY):  # an opening reaches into the next day at most
        hit = hit | ((at < last + shift) & (at + length > first + shift))
    return hit


def closings(opened: DataFrame) -> DataFrame:
    """The moments of the week at which a venue closes: venue_id and minute.

    Openings that overlap or follow each other without a gap count as one.  Each
    is looked at twice, a week apart, so that those running from Sunday into
    Monday meet what they run into.
    """
    longest = opened.groupBy("venue_id", "start").agg(F.max("end").alias("end"))  # at most WEEK rows for a venue
    twice = longest.withColumn("shift", F.explode(F.array(F.lit(-WEEK), F.lit(0))))
    twice = twice.select("venue_id", (F.col("start") + F.col("shift")).alias("start"), (F.col("end") + F.col("shift")).alias("end"))
    order = Window.partitionBy("venue_id").orderBy("start")
    until = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = twice.select("venue_id", until.alias("minute"), F.lead("start").over(order).alias("next"))
    ended = F.col("next").isNull() | (F.col("next") > F.col("minute"))
    return runs.where(ended & F.col("minute").between(0, WEEK - 1)).select("venue_id", "minute")
