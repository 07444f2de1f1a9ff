"""Trip-side operators: time filters, grid cells and per-cell trip flows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import NIGHT_HOURS, in_hours, parse_wallclock, seconds_between

PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")

COMPAT = "compat"
CORRECTED = "corrected"


def in_hour_window(trips: DataFrame, start: int, end: int, text_col: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips whose pickup hour lies in a window (wrapping past midnight when start > end)."""
    return trips.where(in_hours(F.hour(parse_wallclock(text_col)), start, end))


def pickup_in_box(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    return trips.where(grid.contains(*PICKUP))


def trip_cells(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Pickup and dropoff cell and box membership of every trip.

    Cells are computed for any non-null position, so points outside the box
    may alias onto real cells; the ``*_in_box`` flags say which are real.
    """
    def flag(lat: str, lon: str) -> Column:
        return F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), grid.contains(lat, lon))

    return trips.select(
        "source_file",
        "tpep_pickup_datetime",
        grid.cell(*PICKUP).alias("pickup_cell"),
        grid.cell(*DROPOFF).alias("dropoff_cell"),
        flag(*PICKUP).alias("pickup_in_box"),
        flag(*DROPOFF).alias("dropoff_in_box"),
    )


def trip_flows(
    trips: DataFrame,
    grid: Grid = DEFAULT_GRID,
    mode: str = COMPAT,
    hours: tuple[int, int] = NIGHT_HOURS,
    amount: str = "tip_amount",
    time_col: str = "tpep_pickup_datetime",
    keys: tuple[str, ...] = (),
) -> DataFrame:
    """Per-cell pickups, dropoffs and tip total of the trips in an hour window.

    One scan and one shuffle: each trip contributes a pickup entry and a
    dropoff entry, and a single aggregation sums them by cell.  Partial
    aggregation before the shuffle absorbs hot cells, so a cell holding a
    large share of all trips costs no more shuffle than any other.

    ``compat``: trips starting in the box; their dropoffs are counted by the
    dropoff cell wherever it lies, and every non-null tip is summed.
    ``corrected``: pickups of trips starting in the box, dropoffs and
    positive tips of trips ending in the box, wherever they started.
    ``keys`` adds grouping columns (for example the file month).
    """
    night = in_hours(F.hour(parse_wallclock(time_col)), *hours)
    p_in = grid.contains(*PICKUP)
    d_in = grid.contains(*DROPOFF)
    pcell = grid.cell(*PICKUP)
    dcell = grid.cell(*DROPOFF)
    tip = F.col(amount)
    if mode == COMPAT:
        scoped = trips.where(night & p_in)
        p_cell, d_cell = pcell, dcell
        d_tip = F.coalesce(tip, F.lit(0.0))
    elif mode == CORRECTED:
        scoped = trips.where(night & (p_in | d_in))
        p_cell = F.when(p_in, pcell)
        d_cell = F.when(d_in, dcell)
        d_tip = F.when(tip > 0, tip).otherwise(F.lit(0.0))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    entries = F.array(
        F.struct(p_cell.alias("grid_id"), F.lit(1).alias("p"), F.lit(0).alias("d"), F.lit(0.0).alias("t")),
        F.struct(d_cell.alias("grid_id"), F.lit(0).alias("p"), F.lit(1).alias("d"), d_tip.cast("double").alias("t")),
    )
    exploded = scoped.select(*keys, F.inline(entries)).where(F.col("grid_id").isNotNull())
    return exploded.groupBy(*keys, "grid_id").agg(
        F.sum("p").cast("bigint").alias("pickups"),
        F.sum("d").cast("bigint").alias("dropoffs"),
        F.sum("t").alias("tip"),
    )


# Validation rules, in the order they are checked; a row's reason is the first
# rule it fails.
VALIDATION_RULES = [
    "bad_pickup_time",
    "bad_dropoff_time",
    "dropoff_before_pickup",
    "missing_position",
    "zero_position",
    "negative_amount",
    "missing_tip",
]


def validation_reason(pickup_ts: str = "_pickup_ts", dropoff_ts: str = "_dropoff_ts") -> Column:
    """The first failed validation rule of a trip row, null when it passes all.

    Takes the already-parsed pickup and dropoff times (see ``with_reason``),
    so each time string is parsed once per row however many rules use it.
    """
    pu, do = F.col(pickup_ts), F.col(dropoff_ts)
    missing = F.lit(False)
    for c in (*PICKUP, *DROPOFF):
        missing = missing | F.col(c).isNull()

    def at_zero(lat: str, lon: str) -> Column:
        return (F.col(lat) == 0) & (F.col(lon) == 0)

    return (
        F.when(pu.isNull(), "bad_pickup_time")
        .when(do.isNull(), "bad_dropoff_time")
        .when(do < pu, "dropoff_before_pickup")
        .when(missing, "missing_position")
        .when(at_zero(*PICKUP) | at_zero(*DROPOFF), "zero_position")
        .when((F.col("fare_amount") < 0) | (F.col("total_amount") < 0), "negative_amount")
        .when(F.col("tip_amount").isNull(), "missing_tip")
    )


def with_reason(trips: DataFrame, name: str = "reason") -> DataFrame:
    """Adds the first failed validation rule (null when the row is valid)."""
    parsed = trips.withColumns({
        "_pickup_ts": parse_wallclock("tpep_pickup_datetime"),
        "_dropoff_ts": parse_wallclock("tpep_dropoff_datetime"),
    })
    return parsed.withColumn(name, validation_reason()).drop("_pickup_ts", "_dropoff_ts")


def trip_durations(trips: DataFrame) -> DataFrame:
    """Adds pickup_ts, dropoff_ts and duration_s (wall-clock seconds)."""
    return (
        trips.withColumn("pickup_ts", parse_wallclock("tpep_pickup_datetime"))
        .withColumn("dropoff_ts", parse_wallclock("tpep_dropoff_datetime"))
        .withColumn("duration_s", seconds_between("pickup_ts", "dropoff_ts"))
    )
