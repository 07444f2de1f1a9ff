"""Venues and taxis at night: what is open, what happens at closing time, and who tips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import parse_wallclock
from nightcab.operators import hours as opening_hours
from nightcab.operators.cells import bounded_broadcast
from nightcab.operators.spatial import nearest_sites, radius_pairs
from nightcab.operators.trips import PICKUP, trip_flows
from nightcab.operators.venues import MATCH_ALIASES, match_candidates
from nightcab.sources.tables import read_table

#: Pickups are counted for so many minutes before and after a closing.
CLOSING_MINUTES = 30
SLOT_MINUTES = 2 * CLOSING_MINUTES


def tip_rates_by_rating(trips: DataFrame, directory: DataFrame, radius_m: float = 50.0,
                        aliases: tuple[str, ...] = MATCH_ALIASES) -> DataFrame:
    """Card tips by the rating of the restaurant or nightlife venue nearest to each pickup.

    Trips without such a venue within the radius, or without a pickup position,
    form the group with a null rating.  Trips are added up by pickup position
    before the search, so a busy spot is searched for once.
    """
    rated = trips.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    spots = rated.groupBy(*PICKUP).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tip_sum"), F.sum("fare_amount").alias("fare_sum"))
    near = nearest_sites(spots, match_candidates(directory, aliases).select("id", "rating", "lat", "lon"), radius_m, *PICKUP, "lat", "lon")
    totals = [F.sum(c).alias(c) for c in ("trips", "tip_sum", "fare_sum")]
    rates = near.groupBy("rating", "id").agg(*totals).groupBy("rating").agg(F.count("id").alias("venues"), *totals)
    return rates.withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum"))


def tip_rate_by_venue_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do riders tip more after visiting better venues?"""
    return tip_rates_by_rating(read_table(spark, base_dir, "taxi_trips"), read_table(spark, base_dir, "venue_directory"))


def night_venue_cells(trips: DataFrame, directory: DataFrame, hours: DataFrame, grid: Grid = DEFAULT_GRID,
                      night: tuple[int, int] = (22, 4)) -> DataFrame:
    """Per cell with a venue: venues open at night, by day only, and of unknown hours, beside the cell's night trips.

    ``night`` runs from its first hour until just before its second.
    """
    opened = opening_hours.openings(hours).groupBy("venue_id").agg(F.max(opening_hours.open_during(*night)).alias("late"))
    venues = directory.where(grid.contains("lat", "lon")).select("id", "rating", grid.cell("lat", "lon").alias("grid_id"))
    venues = venues.join(opened, venues["id"] == opened["venue_id"], "left")
    late, day = F.col("late"), ~F.col("late")
    per_cell = venues.groupBy("grid_id").agg(
        F.count_if(late).alias("night_venues"), F.count_if(day).alias("day_venues"), F.count_if(late.isNull()).alias("unknown_venues"),
        F.avg(F.when(late, F.col("rating"))).alias("night_rating"), F.avg(F.when(day, F.col("rating"))).alias("day_rating"))
    joined = bounded_broadcast(per_cell, grid.max_cells).join(trip_flows(trips, grid), "grid_id", "left")
    return joined.select(*per_cell.columns, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("pickups", "dropoffs", "tip")))


def night_open_venue_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells of night venues and of daytime venues, beside night traffic and tips."""
    return night_venue_cells(*(read_table(spark, base_dir, name) for name in ("taxi_trips", "venue_directory", "venue_hours")))


def _slot(minute: Column) -> tuple[Column, Column]:
    """The slot of the week that a minute of the week lies in, and the minute's place in it.

    A slot is as long as the time looked at around a closing.  Closings on the hour
    lie in the middle of one and need no other.
    """
    since = (minute + CLOSING_MINUTES) % opening_hours.WEEK
    return F.floor(since / SLOT_MINUTES).cast("int"), since % SLOT_MINUTES


def _closing_slots(closings: DataFrame) -> DataFrame:
    """The slots of the week around each closing: venue_id, slot, before and after.

    The last two have a bit for every minute of the slot that lies within
    CLOSING_MINUTES before or after a closing of the venue.
    """
    slot, at = _slot(F.col("minute"))
    placed = closings.select("venue_id", slot.alias("slot"), at.alias("at"))
    first, last = f"greatest(at - {CLOSING_MINUTES}, 0)", f"least(at + {CLOSING_MINUTES}, {SLOT_MINUTES})"

    def minutes(start: str, end: str) -> Column:
        return F.expr(f"shiftleft(1L, {end}) - shiftleft(1L, {start})")

    slots, none = opening_hours.WEEK // SLOT_MINUTES, F.lit(0).cast("long")
    parts = F.array(*(
        F.struct(F.pmod(F.col("slot") + shift, F.lit(slots)).alias("slot"), before.alias("before"), after.alias("after"))
        for shift, before, after in ((-1, minutes(last, f"{SLOT_MINUTES}"), none), (0, minutes(first, "at"), minutes("at", last)), (1, none, minutes("0", first)))))
    found = placed.select("venue_id", F.inline(parts)).groupBy("venue_id", "slot").agg(F.bit_or("before").alias("before"), F.bit_or("after").alias("after"))
    return found.where((F.col("before") != 0) | (F.col("after") != 0))


def pickups_around_closing(trips: DataFrame, directory: DataFrame, hours: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Per venue with a position and a closing: id, closings a week, and pickups near it in the half hours before and after one.

    A trip and a venue meet once, in the slot of the week that the pickup lies
    in, so a trip counts once however many closings are near it in time.  As
    time is part of the join key, trips meet only the venues that close then.
    """
    closings = opening_hours.closings(opening_hours.openings(hours))
    placed = directory.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("id", "lat", "lon")
    sites = placed.join(_closing_slots(closings).withColumnRenamed("venue_id", "id"), "id")
    slot, bit = _slot(opening_hours.minute_of_week("ts"))
    taken = trips.select(*PICKUP, parse_wallclock("tpep_pickup_datetime").alias("ts")).where(F.col("ts").isNotNull())
    taken = taken.select(*PICKUP, slot.alias("slot"), bit.alias("bit"))
    pairs = radius_pairs(taken, sites, radius_m, *PICKUP, "lat", "lon", on=("slot",)).where("shiftright(before | after, bit) & 1 = 1")
    counts = pairs.groupBy("id").agg(*(F.sum(F.expr(f"shiftright({side}, bit) & 1")).alias(f"pickups_{side}") for side in ("before", "after")))
    closing = closings.groupBy(F.col("venue_id").alias("id")).agg(F.count(F.lit(1)).alias("closings"))
    return placed.select("id").join(closing, "id").join(counts, "id", "left").na.fill(0, ["pickups_before", "pickups_after"])


def closing_time_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do taxis pick people up when venues close?"""
    return pickups_around_closing(*(read_table(spark, base_dir, name) for name in ("taxi_trips", "venue_directory", "venue_hours")))
