"""Reports over the trip tables: time and place profiles, money, data quality.

Each report is one scan with filters and projections pushed to the Parquet
reader and an aggregation whose state is bounded by the grid (cells x hours)
or by the number of monthly files, so partial aggregation keeps shuffles
small however many trips there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import EVENING_HOURS, NIGHT_HOURS, file_month, in_hours, parse_wallclock
from nightcab.operators import colours, trips as trip_ops
from nightcab.schemas import MONEY_COLUMNS
from nightcab.sources.tables import read_table


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips")


def _timed_box_pickups(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips with a valid pickup time starting in the box, with cell and hour."""
    ts = parse_wallclock("tpep_pickup_datetime")
    return (
        trips.where(grid.contains(*trip_ops.PICKUP))
        .withColumn("pickup_ts", ts)
        .where(F.col("pickup_ts").isNotNull())
        .withColumn("grid_id", grid.cell(*trip_ops.PICKUP))
        .withColumn("hour", F.hour("pickup_ts"))
    )


def evening_vs_night_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cell: pickups in the evening window, the late-night window and both."""
    t = _timed_box_pickups(_trips(spark, base_dir))
    ev = in_hours(F.col("hour"), *EVENING_HOURS)
    ni = in_hours(F.col("hour"), *NIGHT_HOURS)
    out = t.groupBy("grid_id").agg(
        F.count_if(ev).alias("evening"), F.count_if(ni).alias("night"), F.count_if(ev & ni).alias("overlap")
    )
    return out.where((F.col("evening") > 0) | (F.col("night") > 0))


def hourly_cell_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickups, tip total and mean fare per cell and hour of day."""
    t = _timed_box_pickups(_trips(spark, base_dir))
    return t.groupBy("grid_id", F.col("hour").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_sum"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def busiest_hour_per_cell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cell's busiest hour (ties to the earliest) and its share of the cell's pickups.

    The window runs over the (cell, hour) aggregate, at most 24 rows per cell.
    """
    t = _timed_box_pickups(_trips(spark, base_dir))
    per_hour = t.groupBy("grid_id", "hour").agg(F.count(F.lit(1)).alias("pickups"))
    w = Window.partitionBy("grid_id")
    ranked = per_hour.withColumn("total", F.sum("pickups").over(w)).withColumn(
        "rn", F.row_number().over(w.orderBy(F.col("pickups").desc(), F.col("hour").asc()))
    )
    return ranked.where(F.col("rn") == 1).select(
        "grid_id", F.col("hour").cast("int").alias("hour"), "pickups",
        (F.col("pickups") / F.col("total")).alias("share"),
    )


def daily_cell_flows(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Daily pickups and dropoffs per cell, dated by pickup, for trips touching the box."""
    t = _trips(spark, base_dir)
    p_in, d_in = grid.contains(*trip_ops.PICKUP), grid.contains(*trip_ops.DROPOFF)
    scoped = t.where(p_in | d_in).withColumn("date", F.to_date(parse_wallclock("tpep_pickup_datetime"))).where(
        F.col("date").isNotNull()
    )
    entries = F.array(
        F.struct(F.when(p_in, grid.cell(*trip_ops.PICKUP)).alias("grid_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
        F.struct(F.when(d_in, grid.cell(*trip_ops.DROPOFF)).alias("grid_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
    )
    return (
        scoped.select("date", F.inline(entries))
        .where(F.col("grid_id").isNotNull())
        .groupBy("date", "grid_id")
        .agg(F.sum("p").cast("bigint").alias("pickups"), F.sum("d").cast("bigint").alias("dropoffs"))
    )


def monthly_trip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and money totals per colour and monthly file."""
    both = colours.unify(_trips(spark, base_dir), read_table(spark, base_dir, "green_trips"))
    return both.groupBy("colour", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("pickup_datetime").alias("valid_pickups"),
        F.count_if(F.col("payment_type") == 1).alias("card_trips"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("fare_sum"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_sum"),
        F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sum"),
    )


def trip_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per monthly file and validation outcome (``valid`` when no rule fails)."""
    t = trip_ops.with_reason(_trips(spark, base_dir), "outcome").select(
        "source_file", F.coalesce("outcome", F.lit("valid")).alias("reason")
    )
    return t.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("rows"))


def late_trip_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per monthly file: trips dated before or after the file's month, and how late."""
    both = colours.unify(_trips(spark, base_dir), read_table(spark, base_dir, "green_trips"))
    month_start = F.to_date(F.concat(F.col("file_month"), F.lit("-01")))
    t = both.where(F.col("pickup_datetime").isNotNull()).select(
        "source_file", "pickup_datetime", month_start.alias("month_start"),
        F.date_trunc("month", "pickup_datetime").cast("date").alias("pickup_month"),
    )
    late = F.col("pickup_month") < F.col("month_start")
    return t.groupBy("source_file").agg(
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("pickup_month") > F.col("month_start")).alias("ahead_rows"),
        F.min(F.when(late, F.col("pickup_datetime"))).alias("earliest_pickup"),
        F.max(F.when(late, F.datediff("month_start", F.to_date("pickup_datetime")))).cast("int").alias("max_days_late"),
    )


def payment_tip_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tipping by payment type."""
    t = _trips(spark, base_dir)
    rated = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    return t.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tip_sum"),
        F.coalesce(F.sum("fare_amount"), F.lit(0.0)).alias("fare_sum"),
        F.try_divide(F.sum(F.when(rated, F.col("tip_amount"))), F.sum(F.when(rated, F.col("fare_amount")))).alias("tip_rate"),
    )


def tip_rate_by_dropoff_cell(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Card tip rate per dropoff cell, at any time of day."""
    t = _trips(spark, base_dir).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
        & grid.contains(*trip_ops.DROPOFF)
    )
    out = t.groupBy(grid.cell(*trip_ops.DROPOFF).alias("grid_id")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tip_sum"), F.sum("fare_amount").alias("fare_sum")
    )
    return out.withColumn("tip_rate", F.try_divide("tip_sum", "fare_sum"))


def fare_component_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose total disagrees, by a cent or more, with the sum of its parts."""
    t = _trips(spark, base_dir)
    complete = F.lit(True)
    for c in [*MONEY_COLUMNS, "total_amount"]:
        complete = complete & F.col(c).isNotNull()
    parts = F.col(MONEY_COLUMNS[0])
    for c in MONEY_COLUMNS[1:]:
        parts = parts + F.col(c)
    out = t.where(complete).select(
        "source_file", "tpep_pickup_datetime", "total_amount", F.round(parts, 2).alias("component_sum")
    ).withColumn("difference", F.round(F.col("total_amount") - F.col("component_sum"), 2))
    return out.where(F.abs("difference") >= 0.01)


def implausible_trip_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips with a negative or over-a-day duration, an absurd distance or speed."""
    t = trip_ops.trip_durations(_trips(spark, base_dir)).where(F.col("trip_distance").isNotNull())
    # A duration is null unless both times are valid.  The filter on the flag
    # reads both times again for each condition on the duration, so there are few.
    d, s = F.col("trip_distance"), F.col("duration_s")
    flag = (
        F.when(s < 0, "negative_duration")
        .when(s > 86400, "too_long")
        .when((d > 200) & s.isNotNull(), "too_far")
        .when(F.try_divide(d, s / F.lit(3600.0)) > 100, "too_fast")
    )
    return t.select("source_file", "tpep_pickup_datetime", "trip_distance", s.cast("bigint").alias("duration_s"),
                    flag.alias("flag")).where(F.col("flag").isNotNull())


def top_cells_per_month(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k busiest night pickup cells of each monthly file.

    Ranked over the (month, cell) aggregate, bounded by months x cells.
    """
    t = _trips(spark, base_dir).withColumn("file_month", file_month("source_file"))
    flows = trip_ops.trip_flows(t, keys=("file_month",)).where(F.col("pickups") > 0)
    w = Window.partitionBy("file_month").orderBy(F.col("pickups").desc(), F.col("grid_id").asc())
    ranked = flows.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("file_month", "rank", "grid_id", "pickups")


def combined_colour_cell_stats(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Night pickups, dropoffs and tips per cell for yellow and green cabs, by colour."""
    both = colours.unify(_trips(spark, base_dir), read_table(spark, base_dir, "green_trips"))
    p_in, d_in = grid.contains(*trip_ops.PICKUP), grid.contains(*trip_ops.DROPOFF)
    night = in_hours(F.hour("pickup_datetime"), *NIGHT_HOURS)
    y = F.col("colour") == "yellow"
    tip = F.coalesce(F.col("tip_amount"), F.lit(0.0))
    entries = F.array(
        F.struct(F.when(p_in, grid.cell(*trip_ops.PICKUP)).alias("grid_id"), F.lit(1).alias("p"), F.lit(0).alias("d"),
                 F.lit(0.0).alias("t")),
        F.struct(F.when(d_in, grid.cell(*trip_ops.DROPOFF)).alias("grid_id"), F.lit(0).alias("p"), F.lit(1).alias("d"),
                 tip.alias("t")),
    )
    e = both.where(night & (p_in | d_in)).select(y.alias("y"), F.inline(entries)).where(F.col("grid_id").isNotNull())

    def part(cond, col, name, typ="bigint", zero=0):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(zero)).cast(typ).alias(name)

    yc, gc = F.col("y"), ~F.col("y")
    return e.groupBy("grid_id").agg(
        part(yc, "p", "yellow_pickups"), part(gc, "p", "green_pickups"),
        part(yc, "d", "yellow_dropoffs"), part(gc, "d", "green_dropoffs"),
        part(yc, "t", "yellow_tip", "double", 0.0), part(gc, "t", "green_tip", "double", 0.0),
    )


# Approximate answers from mergeable sketches: each task builds a sketch of its
# rows, sketches merge in the shuffle, and hot groups cost one sketch, not a
# sort of their rows.

def approx_distinct_pickup_cells_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct pickup cells per day."""
    t = _timed_box_pickups(_trips(spark, base_dir))
    return t.groupBy(F.to_date("pickup_ts").alias("date")).agg(
        F.approx_count_distinct("grid_id", rsd).cast("bigint").alias("cells")
    )


def approx_fare_quantiles_by_cell(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 95th percentile fare per pickup cell, from quantile sketches."""
    t = _timed_box_pickups(_trips(spark, base_dir)).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.95], accuracy)
    return t.groupBy("grid_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "grid_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def trip_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000,
                            grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Median and 90th percentile trip duration (seconds) per pickup cell."""
    t = trip_ops.trip_durations(_trips(spark, base_dir).where(grid.contains(*trip_ops.PICKUP))).where(
        F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull() & (F.col("duration_s") >= 0)
    )
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return t.groupBy(grid.cell(*trip_ops.PICKUP).alias("grid_id")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("grid_id", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))


def approx_top_pickup_cells(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Night pickup cells holding at least ``share`` of all night pickups.

    Counts per cell come from one partially aggregated shuffle; the state is
    bounded by the number of grid cells, so the counts are exact and no
    frequency sketch is needed.  The total is taken over that small
    aggregate.
    """
    flows = trip_ops.trip_flows(_trips(spark, base_dir)).where(F.col("pickups") > 0).select("grid_id", "pickups")
    total = F.sum("pickups").over(Window.partitionBy(F.lit(0)))
    return flows.withColumn("n", total).where(F.col("pickups") >= F.lit(share) * F.col("n")).select("grid_id", "pickups")


def sampled_tip_rate(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Mean tip per payment type estimated from a Bernoulli sample of trips."""
    s = _trips(spark, base_dir).select("payment_type", "tip_amount").sample(False, fraction, seed)
    return s.where(F.col("tip_amount").isNotNull()).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("sampled_rows"), F.avg("tip_amount").alias("mean_tip")
    )
