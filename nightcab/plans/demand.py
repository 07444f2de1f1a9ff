"""Night demand in space and time: hotspots and dense areas, flows between cells, and a forecast."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import NIGHT_HOURS, in_hours, parse_wallclock, seconds_between
from nightcab.operators.graphs import components
from nightcab.operators.trips import DROPOFF, PICKUP
from nightcab.session import work_dir
from nightcab.sources.tables import read_table


def night_trips(trips: DataFrame, grid: Grid = DEFAULT_GRID, hours: tuple[int, int] = NIGHT_HOURS) -> DataFrame:
    """Trips that start in the box at night, with ``pickup_ts`` and ``grid_id``, the pickup cell."""
    timed = trips.where(grid.contains(*PICKUP)).withColumn("pickup_ts", parse_wallclock("tpep_pickup_datetime"))
    return timed.where(in_hours(F.hour("pickup_ts"), *hours)).withColumn("grid_id", grid.cell(*PICKUP))


def daily_night_pickups(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Night pickups per cell and date of pickup: date, grid_id and pickups. Only cubes with a trip have a row."""
    night = night_trips(trips, grid)
    return night.groupBy(F.to_date("pickup_ts").alias("date"), "grid_id").agg(F.count(F.lit(1)).alias("pickups"))


def getis_ord(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The Getis-Ord score of each cell and date with a trip, against all cells on all dates between the first and the last.

    ``counts`` has one row per date and grid_id with its pickups.  A cube's block
    is itself and its neighbours in space and time.  Empty cubes are never made:
    they add nothing to a block's total, and their number follows from the borders
    of the grid and of the dates.  Each cube sends its count to its block, so the
    work grows with the occupied cubes, which are bounded by cells times dates.
    """
    x = F.col("pickups").cast("double")
    whole = counts.agg(F.min("date").alias("first"), F.max("date").alias("last"), F.sum(x).alias("sum"), F.sum(x * x).alias("squares"))
    n = (F.datediff("last", "first") + 1) * float(grid.rows * grid.cols)
    whole = whole.select("first", "last", n.alias("n"), (F.col("sum") / n).alias("mean"), F.sqrt(F.col("squares") / n - F.pow(F.col("sum") / n, 2)).alias("sd"))

    row, col = grid.cell_row("grid_id"), grid.cell_col("grid_id")
    steps = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("dr", "dc", "dd"), step))) for step in itertools.product((-1, 0, 1), repeat=3)))
    sent = counts.select("date", row.alias("row"), col.alias("col"), "pickups", F.inline(steps))
    own = (F.col("dr") == 0) & (F.col("dc") == 0) & (F.col("dd") == 0)
    sent = sent.select(
        F.date_add("date", F.col("dd")).alias("date"), (F.col("row") + F.col("dr")).alias("row"), (F.col("col") + F.col("dc")).alias("col"),
        F.when(own, F.col("pickups")).alias("own"), "pickups")
    blocks = sent.groupBy("date", "row", "col").agg(F.max("own").alias("own"), F.sum("pickups").alias("total")).where(F.col("own") > 0)

    def width(at: F.Column, last: F.Column) -> F.Column:
        """Steps from -1 to 1 that stay between 0 and ``last``."""
        return F.lit(1) + (at > 0).cast("int") + (at < last).cast("int")

    w = width(F.col("row"), F.lit(grid.rows - 1)) * width(F.col("col"), F.lit(grid.cols - 1)) * width(F.datediff("date", "first"), F.datediff("last", "first"))
    scored = blocks.join(F.broadcast(whole)).withColumn("w", w.cast("double"))  # ``whole`` is one row
    spread = F.col("sd") * F.sqrt((F.col("n") * F.col("w") - F.col("w") * F.col("w")) / (F.col("n") - 1))
    score = F.try_divide(F.col("total") - F.col("mean") * F.col("w"), spread)
    return scored.select(
        "date", (F.col("row") * grid.cols + F.col("col")).cast("int").alias("grid_id"),
        F.col("own").alias("pickups"), F.col("total").alias("block_pickups"), score.alias("z_score"))


def space_time_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where and when night pickups cluster beyond chance."""
    path = work_dir(spark, "space_time_hotspots")
    daily_night_pickups(read_table(spark, base_dir, "taxi_trips")).write.mode("errorifexists").parquet(path)
    return getis_ord(spark.read.parquet(path))


#: Tiles of about 22 by 21 metres.
TILES = Grid(lat_step=0.0002, lon_step=0.00025)


def dense_areas(trips: DataFrame, reach: int = 4, parts: int = 500, tiles: Grid = TILES) -> DataFrame:
    """Connected stretches of tiles where night pickups are dense, numbered by their pickups.

    Tiles are near each other if they are at most ``reach`` tiles apart.  A tile with a trip
    is dense if at least one in ``parts`` of all night trips starts near it, and dense
    tiles near each other belong together.  Trips are added up by tile first; as
    each counts near a fixed number of tiles, there are never more dense tiles
    than that number times ``parts``, however many trips there are.
    """
    spark = trips.sparkSession
    near = [(r, c) for r, c in itertools.product(range(-reach, reach + 1), repeat=2) if r * r + c * c <= reach * reach]

    def moved(some: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
        """``some`` sent from each tile to those near it."""
        every = F.array(*(F.struct(F.lit(r).alias("dr"), F.lit(c).alias("dc")) for r, c in steps))
        sent = some.select("*", F.inline(every))
        return sent.withColumns({"tile_row": F.col("tile_row") + F.col("dr"), "tile_col": F.col("tile_col") + F.col("dc")})

    row, col = tiles.row(F.col(PICKUP[0])).cast("int"), tiles.col(F.col(PICKUP[1])).cast("int")
    counts = night_trips(trips).groupBy(row.alias("tile_row"), col.alias("tile_col")).agg(F.count(F.lit(1)).alias("pickups"))
    path = work_dir(spark, "dense_areas")
    counts.write.mode("errorifexists").parquet(f"{path}/tiles")
    counts = spark.read.schema(counts.schema).parquet(f"{path}/tiles")
    own = F.when((F.col("dr") == 0) & (F.col("dc") == 0), F.col("pickups"))
    around = moved(counts, near).groupBy("tile_row", "tile_col").agg(F.max(own).alias("pickups"), F.sum("pickups").alias("near_pickups"))
    dense = around.where("pickups > 0").join(F.broadcast(counts.agg(F.sum("pickups").alias("all"))))  # one row
    dense = dense.where(F.col("near_pickups") * parts >= F.col("all")).drop("all")
    node = F.col("tile_row") * F.lit(1 << 32) + F.col("tile_col")  # orders like the tile's row, then its column
    dense.withColumn("node", node).write.mode("errorifexists").parquet(f"{path}/dense")
    dense = spark.read.parquet(f"{path}/dense")

    ahead = moved(dense.select("tile_row", "tile_col", F.col("node").alias("from")), [step for step in near if step > (0, 0)])
    found = components(dense.select("node"), ahead.join(dense, ["tile_row", "tile_col"]).select("from", "node"))
    placed = dense.join(found, "node")
    areas = placed.groupBy("component").agg(F.sum("pickups").alias("cluster_pickups"))  # fewer than the dense tiles
    areas = areas.withColumn("cluster", F.row_number().over(Window.orderBy(F.desc("cluster_pickups"), "component")))
    return placed.join(areas, "component").select("tile_row", "tile_col", "pickups", "near_pickups", "cluster", "cluster_pickups")


def pickup_density_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightlife areas of any shape and number, stray pickups left out."""
    return dense_areas(read_table(spark, base_dir, "taxi_trips"))


def flow_matrix(trips: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Trips, return trips, mean duration, fares and tips for every pair of pickup and dropoff cell.

    Both directions of a pair are added up in one row and parted afterwards, so
    each knows the other without a join.
    """
    ends = night_trips(trips, grid).where(grid.contains(*DROPOFF)).withColumn("to", grid.cell(*DROPOFF))
    seconds = seconds_between("pickup_ts", parse_wallclock("tpep_dropoff_datetime"))
    ends = ends.select(
        F.least("grid_id", "to").alias("low"), F.greatest("grid_id", "to").alias("high"), (F.col("grid_id") <= F.col("to")).alias("up"),
        F.when(seconds >= 0, seconds).alias("seconds"), "fare_amount", "tip_amount")

    def totals(way: F.Column) -> list[F.Column]:
        def of(column: str) -> F.Column:
            return F.when(way, F.col(column))

        return [F.count_if(way).alias("trips"), F.avg(of("seconds")).alias("mean_duration_s"),
                F.coalesce(F.sum(of("fare_amount")), F.lit(0.0)).alias("fare_sum"), F.coalesce(F.sum(of("tip_amount")), F.lit(0.0)).alias("tip_sum")]

    names = ("trips", "mean_duration_s", "fare_sum", "tip_sum")
    up, down = ([c.alias(f"{side}_{name}") for name, c in zip(names, totals(way))] for side, way in (("up", F.col("up")), ("down", ~F.col("up"))))
    pairs = ends.groupBy("low", "high").agg(*up, *down)

    def direction(side: str, other: F.Column, start: str, end: str) -> F.Column:
        values = {"pickup_cell": F.col(start), "dropoff_cell": F.col(end), "trips": F.col(f"{side}_trips"), "return_trips": other}
        values |= {name: F.col(f"{side}_{name}") for name in names[1:]}
        return F.struct(*(c.alias(name) for name, c in values.items()))

    back = F.when(F.col("low") == F.col("high"), F.col("up_trips")).otherwise(F.col("down_trips"))
    both = F.array(direction("up", back, "low", "high"), direction("down", F.col("up_trips"), "high", "low"))
    return pairs.select(F.inline(both)).where(F.col("trips") > 0)


def night_flow_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where night riders go."""
    return flow_matrix(read_table(spark, base_dir, "taxi_trips"))


def fit_night_demand(counts: DataFrame, cutoff: str, half_life: float = 90.0, prior: float = 100.0) -> DataFrame:
    """A model of night pickups: grid_id, weekday (0 Monday) and the pickups expected on such a date.

    ``counts`` has date, grid_id and pickups; only dates before ``cutoff`` count,
    and a date weighs half as much every ``half_life`` days further back.  Each
    cell has its own level and its own weekly rhythm.  The rhythm is drawn
    towards that of all cells as if ``prior`` trips had followed it, so that quiet
    cells keep to the city's.
    """
    past = counts.where(F.col("date") < F.lit(cutoff).cast("date"))
    span = past.agg(F.min("date").alias("first")).where(F.col("first").isNotNull())  # one row

    def weight(date: str) -> F.Column:
        return F.pow(F.lit(0.5), F.datediff(F.lit(cutoff).cast("date"), date) / F.lit(half_life))

    dates = span.select(F.explode(F.expr(f"sequence(first, date'{cutoff}' - interval 1 day)")).alias("date"))
    dates = dates.groupBy(F.weekday("date").alias("weekday")).agg(F.sum(weight("date")).alias("days"))  # seven rows
    cells = past.groupBy("grid_id", F.weekday("date").alias("weekday")).agg(F.sum(F.col("pickups") * weight("date")).alias("seen"))
    city = dates.join(cells.groupBy("weekday").agg(F.sum("seen").alias("city")), "weekday", "left").na.fill(0.0, ["city"])
    sums = city.agg(F.sum("days").alias("all_days"), F.sum("city").alias("all_city"))
    city = city.join(F.broadcast(sums)).select(
        "weekday", "days", "all_days", ((F.col("city") / F.col("days")) / (F.col("all_city") / F.col("all_days"))).alias("rhythm"))
    levels = cells.groupBy("grid_id").agg(F.sum("seen").alias("all_seen"))
    fitted = levels.join(F.broadcast(city)).join(cells, ["grid_id", "weekday"], "left").na.fill(0.0, ["seen"])
    level = F.col("all_seen") / F.col("all_days")
    own = (F.col("seen") + prior * F.col("rhythm")) / (level * F.col("days") + prior)
    return fitted.select("grid_id", "weekday", (level * own).alias("expected"))


def forecast_night_demand(model: DataFrame, cutoff: str, days: int = 31) -> DataFrame:
    """date, grid_id and prediction for every cell of a fitted model and the ``days`` dates from ``cutoff`` on."""
    dates = model.sparkSession.range(days).select(F.date_add(F.lit(cutoff).cast("date"), F.col("id").cast("int")).alias("date"))
    dates = dates.withColumn("weekday", F.weekday("date"))
    return model.join(F.broadcast(dates), "weekday").select("date", "grid_id", F.col("expected").alias("prediction"))


def night_demand_forecast(spark: SparkSession, base_dir: str, cutoff: str = "2015-12-01", days: int = 31) -> DataFrame:
    """Night pickups per cell and date from ``cutoff`` on, forecast from all earlier trips, beside the actual ones.

    The fitted model is saved, and the forecast reads it from there.
    """
    out = work_dir(spark, "night_demand_forecast")
    daily_night_pickups(read_table(spark, base_dir, "taxi_trips")).write.mode("errorifexists").parquet(f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    fit_night_demand(counts, cutoff).write.mode("errorifexists").parquet(f"{out}/model")
    forecast = forecast_night_demand(spark.read.parquet(f"{out}/model"), cutoff, days)
    actual = forecast.join(counts, ["date", "grid_id"], "left")
    return actual.select("date", "grid_id", F.coalesce("pickups", F.lit(0)).alias("pickups"), "prediction")
