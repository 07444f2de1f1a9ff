"""Per-cell operators: venue side, the cell join, reports and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.schemas import CELL_STATS_COLUMNS


def bounded_broadcast(df: DataFrame, row_bound: int, limit: int = 2_000_000) -> DataFrame:
    """Broadcast a side whose row count has a static upper bound.

    ``row_bound`` must come from a property of the plan (for example the
    number of cells a grid can hold), never from the data volume.  Above
    ``limit`` rows the hint is dropped and the planner chooses a shuffle join.
    """
    return F.broadcast(df) if row_bound <= limit else df


def venue_cell_stats(points: DataFrame, grid: Grid = DEFAULT_GRID, lat: str = "lat", lon: str = "long",
                     review: str = "review", rating: str = "rating") -> DataFrame:
    """Venue count, review total and rating sum of the venues in each box cell."""
    return (
        points.where(grid.contains(lat, lon))
        .select(grid.cell(lat, lon).alias("grid_id"), F.col(review).alias("r"), F.col(rating).cast("double").alias("s"))
        .groupBy("grid_id")
        .agg(
            F.count(F.lit(1)).alias("number_of_restaurants"),
            F.sum("r").cast("bigint").alias("total_review_cnts"),
            F.coalesce(F.sum("s"), F.lit(0.0)).alias("sum_of_ratings"),
        )
        .withColumn("total_review_cnts", F.coalesce("total_review_cnts", F.lit(0).cast("bigint")))
    )


def join_cells(flows: DataFrame, venues: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """The spatial join: cells with a pickup, a dropoff and a venue.

    Both sides are already aggregated by cell.  The venue side holds at most
    one row per box cell, a bound fixed by the grid, so it is broadcast and
    the (possibly larger) trip side is joined where it lies.
    """
    kept = flows.where((F.col("pickups") > 0) & (F.col("dropoffs") > 0))
    return kept.join(bounded_broadcast(venues, grid.max_cells), "grid_id", "inner").select(*CELL_STATS_COLUMNS)


def hotspots(stats: DataFrame, k: int = 10, days: float = 365.0, grid: Grid = DEFAULT_GRID,
             order: tuple[str, ...] = ("pickups", "dropoffs", "tip")) -> DataFrame:
    """The k busiest cells, with per-day flows, corner position and venue averages.

    Ordered by the ``order`` columns descending, then grid_id ascending.  The
    limit is planned as a top-k (each task keeps k rows), so only k rows ever
    meet in one place.
    """
    sort = [F.col(c).desc() for c in order] + [F.col("grid_id").asc()]
    top = stats.orderBy(*sort).limit(k)
    rank = F.row_number().over(Window.orderBy(*sort)).cast("int")
    d = F.lit(float(days))
    return top.select(
        rank.alias("rank"),
        "grid_id",
        grid.corner_lat("grid_id").alias("lat"),
        grid.corner_lon("grid_id").alias("lon"),
        (F.col("pickups").cast("double") / d).alias("pickups"),
        (F.col("dropoffs").cast("double") / d).alias("dropoffs"),
        (F.col("tip").cast("double") / d).alias("tip"),
        F.try_divide(F.col("total_review_cnts").cast("double"), F.col("number_of_restaurants").cast("double")).alias("avg_review"),
        F.try_divide(F.col("sum_of_ratings").cast("double"), F.col("number_of_restaurants").cast("double")).alias("avg_ratings"),
    )


FEATURES = ["pickups", "dropoffs", "avg_review", "avg_ratings"]


def cell_features(stats: DataFrame) -> DataFrame:
    """Model input: tip per trip end as label, flows and venue averages as features.

    Rows with a null, NaN or a zero divisor are dropped.  grid_id is carried
    as a key and is never a feature.
    """
    flows = (F.col("pickups") + F.col("dropoffs")).cast("double")
    n = F.col("number_of_restaurants").cast("double")
    out = stats.select(
        F.col("grid_id").cast("int").alias("grid_id"),
        F.try_divide(F.col("tip").cast("double"), F.when(flows != 0, flows)).alias("label"),
        F.col("pickups").cast("double").alias("pickups"),
        F.col("dropoffs").cast("double").alias("dropoffs"),
        F.try_divide(F.col("total_review_cnts").cast("double"), F.when(n != 0, n)).alias("avg_review"),
        F.try_divide(F.col("sum_of_ratings").cast("double"), F.when(n != 0, n)).alias("avg_ratings"),
    )
    return out.na.drop()


def summarize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column.

    One global aggregation (partial per task, one row out), then one output
    row per column.  An empty input still gives a row per column, with n = 0.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__sd"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"{c}__n").cast("bigint").alias("n"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__sd").alias("stddev"),
                F.col(f"{c}__min").alias("min"),
                F.col(f"{c}__max").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def neighbourhood_totals(counts: DataFrame, value: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Sum of ``value`` over each cell's 3x3 block of neighbours on the grid.

    Each cell sends its value to the (up to nine) cells whose block contains
    it, without wrapping across row ends, and one aggregation sums them.  The
    input has at most one row per grid cell.
    """
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (-1, 0, 1) for dc in (-1, 0, 1)])
    r, c = grid.cell_row("grid_id"), grid.cell_col("grid_id")
    sent = (
        counts.select(r.alias("r"), c.alias("c"), F.col(value).alias("v"), F.explode(offsets).alias("o"))
        .select((F.col("r") + F.col("o.dr")).alias("tr"), (F.col("c") + F.col("o.dc")).alias("tc"), "v")
        .where(F.col("tr").between(0, grid.rows - 1) & F.col("tc").between(0, grid.cols - 1))
        .select((F.col("tr") * grid.cols + F.col("tc")).cast("int").alias("grid_id"), "v")
    )
    return sent.groupBy("grid_id").agg(F.sum("v").cast("bigint").alias("block_" + value))
