"""The per-cell night statistics (the spatial join) and what is read from it.

``cell_stats_job`` is the job entry point: trip input, venue input and an
output location.  It scans the trips once, aggregates both trip ends by cell
in one shuffle, joins the (grid-bounded) venue aggregate, writes the cell
table and exposes it to SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import NIGHT_HOURS
from nightcab.operators import cells, trips as trip_ops
from nightcab.schemas import CELL_STATS_COLUMNS, CELL_STATS_SCHEMA
from nightcab.session import work_dir
from nightcab.sources.tables import read_table, read_trips, read_venue_points, table_path


def build_cell_stats(trips: DataFrame, venue_points: DataFrame, mode: str = trip_ops.COMPAT,
                     grid: Grid = DEFAULT_GRID, hours: tuple[int, int] = NIGHT_HOURS,
                     amount: str = "tip_amount") -> DataFrame:
    """One row per cell with night pickups, dropoffs, tip and a venue."""
    flows = trip_ops.trip_flows(trips, grid=grid, mode=mode, hours=hours, amount=amount)
    venues = cells.venue_cell_stats(venue_points, grid=grid)
    return cells.join_cells(flows, venues, grid=grid)


def save_cell_stats(spark: SparkSession, stats: DataFrame, out_path: str, view: str | None = "cell_stats") -> DataFrame:
    """Write the cell table as Parquet and read it back (cutting the lineage).

    The table is small (at most one row per grid cell); the read-back frame
    is what later steps use, so nothing upstream is recomputed.
    """
    stats.select(*CELL_STATS_COLUMNS).write.mode("errorifexists").parquet(out_path)
    saved = spark.read.schema(CELL_STATS_SCHEMA).parquet(out_path)
    if view:
        saved.createOrReplaceTempView(view)
    return saved


def cell_stats_job(spark: SparkSession, trips_path: str, venues_path: str, out_path: str,
                   mode: str = trip_ops.COMPAT, grid: Grid = DEFAULT_GRID,
                   hours: tuple[int, int] = NIGHT_HOURS, view: str | None = "cell_stats") -> DataFrame:
    """Read trips and venue points with declared schemas, build and save the cell table."""
    trips = read_trips(spark, trips_path)
    venues = read_venue_points(spark, venues_path)
    stats = build_cell_stats(trips, venues, mode=mode, grid=grid, hours=hours)
    return save_cell_stats(spark, stats, out_path, view=view)


def night_cell_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell night statistics of yellow trips starting in the box."""
    return cell_stats_job(spark, table_path(base_dir, "taxi_trips"), table_path(base_dir, "venue_points"),
                          work_dir(spark, "night_cell_stats"))


def night_cell_stats_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cell night statistics counting dropoffs and positive tips of trips ending in the box."""
    return cell_stats_job(spark, table_path(base_dir, "taxi_trips"), table_path(base_dir, "venue_points"),
                          work_dir(spark, "night_cell_stats_corrected"), mode=trip_ops.CORRECTED,
                          view="cell_stats_corrected")


def custom_grid_cell_stats(spark: SparkSession, base_dir: str, grid: Grid | None = None,
                           hours: tuple[int, int] = (20, 2)) -> DataFrame:
    """Per-cell night statistics on a caller-chosen grid and hour window.

    The defaults here are a coarser grid (0.004 by 0.002 degrees) and an
    evening-to-early-morning window, 20:00 to 02:59.
    """
    grid = grid or Grid(lat_step=0.004, lon_step=0.002)
    return cell_stats_job(spark, table_path(base_dir, "taxi_trips"), table_path(base_dir, "venue_points"),
                          work_dir(spark, "custom_grid_cell_stats"), grid=grid, hours=hours, view=None)


def export_csv(df: DataFrame, out_path: str) -> None:
    """A small report as one headed CSV file."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).csv(out_path)


def hotspot_report(spark: SparkSession, base_dir: str, k: int = 10, days: float = 365.0) -> DataFrame:
    """Top-k night hotspots, exported as headed CSV."""
    stats = night_cell_stats(spark, base_dir)
    report = cells.hotspots(stats, k=k, days=days)
    export_csv(report, work_dir(spark, "hotspot_report"))
    return report


def hotspot_report_corrected(spark: SparkSession, base_dir: str, k: int = 10, days: float = 365.0) -> DataFrame:
    """Top-k hotspots from the corrected cell statistics, exported as headed CSV."""
    stats = night_cell_stats_corrected(spark, base_dir)
    report = cells.hotspots(stats, k=k, days=days)
    export_csv(report, work_dir(spark, "hotspot_report_corrected"))
    return report


def cell_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model input per cell: tip-rate label and four features."""
    return cells.cell_features(night_cell_stats(spark, base_dir))


def cell_stats_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min and max of each model-input column."""
    return cells.summarize(cell_features(spark, base_dir), ["label", *cells.FEATURES])


def trip_grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and dropoff cell and box membership of every yellow trip."""
    return trip_ops.trip_cells(read_table(spark, base_dir, "taxi_trips"))


def cell_neighbourhood_flows(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Night pickups per cell with the total over its 3x3 block of cells."""
    flows = trip_ops.trip_flows(read_table(spark, base_dir, "taxi_trips"), grid=grid)
    pickups = flows.where(F.col("pickups") > 0).select("grid_id", "pickups")
    blocks = cells.neighbourhood_totals(pickups, "pickups", grid=grid)
    # Both sides hold at most one row per box cell.
    return pickups.join(cells.bounded_broadcast(blocks, grid.max_cells), "grid_id", "left").select(
        "grid_id", "pickups", F.coalesce("block_pickups", F.col("pickups")).alias("block_pickups")
    )


# Tuple text of the cell table, dropoffs before pickups:
# (grid_id,(((dropoffs,pickups),tip),(number_of_restaurants,total_review_cnts,sum_of_ratings)))
TUPLE_TEXT_ORDER = ["grid_id", "dropoffs", "pickups", "tip", "number_of_restaurants", "total_review_cnts", "sum_of_ratings"]


def to_tuple_text(stats: DataFrame) -> DataFrame:
    def s(c: str):
        return F.col(c).cast("string")

    return stats.select(
        F.concat(
            F.lit("("), s("grid_id"), F.lit(",((("), s("dropoffs"), F.lit(","), s("pickups"), F.lit("),"), s("tip"),
            F.lit("),("), s("number_of_restaurants"), F.lit(","), s("total_review_cnts"), F.lit(","),
            s("sum_of_ratings"), F.lit(")))"),
        ).alias("value")
    )


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Read tuple text back: drop the parentheses, bind fields in tuple order."""
    ddl = ", ".join(f"{c} {CELL_STATS_SCHEMA[c].dataType.simpleString()}" for c in TUPLE_TEXT_ORDER)
    lines = spark.read.text(path)
    parsed = lines.select(F.from_csv(F.translate("value", "() ", ""), ddl).alias("r")).select("r.*")
    return parsed.select(*CELL_STATS_COLUMNS)


def read_cell_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_STATS_SCHEMA).option("header", True).csv(path)


def cell_stats_text_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the cell table as tuple text and as CSV, and read both back."""
    stats = night_cell_stats(spark, base_dir)
    out = work_dir(spark, "cell_stats_text_roundtrip")
    to_tuple_text(stats).write.mode("errorifexists").text(f"{out}/tuples")
    stats.write.mode("errorifexists").option("header", True).csv(f"{out}/csv")
    from_csv = read_cell_stats_csv(spark, f"{out}/csv")
    from_csv.createOrReplaceTempView("cell_stats_csv_copy")
    return read_tuple_text(spark, f"{out}/tuples")
