"""Venue jobs: licence matching, export cleaning and venue-side reports."""

from __future__ import annotations

import itertools
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.times import NIGHT_HOURS, in_hours, parse_wallclock
from nightcab.operators import venues as venue_ops
from nightcab.operators.spatial import counts_around, nearest_sites
from nightcab.plans.cell_stats import build_cell_stats, save_cell_stats
from nightcab.session import work_dir
from nightcab.sources.tables import read_table
from nightcab.sources import fs
from nightcab.sources.text import parse_trip_lines as parse_lines

log = logging.getLogger(__name__)


def licence_venue_candidates(spark: SparkSession, base_dir: str, radius_m: float = 20.0) -> DataFrame:
    """All licence/venue pairs within a radius, with their distance."""
    return venue_ops.licence_venue_pairs(
        read_table(spark, base_dir, "licences"), read_table(spark, base_dir, "venue_directory"), radius_m
    )


def enrich_licences_job(spark: SparkSession, licences: DataFrame, directory: DataFrame, out_path: str,
                        radius_m: float = 20.0) -> tuple[DataFrame, int]:
    """Match licences to venues, save the venues (Parquet, and CSV with a header).

    Returns the saved matches and the number of venues kept, counted while
    writing.
    """
    matches = venue_ops.enrich_licences(licences, directory, radius_m)
    kept = Observation("venues_kept")
    matches.observe(kept, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(f"{out_path}/parquet")
    saved = spark.read.parquet(f"{out_path}/parquet")
    saved.select(*venue_ops.ENRICHED_COLUMNS).write.mode("errorifexists").option("header", True).csv(
        f"{out_path}/csv"
    )
    n = int(kept.get["n"])
    log.info("venues kept: %d", n)
    fs.write_text(spark, f"{out_path}/venues_kept.txt", str(n))
    return saved, n


def _enriched(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    saved, _ = enrich_licences_job(
        spark, read_table(spark, base_dir, "licences"), read_table(spark, base_dir, "venue_directory"),
        work_dir(spark, job),
    )
    return saved


def enrich_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences matched to the nearest restaurant or nightlife venue within 20 m."""
    return _enriched(spark, base_dir, "enrich_licences").select(*venue_ops.ENRICHED_COLUMNS)


def licence_venue_cell_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full chain: matched venues as the venue side of the night cell table."""
    matches = _enriched(spark, base_dir, "licence_venue_cell_stats")
    points = venue_ops.venue_points_from_matches(matches)
    stats = build_cell_stats(read_table(spark, base_dir, "taxi_trips"), points)
    return save_cell_stats(spark, stats, work_dir(spark, "licence_venue_cell_stats") + "/cells", view=None)


def licence_type_venue_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings and review counts of matched venues by the licence type that won them."""
    m = _enriched(spark, base_dir, "licence_type_venue_ratings")
    return m.groupBy("license_type_name").agg(
        F.count(F.lit(1)).alias("venues"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        F.avg(F.col("review_count").cast("double")).alias("avg_review_count"),
    )


def stable_matches(licences: DataFrame, directory: DataFrame, radius_m: float = 20.0) -> DataFrame:
    """One-to-one matches that no licence and venue would both leave for each other: license_s_no, id, distance_m.

    Both sides prefer whom they are nearer to, ties going to the smaller id or
    serial.  In every round each licence proposes to the nearest venue still
    free, and each venue to its nearest free licence; those who chose each other are matched
    for good, as neither can do better.  The nearest free pair always is among them,
    so every round makes a match until no free licence and venue are in reach.
    A round stores one choice each, never the pairs, whose number grows with the square of a crowded block.
    """
    spark, out = licences.sparkSession, work_dir(licences.sparkSession, "stable_matches")
    free = {
        "license_s_no": licences.dropDuplicates(["license_s_no"]).select("license_s_no", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
        "id": venue_ops.match_candidates(directory).select("id", "lat", "lon"),
    }
    free = {key: side.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()) for key, side in free.items()}
    for n in itertools.count():
        chosen = {}
        for key, other in (("license_s_no", "id"), ("id", "license_s_no")):
            sites = free[other].withColumnsRenamed({"lat": "site_lat", "lon": "site_lon"})
            choice = nearest_sites(free[key], sites, radius_m, "lat", "lon", "site_lat", "site_lon").where(F.col(other).isNotNull())
            choice.write.mode("errorifexists").parquet(f"{out}/choices/{n}/{key}")
            chosen[key] = spark.read.schema(choice.schema).parquet(f"{out}/choices/{n}/{key}")
        matches = chosen["license_s_no"].join(chosen["id"].select("license_s_no", "id"), ["license_s_no", "id"])
        matches = matches.select("license_s_no", "id", "distance_m")
        matches.write.mode("errorifexists").parquet(f"{out}/matches/{n}")
        found = spark.read.schema(matches.schema).parquet(f"{out}/matches/{n}")
        if found.isEmpty():
            return spark.read.schema(matches.schema).parquet(*(f"{out}/matches/{i}" for i in range(n + 1)))
        # Who found nobody in reach never will, so only the others go on.
        free = {key: side.join(found.select(key), key, "left_anti").select(key, "lat", "lon") for key, side in chosen.items()}


def stable_licence_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each licence with a venue of its own, where one is in reach."""
    return stable_matches(read_table(spark, base_dir, "licences"), read_table(spark, base_dir, "venue_directory"))


def proximity_counts(trips: DataFrame, venues: DataFrame, radius_m: float = 50.0, hours=NIGHT_HOURS) -> DataFrame:
    """Night dropoffs within ``radius_m`` of each venue (0 when none).

    Dropoffs are first counted per exact position (partial aggregation
    collapses repeats before any shuffle), then per small cell, so that a
    crowded block is not paired with all of its venues.  The positions are stored,
    since every size of cells is counted from them.
    """
    spark = trips.sparkSession
    night = in_hours(F.hour(parse_wallclock("tpep_pickup_datetime")), *hours)
    spots = (
        trips.where(night & F.col("dropoff_latitude").isNotNull() & F.col("dropoff_longitude").isNotNull())
        .groupBy(F.col("dropoff_latitude").alias("_dlat"), F.col("dropoff_longitude").alias("_dlon"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    stored = f"{work_dir(spark, 'proximity_counts')}/positions"
    spots.write.mode("errorifexists").parquet(stored)
    spots = spark.read.schema(spots.schema).parquet(stored)
    sites = venues.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "id", F.col("lat").alias("_vlat"), F.col("lon").alias("_vlon")
    )
    parts = counts_around(spots, sites, radius_m, "_dlat", "_dlon", "_vlat", "_vlon", count="_n")
    counts = parts.groupBy("id").agg(F.sum("_n").cast("bigint").alias("night_dropoffs"))
    return sites.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("night_dropoffs", F.lit(0).cast("bigint")).alias("night_dropoffs")
    )


def venue_proximity_dropoffs(spark: SparkSession, base_dir: str, radius_m: float = 50.0) -> DataFrame:
    return proximity_counts(read_table(spark, base_dir, "taxi_trips"), read_table(spark, base_dir, "venue_directory"),
                            radius_m)


def venue_category_cells(spark: SparkSession, base_dir: str, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Per cell: directory venues, how many are restaurants or nightlife, mean rating."""
    d = read_table(spark, base_dir, "venue_directory").where(grid.contains("lat", "lon"))
    return d.groupBy(grid.cell("lat", "lon").alias("grid_id")).agg(
        F.count(F.lit(1)).alias("venues"),
        F.count_if(venue_ops.has_alias("categories", ("restaurants",))).alias("restaurants"),
        F.count_if(venue_ops.has_alias("categories", ("nightlife",))).alias("nightlife"),
        F.avg("rating").alias("avg_rating"),
    )


def clean_export(lines: DataFrame, out_path: str) -> DataFrame:
    """Parse export lines; write good rows, rejects and venue points.

    Lines without exactly ten fields are set aside under ``rejects``.
    Returns the clean rows as stored; there may be none.
    """
    parsed = venue_ops.parse_venue_export(lines).withColumn("outcome", F.when(F.col("field_count") == 10, "clean").otherwise("rejects"))
    parsed.write.mode("errorifexists").partitionBy("outcome").parquet(f"{out_path}/parsed")
    clean = lines.sparkSession.read.schema(parsed.schema).parquet(f"{out_path}/parsed").where(F.col("outcome") == "clean")
    clean.select("review", "rating", "lat", "long").write.mode("errorifexists").parquet(f"{out_path}/venue_points")
    return clean.drop("outcome")


def clean_venue_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exported venue CSV text as typed venue rows with category names."""
    clean = clean_export(read_table(spark, base_dir, "venue_export_lines"), work_dir(spark, "clean_venue_export"))
    return clean.select(*venue_ops.CLEAN_EXPORT_COLUMNS)


def repair_venue_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive comma split of export lines with the category tokens removed."""
    return venue_ops.repair_ragged(read_table(spark, base_dir, "venue_export_lines"))


def first_per_id(clean: DataFrame) -> DataFrame:
    """One row per venue id: the earliest (file_name, line_no), with how many rows had that id."""
    rec = F.struct(*venue_ops.CLEAN_EXPORT_COLUMNS)
    return (
        clean.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(rec, F.struct("file_name", "line_no")).alias("r"), F.count(F.lit(1)).alias("batches"))
        .select(*[F.col(f"r.{c}").alias(c) for c in venue_ops.CLEAN_EXPORT_COLUMNS], "batches")
    )


def venue_export_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per venue across all export batches."""
    parsed = venue_ops.parse_venue_export(read_table(spark, base_dir, "venue_export_lines"))
    return first_per_id(parsed.where(F.col("field_count") == 10))


def parse_trip_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw yellow CSV text as typed rows; malformed lines are also written to a quarantine table."""
    out = work_dir(spark, "parse_trip_lines")
    parsed = parse_lines(read_table(spark, base_dir, "trip_lines"))
    parsed.write.mode("errorifexists").partitionBy("malformed").parquet(out)
    rows = spark.read.schema(parsed.schema).parquet(out)
    return rows.select(*[c for c in parsed.columns if c != "malformed"])


def address_matches(licences: DataFrame, directory: DataFrame,
                    aliases: tuple[str, ...] = venue_ops.MATCH_ALIASES) -> DataFrame:
    """Each licence's venue found by its address text rather than its position.

    A venue matches a licence when its first address line, upper-cased with
    white space collapsed, begins the licence's lookup address (followed by
    a space or the end).  Every leading word sequence of the address is
    looked up among the venues' lines, which is a plain equi-join.  Among
    several hits the restaurant or nightlife venue wins, then the smaller
    id.  The distance between the licence and venue positions is reported
    to show where text and coordinates disagree.  Both sides are shuffled, as
    the word sequences take many times the room of the licences they come from.
    """
    from nightcab.functions.geo import haversine_m
    from nightcab.functions.text import collapse_whitespace

    lic = licences.dropDuplicates(["license_s_no"]).select(
        "license_s_no", F.upper(collapse_whitespace("address")).alias("_addr"), "latitude", "longitude"
    )
    words = F.split("_addr", " ")
    starts = F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.array_join(F.slice(words, 1, n), " "))
    lic = lic.where(F.col("_addr") != "").withColumn("_line", F.explode(starts))
    ven = directory.where(F.size("address_lines") > 0).select(
        "id", "name", "lat", "lon", venue_ops.has_alias("categories", aliases).alias("_fits"),
        F.upper(collapse_whitespace(F.get(F.col("address_lines"), 0))).alias("_line"),
    )
    pairs = lic.join(ven.where(F.col("_line") != "").hint("merge"), "_line")
    best = pairs.groupBy("license_s_no").agg(
        F.min_by(F.struct("id", "name", "_line", "latitude", "longitude", "lat", "lon"),
                 F.struct((~F.col("_fits")).alias("k"), F.col("id"))).alias("m")
    )
    return best.select(
        "license_s_no", F.col("m.id").alias("id"), F.col("m.name").alias("name"),
        F.col("m._line").alias("venue_address"),
        haversine_m("m.latitude", "m.longitude", "m.lat", "m.lon").alias("distance_m"),
    )


def licence_address_venue_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return address_matches(read_table(spark, base_dir, "licences"), read_table(spark, base_dir, "venue_directory"))


def match_agreement(licences: DataFrame, directory: DataFrame, radius_m: float = 20.0) -> DataFrame:
    """Per county: licences matched by coordinates, by address text, by both,
    and how often both pick the same venue."""
    by_position = venue_ops.match_licences(licences, directory, radius_m).select(
        "license_s_no", F.col("id").alias("position_id")
    )
    by_address = address_matches(licences, directory).select("license_s_no", F.col("id").alias("address_id"))
    lic = licences.dropDuplicates(["license_s_no"]).select("license_s_no", "county_name")
    both = lic.join(by_position, "license_s_no", "left").join(by_address, "license_s_no", "left")
    agree = F.col("position_id") == F.col("address_id")
    return both.groupBy("county_name").agg(
        F.count(F.lit(1)).alias("licences"),
        F.count("position_id").alias("position_matches"),
        F.count("address_id").alias("address_matches"),
        F.count_if(F.col("position_id").isNotNull() & F.col("address_id").isNotNull()).alias("both_matched"),
        F.count_if(F.coalesce(agree, F.lit(False))).alias("same_venue"),
    ).withColumn("agreement", F.try_divide(F.col("same_venue").cast("double"), F.col("both_matched").cast("double")))


def licence_match_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_agreement(read_table(spark, base_dir, "licences"), read_table(spark, base_dir, "venue_directory"))
