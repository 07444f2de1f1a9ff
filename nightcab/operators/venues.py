"""Venue operators: licence-to-venue matching and venue export parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightcab.functions.text import categories_text, category_names, collapse_whitespace
from nightcab.operators.spatial import nearest_sites, radius_pairs
from nightcab.schemas import VENUE_EXPORT_FIELDS, VENUE_EXPORT_HEADER

# Category aliases a licence may be matched to: the two parent categories of
# places that serve drinks.
MATCH_ALIASES = ("restaurants", "nightlife")


def has_alias(categories: str, aliases: tuple[str, ...]) -> F.Column:
    return F.exists(F.col(categories), lambda c: c["alias"].isin(*aliases))


def licence_venue_pairs(licences: DataFrame, directory: DataFrame, radius_m: float = 20.0,
                        salt: int = 8) -> DataFrame:
    """Every (licence row, venue) pair within ``radius_m``: license_s_no, id, distance_m."""
    lic = licences.select("license_s_no", F.col("latitude").alias("_llat"), F.col("longitude").alias("_llon"))
    ven = directory.select("id", F.col("lat").alias("_vlat"), F.col("lon").alias("_vlon"))
    pairs = radius_pairs(lic, ven, radius_m, "_llat", "_llon", "_vlat", "_vlon", salt=salt)
    return pairs.select("license_s_no", "id", "distance_m")


def match_candidates(directory: DataFrame, aliases: tuple[str, ...] = MATCH_ALIASES) -> DataFrame:
    """Venues with a position and a matching category alias."""
    return directory.where(has_alias("categories", aliases) & F.col("lat").isNotNull() & F.col("lon").isNotNull())


def match_licences(licences: DataFrame, directory: DataFrame, radius_m: float = 20.0,
                   aliases: tuple[str, ...] = MATCH_ALIASES) -> DataFrame:
    """Each licence with ``id``, its nearest candidate venue within the radius (ties to the smaller id), and distance_m.

    Licences without a candidate in range drop out.  Rows that repeat a serial
    are copies and count once, and licences at one position are matched once.
    """
    lic = licences.dropDuplicates(["license_s_no"]).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    sites = match_candidates(directory, aliases).select("id", "lat", "lon")
    spots = nearest_sites(lic.select("latitude", "longitude").distinct(), sites, radius_m, "latitude", "longitude", "lat", "lon")
    return lic.join(spots.where(F.col("id").isNotNull()).hint("merge"), ["latitude", "longitude"])


def enrich_licences(licences: DataFrame, directory: DataFrame, radius_m: float = 20.0,
                    aliases: tuple[str, ...] = MATCH_ALIASES) -> DataFrame:
    """One record per matched venue, positioned at the licence that won it.

    After the nearest-venue pick, matches whose venue has no address line
    drop (no fallback to another venue); each venue then keeps the match of
    its smallest licence serial.  The result carries the winning licence's
    serial and type beside the venue record.
    """
    lic = licences.select("license_s_no", "license_type_name", "address", "latitude", "longitude")
    ven = directory.select("id", "name", "rating", "review_count", "categories", "address_lines")
    matched = match_licences(lic, directory, radius_m, aliases).join(ven, "id").where(F.size("address_lines") > 0)
    record = F.struct(
        "license_s_no", "license_type_name", "name", "rating", "review_count", "categories", "address_lines",
        "address", "latitude", "longitude",
    )
    per_venue = matched.groupBy("id").agg(F.min_by(record, F.col("license_s_no")).alias("r"))
    return per_venue.select(
        "id",
        F.col("r.name").alias("name"),
        F.col("r.rating").alias("rating"),
        F.col("r.review_count").alias("review_count"),
        categories_text("r.categories").alias("categories"),
        F.get(F.col("r.address_lines"), 0).alias("address"),
        collapse_whitespace("r.address").alias("orig_add"),
        F.col("r.latitude").alias("lat"),
        F.col("r.longitude").alias("long"),
        F.col("r.license_s_no").alias("license_s_no"),
        F.col("r.license_type_name").alias("license_type_name"),
    )


ENRICHED_COLUMNS = ["id", "name", "rating", "review_count", "categories", "address", "orig_add", "lat", "long"]


def venue_points_from_matches(matches: DataFrame) -> DataFrame:
    """Matched venues as the venue points the cell join reads."""
    return matches.select(
        F.col("review_count").alias("review"), F.col("rating").cast("float").alias("rating"), "lat", "long"
    )


# --- export text -----------------------------------------------------------

def _is_header(lines: DataFrame, header: str) -> F.Column:
    return (F.col("line_no") == 1) | (F.col("line") == F.lit(header))


QUOTED = r'"[^"]*"'


def csv_field_count(line: F.Column) -> F.Column:
    """Number of fields of a CSV line with double-quote quoting.

    A doubled quote ends one quoted stretch and begins the next, so what is
    left outside the stretches are the commas between fields.
    """
    unquoted = F.regexp_replace(line, QUOTED, "")
    return F.size(F.split(unquoted, ",", -1))


def parse_venue_export(lines: DataFrame) -> DataFrame:
    """Venue export lines as typed rows, plus ``field_count``.

    Header lines (line 1 of a file, or equal to the header) and blank lines
    are skipped.  Fields are parsed with double-quote quoting and doubled
    inner quotes.  Numbers that are empty or do not parse become null.
    """
    body = lines.where(~_is_header(lines, VENUE_EXPORT_HEADER) & (F.trim("line") != ""))
    ddl = ", ".join(f"`{c}` string" for c in VENUE_EXPORT_FIELDS)
    parsed = body.select(
        "file_name", "line_no",
        csv_field_count(F.col("line")).alias("field_count"),
        F.from_csv("line", ddl, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("f"),
    )
    return parsed.select(
        "file_name", "line_no", "field_count",
        F.col("f.id").alias("id"),
        F.trim("f.review_count").try_cast("int").alias("review"),
        F.trim("f.rating").try_cast("double").alias("rating"),
        F.trim("f.lat").try_cast("double").alias("lat"),
        F.trim("f.long").try_cast("double").alias("long"),
        category_names(F.col("f.categories")).alias("category_names"),
    )


CLEAN_EXPORT_COLUMNS = ["file_name", "line_no", "id", "review", "rating", "lat", "long", "category_names"]


def repair_ragged(lines: DataFrame) -> DataFrame:
    """Repair lines split naively on commas by removing the category tokens.

    With m comma-separated tokens (trailing empty ones kept),
    n = (m - 9) div 2; the 2n tokens from 0-based index 2 on are removed.
    """
    body = lines.where(~_is_header(lines, VENUE_EXPORT_HEADER))
    tokens = F.split(F.col("line"), ",", -1)
    m = F.size(tokens)
    n = F.expr("(size(split(line, ',', -1)) - 9) div 2")
    kept = F.when(n > 0, F.concat(F.slice(tokens, 1, 2), F.slice(tokens, n * 2 + 3, m - n * 2 - 2))).otherwise(tokens)
    out = body.select("file_name", "line_no", kept.alias("fields"))
    return out.withColumn("field_count", F.size("fields"))
