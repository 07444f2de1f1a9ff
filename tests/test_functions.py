"""Grid arithmetic, hour windows and strict wall-clock parsing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nightcab.functions.grid import DEFAULT_GRID, Grid
from nightcab.functions.text import category_names, collapse_whitespace
from nightcab.functions.times import in_hours, parse_us_date, parse_wallclock

GRID_CASES = [
    (40.7, -74.02, True, 0),
    (40.85, -73.9, True, 8999),
    (40.751, -73.9905, True, 3029),
    (40.75, -73.991, True, 2908),
    (40.749, -73.8705, False, 3029),
    (40.699, -74.0205, False, 0),
    (0.0, 0.0, False, -2367980),
]


def test_grid_cells_and_box(spark):
    df = spark.createDataFrame([(a, b) for a, b, _, _ in GRID_CASES], "lat double, lon double")
    rows = df.select(DEFAULT_GRID.contains("lat", "lon").alias("inb"), DEFAULT_GRID.cell("lat", "lon").alias("g")).collect()
    assert [(r.inb, r.g) for r in rows] == [(c, g) for _, _, c, g in GRID_CASES]


def test_null_coordinates_have_no_cell_and_are_outside(spark):
    df = spark.createDataFrame([(None, -73.99), (40.75, None)], "lat double, lon double")
    rows = df.select(DEFAULT_GRID.cell("lat", "lon").alias("g"), DEFAULT_GRID.contains("lat", "lon").alias("b")).collect()
    assert all(r.g is None and r.b is not True for r in rows)
    assert DEFAULT_GRID.contains("lat", "lon") is not None and df.where(DEFAULT_GRID.contains("lat", "lon")).count() == 0


def test_cell_centres_round_trip(spark):
    ids = spark.range(0, 9000).select(F.col("id").cast("int").alias("g"))
    g = DEFAULT_GRID
    centre_lat = g.corner_lat("g") + F.lit(g.lat_step / 2)
    centre_lon = g.corner_lon("g") + F.lit(g.lon_step / 2)
    back = ids.select("g", g.cell(centre_lat, centre_lon).alias("b"))
    assert back.where(F.col("g") != F.col("b")).count() == 0


def test_custom_grid_columns():
    assert Grid(lat_step=0.004, lon_step=0.002).cols == 60
    assert DEFAULT_GRID.cols == 120 and DEFAULT_GRID.rows == 75


@pytest.mark.parametrize("text,expected", [
    ("2015-03-08 02:30:00", dt.datetime(2015, 3, 8, 2, 30)),  # spring-forward gap keeps its written value
    ("2015-12-31 23:59:59", dt.datetime(2015, 12, 31, 23, 59, 59)),
    ("2015-02-30 12:00:00", None),
    ("2015-01-01 23:59:60", None),
    ("15-01-01 10:00:00", None),
    ("2015/03/05 22:14:09", None),
    ("2015-03-05T22:14:09", None),
    ("2015-03-05 22:14:9", None),
    (" 2015-03-05 22:14:09", None),
    ("2015-03-05 22:14:09Z", None),
    ("2015-03-05 24:00:00", None),
    ("NULL", None),
    ("", None),
    (None, None),
])
def test_strict_wallclock_parsing(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_wallclock("s").alias("t")).first().t
    assert got == expected


def test_a_wallclock_time_is_read_in_one_step(spark):
    parsed = spark.createDataFrame([], "written string").select(parse_wallclock(F.col("written")).alias("t"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert "substring" not in plan and plan.count("cast(") == 1


def test_hour_windows(spark):
    times = ["2015-01-01 22:00:00", "2015-01-01 03:59:59", "2015-01-01 21:59:59", "2015-01-01 04:00:00",
             "2015-01-01 20:00:00", "2015-01-01 23:59:59", "2015-01-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in times], "s string").withColumn("h", F.hour(parse_wallclock("s")))
    rows = df.select("s", in_hours(F.col("h"), 22, 3).alias("night"), in_hours(F.col("h"), 20, 23).alias("ev")).collect()
    got = {r.s[11:]: (r.night, r.ev) for r in rows}
    assert got["22:00:00"] == (True, True)
    assert got["03:59:59"] == (True, False)
    assert got["21:59:59"] == (False, True)
    assert got["04:00:00"] == (False, False)
    assert got["20:00:00"] == (False, True)
    assert got["23:59:59"] == (True, True)
    assert got["00:00:00"] == (True, False)


def test_us_dates(spark):
    df = spark.createDataFrame([("12/31/2015",), ("02/30/2015",), ("1/31/2015",), ("",)], "s string")
    assert [r.d for r in df.select(parse_us_date("s").alias("d")).collect()] == [dt.date(2015, 12, 31), None, None, None]


def test_whitespace_collapse_is_idempotent(spark):
    # Addresses made up for the test.
    raw = ["  12 MAIN ST \t NEW\nYORK NY  10001  ", "   ", None, "A  B"]
    df = spark.createDataFrame([(r,) for r in raw], "a string").select(collapse_whitespace("a").alias("c"))
    once = [r.c for r in df.collect()]
    assert once == ["12 MAIN ST NEW YORK NY 10001", "", None, "A B"]
    twice = [r.c for r in df.select(collapse_whitespace("c").alias("c")).collect()]
    assert twice == once


def test_category_names(spark):
    texts = ["[['Pizza', 'pizza'], [\"Children's Clothing\", 'childcloth']]", "None", "[]",
             "[['Bars', 'bars'], ['Pubs', 'pubs'], ['Dive Bars', 'divebars']]"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.n for r in df.select(category_names("c").alias("n")).collect()]
    assert got == [["Pizza", "Children's Clothing"], [], [], ["Bars", "Pubs", "Dive Bars"]]
