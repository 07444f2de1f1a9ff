"""Opening hours, the search for the nearest site, and demand in space and time, against plain Python. All rows are made up."""

import datetime as dt
import math
import random
from collections import Counter

import numpy as np

from nightcab.operators import hours
from nightcab.plans import demand, nightlife
from nightcab.sources.tables import read_table
from tests.helpers import same_rows, sf_dir, spark_rows


def weekly(rows):
    """The minutes of the week at which a venue is open."""
    return {m % hours.WEEK for s, e in rows for m in range(s, e)}


def test_closings_equal_a_search_of_every_minute(spark):
    rng = random.Random(4)
    venues = {f"v{i}": [] for i in range(60)}
    for rows in venues.values():
        for _ in range(rng.randint(1, 9)):
            start = rng.choice([0, 10080 - 60, rng.randrange(0, hours.WEEK, 30)])
            rows.append((start, start + rng.choice([30, 60, 600, 1440])))
    venues["always"] = [(d * 1440, d * 1440 + 1440) for d in range(7)]
    venues["into Monday"] = [(6 * 1440 + 1200, 7 * 1440 + 120), (120, 180)]
    df = spark.createDataFrame([(v, s, e) for v, rows in venues.items() for s, e in rows * 2], "venue_id string, start int, end int")
    want = {(v, e % hours.WEEK) for v, rows in venues.items() for _, e in rows if e % hours.WEEK not in weekly(rows)}
    got = spark_rows(hours.closings(df))
    assert len(got) == len(want) and set(got) == want
    assert ("into Monday", 180) in want and not any(v == "always" for v, _ in want)


def test_malformed_hours_are_left_out(spark):
    rows = [("a", 0, "22:00", "02:00"), ("a", 6, "10:00", "10:00"), ("b", 1, "24:30", "02:00"), ("b", 1, "9pm", "02:00"), ("b", 1, None, "02:00"),
            ("b", 1, "7:00", "08:00"), ("b", 1, "07:00\n", "08:00"), ("b", 9, "07:00", "08:00")]
    df = spark.createDataFrame(rows, "venue_id string, day int, opens string, closes string")
    assert sorted(spark_rows(hours.openings(df))) == [("a", 1320, 1560), ("a", 6 * 1440 + 600, 7 * 1440 + 600)]


def trip(when, lat=40.75, lon=-73.99, **more):
    return {"tpep_pickup_datetime": when, "pickup_latitude": lat, "pickup_longitude": lon} | more


def test_a_pickup_between_two_closings_counts_once(spark):
    directory = spark.createDataFrame([("a", 40.75, -73.99), ("far", 41.0, -73.99), ("no hours", 40.75, -73.99)], "id string, lat double, lon double")
    # Monday 23:50 to 00:10 on Tuesday, closed for five minutes, and open again until 00:20.
    week = [("a", 0, "23:50", "00:10"), ("a", 1, "00:15", "00:20"), ("far", 6, "20:00", "00:00")]
    week = spark.createDataFrame(week, "venue_id string, day int, opens string, closes string")
    times = ["2015-06-01 23:39:59", "2015-06-01 23:40:00", "2015-06-02 00:09:59", "2015-06-02 00:10:00", "2015-06-02 00:12:00", "2015-06-02 00:49:59",
             "2015-06-02 00:50:00", "2015-06-03 00:12:00", "not a time"]
    trips = spark.createDataFrame([trip(t) for t in times])
    got = {r.id: (r.closings, r.pickups_before, r.pickups_after) for r in nightlife.pickups_around_closing(trips, directory, week).collect()}
    assert got == {"a": (2, 4, 3), "far": (1, 0, 0)}


def test_a_closing_on_the_hour_needs_one_slot(spark):
    closings = spark.createDataFrame([("a", 0), ("b", 120), ("c", 10050), ("d", 1445), ("e", 10079)], "venue_id string, minute int")
    found = {}
    for r in nightlife._closing_slots(closings).collect():
        found.setdefault(r.venue_id, []).append(r)
    assert {v: len(rows) for v, rows in found.items()} == {"a": 1, "b": 1, "c": 2, "d": 2, "e": 2}
    for venue_id, minute in closings.collect():
        for side, around in (("before", range(minute - 30, minute)), ("after", range(minute, minute + 30))):
            # A slot begins half an hour before a full hour.
            held = {(r.slot * 60 - 30 + i) % hours.WEEK for r in found[venue_id] for i in range(64) if r[side] >> i & 1}
            assert held == {m % hours.WEEK for m in around}


def test_hotspot_scores_equal_a_dense_cube(spark):
    rng = np.random.default_rng(5)
    first = dt.date(2015, 2, 27)
    cubes = Counter((int(d), int(r), int(c)) for d, r, c in zip(rng.integers(0, 6, 900), rng.choice([0, 1, 40, 73, 74], 900), rng.choice([0, 1, 60, 118, 119], 900)))
    cubes[(0, 0, 0)] += 1
    cubes[(5, 74, 119)] += 5000
    dense = np.zeros((6, 75, 120))
    for at, n in cubes.items():
        dense[at] = n
    n, mean, sd = dense.size, dense.mean(), dense.std()
    want = []
    for (d, r, c), x in cubes.items():
        block = dense[max(d - 1, 0) : d + 2, max(r - 1, 0) : r + 2, max(c - 1, 0) : c + 2]
        w, t = block.size, block.sum()
        want.append((first + dt.timedelta(d), r * 120 + c, x, int(t), float((t - mean * w) / (sd * math.sqrt((n * w - w * w) / (n - 1))))))
    counts = spark.createDataFrame([(d, g, x) for d, g, x, _, _ in want], "date date, grid_id int, pickups long")
    same_rows(spark_rows(demand.getis_ord(counts)), want)
    assert demand.getis_ord(counts.limit(0)).count() == 0


def test_forecast_beats_the_mean_and_ignores_the_future(spark):
    cutoff, last = "2015-12-01", dt.date(2015, 12, 31)
    base = sf_dir("sf0.01")
    rows = demand.night_demand_forecast(spark, base, cutoff).collect()
    counts = {(r.date, r.grid_id): r.pickups for r in demand.daily_night_pickups(read_table(spark, base, "taxi_trips")).collect()}
    end = dt.date.fromisoformat(cutoff)
    past = Counter()
    for (date, cell), n in counts.items():
        past[cell] += n if date < end else 0
    past = +past
    days = (end - min(d for d, _ in counts)).days
    assert {(r.date, r.grid_id) for r in rows} == {(end + dt.timedelta(i), c) for i in range(31) for c in past} and max(r.date for r in rows) == last
    assert all(r.pickups == counts.get((r.date, r.grid_id), 0) and r.prediction >= 0 for r in rows)
    error = sum((r.pickups - r.prediction) ** 2 for r in rows)
    assert error <= 1.05**2 * sum((r.pickups - past[r.grid_id] / days) ** 2 for r in rows)

    table = spark.createDataFrame([(d, c, n) for (d, c), n in counts.items()], "date date, grid_id int, pickups int")
    early = demand.forecast_night_demand(demand.fit_night_demand(table.where(f"date < '{cutoff}'"), cutoff), cutoff)
    same_rows(spark_rows(early), [(r.date, r.grid_id, r.prediction) for r in rows])


def test_forecast_follows_the_rhythm_of_busy_cells(spark):
    days = [dt.date(2015, 1, 5) + dt.timedelta(i) for i in range(330)]
    rows = [(d, 1, 300 if d.weekday() == 5 else 30) for d in days] + [(days[-1], 2, 1)]
    model = demand.fit_night_demand(spark.createDataFrame(rows, "date date, grid_id int, pickups int"), "2015-12-01")
    got = {(r.grid_id, r.weekday): r.expected for r in model.collect()}
    assert abs(got[1, 5] - 300) < 10 and abs(got[1, 2] - 30) < 3 and 0 < got[2, 2] < got[2, 5] < 0.2
    assert demand.fit_night_demand(spark.createDataFrame([], "date date, grid_id int, pickups int"), "2015-12-01").count() == 0
