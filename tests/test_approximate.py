"""Approximate and randomized queries stay within their stated error bounds."""

import math

import numpy as np

from nightcab.plans import models, trip_reports
from tests.helpers import duck_rows, sf_dir

BOX_TRIPS = """
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(tpep_pickup_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
               THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
            CASE WHEN regexp_full_match(tpep_dropoff_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
               THEN try_strptime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') END AS te
  FROM taxi_trips
  WHERE pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0
)
SELECT CAST(trunc((pickup_latitude - 40.7e0) / 0.002e0) AS BIGINT) * 120
       + CAST(trunc((pickup_longitude + 74.02e0) / 0.001e0) AS BIGINT) AS g, ts, te, fare_amount FROM t
"""


def quantile_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below <= math.ceil((q + 0.01) * n) and upto >= math.floor((q - 0.01) * n)


def test_distinct_cells_per_day(spark):
    base = sf_dir("sf0.01")
    exact = {d: n for d, n in duck_rows(base, f"SELECT CAST(ts AS DATE), count(DISTINCT g) FROM ({BOX_TRIPS}) WHERE ts IS NOT NULL GROUP BY 1")}
    got = {r.date: r.cells for r in trip_reports.approx_distinct_pickup_cells_per_day(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] + 1 for d in exact)


def test_fare_quantiles(spark):
    base = sf_dir("sf0.01")
    fares = {}
    for g, f in duck_rows(base, f"SELECT g, fare_amount FROM ({BOX_TRIPS}) WHERE ts IS NOT NULL AND fare_amount IS NOT NULL"):
        fares.setdefault(g, []).append(f)
    rows = trip_reports.approx_fare_quantiles_by_cell(spark, base).collect()
    assert {r.grid_id for r in rows} == set(fares)
    for r in rows:
        vals = fares[r.grid_id]
        assert r.n == len(vals)
        assert quantile_ok(vals, r.p50, 0.5) and quantile_ok(vals, r.p95, 0.95)


def test_duration_quantiles(spark):
    base = sf_dir("sf0.01")
    durs = {}
    for g, s in duck_rows(base, f"SELECT g, date_diff('second', ts, te) FROM ({BOX_TRIPS}) WHERE ts IS NOT NULL AND te IS NOT NULL AND te >= ts"):
        durs.setdefault(g, []).append(s)
    rows = trip_reports.trip_duration_quantiles(spark, base).collect()
    assert {r.grid_id for r in rows} == set(durs)
    for r in rows:
        assert r.n == len(durs[r.grid_id])
        assert quantile_ok(durs[r.grid_id], r.p50, 0.5) and quantile_ok(durs[r.grid_id], r.p90, 0.9)


def test_heavy_hitters_include_the_hot_cell(spark):
    base = sf_dir("sf0.01")
    rows = trip_reports.approx_top_pickup_cells(spark, base).collect()
    assert any(r.grid_id == 3026 for r in rows)


def test_sampled_tip_rate_bounds(spark):
    base = sf_dir("sf0.1")
    fraction = 0.05
    exact = {p: (n, m, s) for p, n, m, s in duck_rows(
        base, "SELECT payment_type, count(tip_amount), avg(tip_amount), stddev_pop(tip_amount) FROM taxi_trips GROUP BY 1")}
    got = trip_reports.sampled_tip_rate(spark, base, fraction=fraction, seed=3).collect()
    for r in got:
        n, mean, sd = exact[r.payment_type]
        if n >= 10000:
            assert abs(r.sampled_rows - fraction * n) <= 4 * math.sqrt(fraction * n)
            assert abs(r.mean_tip - mean) <= 4 * sd / math.sqrt(r.sampled_rows)


def test_kmeans_centres_are_a_local_optimum(spark):
    base = sf_dir("sf0.01")
    centres = models.pickup_clusters_in_box(spark, base, k=6, max_iter=60, seed=2).collect()
    pts = np.array(duck_rows(base, """SELECT pickup_latitude, pickup_longitude FROM taxi_trips
        WHERE pickup_latitude BETWEEN 40.7e0 AND 40.85e0 AND pickup_longitude BETWEEN -74.02e0 AND -73.9e0"""))
    c = np.array([[r.lat, r.lon] for r in centres])
    assert len(c) == 6 and len({tuple(x) for x in c}) == 6
    assign = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    for i in range(len(c)):
        members = pts[assign == i]
        assert len(members) > 0
        assert np.linalg.norm(members.mean(0) - c[i]) <= 1e-4


def test_cluster_demand_agrees_with_its_centres(spark):
    base = sf_dir("sf0.01")
    rows = models.cluster_night_demand(spark, base, k=5, seed=4).collect()
    centres = {(r.cluster, r.lat, r.lon) for r in rows}
    assert len({c for c, _, _ in centres}) == len(centres)
    total = sum(r.trips for r in rows)
    night = duck_rows(base, f"SELECT count(*) FROM ({BOX_TRIPS}) WHERE hour(ts) >= 22 OR hour(ts) <= 3")[0][0]
    assert total == night


def test_registered_cluster_settings_reach_a_local_optimum(spark):
    base = sf_dir("sf0.01")
    centres = models.pickup_clusters(spark, base).collect()
    pts = np.array(duck_rows(base, "SELECT pickup_latitude, pickup_longitude FROM taxi_trips "
                                   "WHERE pickup_latitude IS NOT NULL AND pickup_longitude IS NOT NULL"))
    c = np.array([[r.lat, r.lon] for r in centres])
    assign = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(-1).argmin(1)
    for i in range(len(c)):
        members = pts[assign == i]
        assert len(members) > 0
        assert np.linalg.norm(members.mean(0) - c[i]) <= 1e-4
