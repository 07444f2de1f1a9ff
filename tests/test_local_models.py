"""Local models, dense areas and stable matches against plain Python. Unless read from the tables, rows are made up."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np

from nightcab.operators import venues as venue_ops
from nightcab.operators.cells import FEATURES
from nightcab.operators.graphs import components
from nightcab.plans import demand, venues
from nightcab.sources.tables import read_table
from tests.helpers import same_rows, sf_dir, spark_rows
from tests.test_models import frame


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(1000, 1000 + i) for i in range(1, 50)] + [(2001, 2000), (2000, 2001), (3, 3)]
    nodes = {n for e in edges for n in e} | {5000}
    got = components(spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "a long, b long"))
    want = {n: 0 if n <= 300 else 5000 if n == 5000 else n // 1000 * 1000 for n in nodes}
    assert {r.node: r.component for r in got.collect()} == want


def test_dense_areas_equal_a_plain_search(spark):
    trips = read_table(spark, sf_dir("odd"), "taxi_trips")
    spots = demand.night_trips(trips).select("pickup_latitude", "pickup_longitude").collect()
    tiles = Counter((int((a - 40.7) / 0.0002), int((b + 74.02) / 0.00025)) for a, b in spots)
    for parts in (500, 3000):
        near = {t: sum(n for u, n in tiles.items() if (t[0] - u[0]) ** 2 + (t[1] - u[1]) ** 2 <= 16) for t in tiles}
        left, areas = {t for t in tiles if parts * near[t] >= len(spots)}, []
        while left:
            area, ahead = set(), [min(left)]
            while ahead:
                t = ahead.pop()
                area.add(t)
                ahead += [u for u in left - area - set(ahead) if (t[0] - u[0]) ** 2 + (t[1] - u[1]) ** 2 <= 16]
            left -= area
            areas.append((-sum(tiles[t] for t in area), min(area), area))
        want = [(*t, tiles[t], near[t], i + 1, -n) for i, (n, _, area) in enumerate(sorted(areas)) for t in area]
        assert want
        same_rows(spark_rows(demand.dense_areas(trips, parts=parts)), want)
    assert demand.dense_areas(trips.limit(0)).count() == 0


def test_matches_are_stable(spark):
    rng = random.Random(6)
    base = sf_dir("odd")
    lic, directory = read_table(spark, base, "licences"), read_table(spark, base, "venue_directory")
    crowd = [(round(40.75 + rng.uniform(-2e-4, 2e-4), 5), round(-73.99 + rng.uniform(-2e-4, 2e-4), 5)) for _ in range(160)]
    made_l = spark.createDataFrame([(i, *p) for i, p in enumerate(crowd[:80] + crowd[:9])], "license_s_no long, latitude double, longitude double")
    made_v = spark.createDataFrame([(f"v{i}", [("Bars", "nightlife")], *p) for i, p in enumerate(crowd[60:] + crowd[60:70])],
                                   "id string, categories array<struct<name:string,alias:string>>, lat double, lon double")
    for some, where in ((lic, directory), (made_l, made_v)):
        pairs = venue_ops.licence_venue_pairs(some.dropDuplicates(["license_s_no"]), venue_ops.match_candidates(where), 20.0).collect()
        licences, sites = defaultdict(list), defaultdict(list)
        for r in pairs:
            licences[r.license_s_no].append((r.distance_m, r.id))
            sites[r.id].append((r.distance_m, r.license_s_no))
        got = spark_rows(venues.stable_matches(some, where))
        of_licence, of_site = {s: (d, i) for s, i, d in got}, {i: (d, s) for s, i, d in got}
        assert got and len(of_licence) == len(of_site) == len(got)
        worst = (math.inf,)
        assert not [r for r in pairs if (r.distance_m, r.id) < of_licence.get(r.license_s_no, worst) and (r.distance_m, r.license_s_no) < of_site.get(r.id, worst)]
    assert venues.stable_matches(lic.limit(0), directory).count() == 0
