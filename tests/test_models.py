"""Model operators against NumPy closed forms and planted structure."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from nightcab.plans import models as plans


def frame(spark, rows):
    return spark.createDataFrame(rows, "grid_id int, label double, pickups double, dropoffs double, avg_review double, avg_ratings double")


def planted(n=120, noise=0.05, seed=3):
    rng = random.Random(seed)
    rows = []
    for g in range(n):
        x = [rng.uniform(10, 5000), rng.uniform(10, 6000), rng.uniform(1, 800), rng.choice([1.0, 2.5, 3.0, 4.5, 5.0])]
        y = 0.4 + 1e-4 * x[0] - 5e-5 * x[1] + 2e-4 * x[2] + 0.05 * x[3] + rng.gauss(0, noise)
        rows.append((g, y, *x))
    return rows


def numpy_ridge(rows, reg):
    X = np.array([r[2:] for r in rows])
    y = np.array([r[1] for r in rows])
    mx, my = X.mean(0), y.mean()
    C = (X - mx).T @ (X - mx) / len(y)
    c = (X - mx).T @ (y - my) / len(y)
    s = y.std()
    w = np.linalg.solve(C + (reg / s) * np.diag(np.diag(C)), c)
    return w, my - w @ mx


def test_kmeans_finds_planted_clusters(spark):
    rng = random.Random(2)
    centres = [(40.72, -74.0), (40.78, -73.96), (40.84, -73.93)]
    pts = [(c[0] + rng.gauss(0, 0.001), c[1] + rng.gauss(0, 0.001)) for c in centres for _ in range(200)]
    got = plans.cluster_points(spark.createDataFrame(pts, "lat double, lon double"), 3, 30, seed=1)
    got = sorted((round(a, 2), round(b, 2)) for _, a, b in got)
    assert got == sorted((round(a, 2), round(b, 2)) for a, b in centres)


def test_encoder_fit_then_load(spark, tmp_path):
    stats = spark.createDataFrame([(9,), (10,), (2,)], "grid_id int")
    first, fitted = plans.fit_or_load(stats, str(tmp_path / "enc"))
    second, fitted_again = plans.fit_or_load(stats, str(tmp_path / "enc"))
    assert fitted and not fitted_again
    rows = {r.grid_id: (r.grid_id_index, r.grid_id_index_vect) for r in plans.encode(second, stats).collect()}
    # Equal counts: indexed in text order, so "10" < "2" < "9"; the last index is all zeros.
    assert rows[10] == (0.0, [1.0, 0.0]) and rows[2] == (1.0, [0.0, 1.0]) and rows[9] == (2.0, [0.0, 0.0])


def test_split_is_layout_independent(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("int").alias("grid_id"))
    a = {r.grid_id: r.split for r in plans.split_cells(df.repartition(7)).collect()}
    b = {r.grid_id: r.split for r in plans.split_cells(df.coalesce(1)).collect()}
    assert a == b
    n_test = sum(1 for v in a.values() if v == "test")
    assert abs(n_test - 200) <= 3 * math.sqrt(0.09 * 2000) + 1
