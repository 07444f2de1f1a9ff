"""Packed products against plain inner products, and mined negatives against brute force, on made-up vectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightcab.llm.hard_negatives import mine_negatives, packed_scores


@pytest.mark.parametrize("size", [0, 1, 130, 2**20, 2**31, 2**60])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size % 97)
    one, two = (np.trunc(rng.uniform(-size, size, (n, 9))) for n in (4, 23))
    whole = [[max(-(2**63) + 1, min(2**63 - 1, sum(int(a) * int(b) for a, b in zip(x, y)))) for y in two] for x in one]
    assert packed_scores(one, two).tolist() == whole
    assert packed_scores(np.abs(one), -np.abs(two))[0, 0] <= 0


def brute_force(rows, step):
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in sorted(rows, key=lambda r: (r[0], r[1]), reverse=True)}
    out = set()
    for a, (label, vector) in rows.items():
        if a % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in rows.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out |= {(a, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(hard)}
    return out


def test_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(3)), [float(x) for x in np.round(rng.normal(size=8) / 3, 1)]) for i in range(300)]
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(60)]  # copies of one vector tie everywhere
    rows += [(2000, 1, [0.5, 0.5]), (2005, 2, [])]
    odd = [(None, 1, [1.0]), (3000, None, [1.0]), (3005, 1, None), (3010, 1, [None, 1.0]), (3015, 1, [math.nan]), (3020, 1, [math.inf])]
    df = spark.createDataFrame(rows + rows[:20] + odd, "vec_id long, label int, embedding array<double>").repartition(7)
    got = mine_negatives(df.withColumn("rank", F.lit("x")).withColumn("vector", F.lit(0)), F.col("vec_id") % 5 == 0).collect()
    expected = brute_force(rows, 5)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_empty_table(spark):
    assert mine_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.col("vec_id") % 5 == 0).count() == 0
