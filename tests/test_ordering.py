"""Slices and running totals against plain Python."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from cadence.functions.ordering import count_at_most
from cadence.operators.ordered import running_total


def test_slice_search_matches_bisect(spark):
    rnd = random.Random(1)
    for n in (0, 1, 5, 64, 65, 300):
        cuts = sorted(rnd.uniform(0, 1000) for _ in range(n))
        xs = [rnd.uniform(-10, 1010) for _ in range(200)] + cuts[:10]
        df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", count_at_most(cuts, F.col("x")).alias("s"))
        assert all(r.s == bisect.bisect_right(cuts, r.x) for r in df.collect()), n


def test_running_total_matches_python(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 50)) for i in rnd.sample(range(10_000), 700)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(5)
    for slices in (1, 3, 17):
        got = {r.k: r.total for r in running_total(df, "k", "v", "total", slices=slices).collect()}
        acc, want = 0, {}
        for k, v in sorted(rows):
            acc += v
            want[k] = acc
        assert got == want, slices
