"""Approximate and exact statistics against brute force."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from starloom.operators.stats import heavy_hitters, median_of_counts
from starloom.plans import entrypoints as jobs


def test_exact_median_against_python(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(-50, 500) / 4) for g in ("a", "b", "c") for _ in range(rng.randint(1, 400))]
    rows += [("odd", 1.0), ("odd", 3.0), ("even", 1.0), ("even", 2.0), ("even", 2.0), ("even", 10.0)]
    rows += [("none", None), ("even", None)]
    counts = spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").agg(F.count("*").alias("n"))
    got = {r.g: r.median for r in median_of_counts(counts, ["g"], "v", "n").collect()}
    assert got.pop("none") is None
    for g, median in got.items():
        assert median == statistics.median([v for k, v in rows if k == g and v is not None])


def test_heavy_hitters_bounds(spark):
    rng = random.Random(3)
    keys = [1] * 3000 + [2] * 600 + [3] * 60 + [rng.randint(100, 5000) for _ in range(6340)]
    rng.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in [*keys, None]], "k long").repartition(4)
    got = {r.k: r.estimate for r in heavy_hitters(df, "k", support=0.05, tracked=1000).collect()}
    n, eps = len(keys) + 1, 3.5 / 1000
    assert {1, 2} <= set(got)
    for k, est in got.items():
        assert keys.count(k) >= (0.05 - 2 * eps) * n and abs(est - keys.count(k)) <= eps * n


def test_approximate_reports_against_exact(spark, sf001):
    exact = {r.month: r.customers for r in jobs.active_customers_by_month(spark, sf001).collect()}
    approx = {r.month: r.customers_estimate for r in jobs.approx_active_customers_by_month(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    star = jobs.star(spark, sf001)
    facts = star.facts.join(star.dim_movie.select("movie_key", "rating", "title"), "movie_key")
    values = {}
    for r in facts.select("rating", "sales_amount").collect():
        values.setdefault(r.rating, []).append(r.sales_amount)
    for r in jobs.approx_payment_quantiles(spark, sf001).collect():
        vs = sorted(values[r.rating])
        n = len(vs)
        assert r.facts == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert q in vs
            lo, hi = vs.index(q) + 1, n - vs[::-1].index(q)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n

    counts = {r.movie_key: r.c for r in star.facts.groupBy("movie_key").agg(F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    got = {r.movie_key: r.sales_estimate for r in jobs.approx_top_films(spark, sf001).collect()}
    assert all(k in got for k, c in counts.items() if c >= 0.005 * n)
    assert all(counts[k] >= 0.004 * n and abs(est - counts[k]) <= 0.001 * n for k, est in got.items())
