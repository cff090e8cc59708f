"""Level shifts, forecasts and drivers of change against brute force over the same sums."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from math import log

import numpy as np
import pytest

from helpers import assert_same, duck, rows_of, sql_rows
from starloom.plans import change_drivers, store_weeks
from starloom.plans import entrypoints as jobs


def brute_runs(values):
    n = len(values)
    price = 2 * log(n) * sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2 if n > 1 else 0
    options = []
    for cuts in range(n):
        for inner in combinations(range(1, n), cuts):
            starts = (0, *inner)
            parts = [values[a:b] for a, b in zip(starts, (*inner, n), strict=True)]
            cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) + price for p in parts)
            options.append((round(cost, 9), len(starts), starts))
    return list(min(options)[2])


@pytest.mark.parametrize("seed", range(8))
def test_runs_are_the_cheapest(seed):
    rng = random.Random(seed)
    level = 0.0
    values = []
    for _ in range(rng.randint(1, 11)):
        level = level if rng.random() < 0.7 else rng.choice([0, 1, 5])
        values.append(level + rng.choice([0, 0, 0.2, -0.1]))
    assert store_weeks.level_runs(np.array(values)) == brute_runs(values)


def test_constant_series_has_one_run():
    assert store_weeks.level_runs(np.zeros(60)) == [0] and store_weeks.level_runs(np.full(7, 0.1)) == [0]
    assert store_weeks.level_runs(np.array([0.1] * 30 + [0.4] * 30)) == [0, 30]


def test_store_level_shifts(spark, sf001):
    con = duck(sf001)
    _, weekly = sql_rows(con, store_weeks.WEEKLY_REVENUE_SQL)
    total, sales = defaultdict(float), {}
    for store, week, revenue in weekly:
        total[week] += revenue
        sales[store, week] = revenue
    weeks = sorted(w for w, t in total.items() if t > 0)
    runs = defaultdict(list)
    for store, run, start, end, level in rows_of(jobs.store_level_shifts(spark, sf001)):
        runs[store].append((run, start, end, level))
    assert set(runs) == {r[0] for r in con.sql("SELECT store_id FROM stores").fetchall()}
    for store, found in runs.items():
        share = np.array([sales.get((store, w), 0) / total[w] for w in weeks])
        starts = store_weeks.level_runs(share)
        assert [(r[0], weeks.index(r[1])) for r in sorted(found)] == list(enumerate(starts, 1))
        assert sorted(found)[-1][2] == weeks[-1]
        for _, start, end, level in found:
            assert level == pytest.approx(share[weeks.index(start):weeks.index(end) + 1].mean())


def test_weekly_revenue(spark, odd):
    assert_same(store_weeks.weekly_revenue(jobs.star(spark, odd)), duck(odd), store_weeks.WEEKLY_REVENUE_SQL)


def test_forecast_beats_last_year(spark, sf001):
    _, weekly = sql_rows(duck(sf001), store_weeks.WEEKLY_REVENUE_SQL)
    sales = {(s, w): r for s, w, r in weekly}
    found = rows_of(jobs.forecast_store_revenue(spark, sf001))
    assert len(found) == 13 * len({r[0] for r in found}) and {r[1] for r in found} == {dt.date(2002, 12, 29) + dt.timedelta(7 * i) for i in range(13)}
    assert all(revenue == sales.get((store, week), 0) for store, week, revenue, _ in found)
    error = sum(abs(forecast - revenue) for _, _, revenue, forecast in found)
    last_year = sum(abs(sales.get((store, week - dt.timedelta(364)), 0) - revenue) for store, week, revenue, _ in found)
    assert error <= 0.9 * last_year


def test_forecast_ignores_later_sales(spark, sf001):
    from dataclasses import replace

    star = jobs.star(spark, sf001)
    known = replace(star, facts=star.facts.where("date_key < 21229 or date_key > 500000"))
    forecasts = [{r[:2]: r[3] for r in rows_of(store_weeks.forecast_store_revenue(s))} for s in (star, known)]
    assert forecasts[0] == pytest.approx(forecasts[1])


def brute_drivers(profiles, ranks=5):
    by_month = defaultdict(list)
    for month, *values, revenue in profiles:
        by_month[month].append((values, revenue))
    found = set()
    for month, rows in by_month.items():
        before = by_month.get((month - dt.timedelta(1)).replace(day=1), [])
        now, then = sum(r for _, r in rows), sum(r for _, r in before)
        if now <= 0 or then <= 0:
            continue
        cells = defaultdict(lambda: [0, 0, set()])
        for side, part in enumerate((before, rows)):
            for i, (values, revenue) in enumerate(part):
                for n in (1, 2, 3):
                    for chosen in combinations(range(5), n):
                        text = "; ".join(f"{change_drivers.ATTRIBUTES[a]}={str(values[a]).lower() if a == 1 else values[a]}" for a in chosen)
                        cell = cells[n, text]
                        cell[side] += revenue
                        cell[2].add((side, i))
        scored = []
        for (n, text), (previous, revenue, sales) in cells.items():
            expected = previous * now / then
            size = abs(revenue) + abs(expected)
            scored.append((-(revenue - expected) ** 2 / size if size else 0, n, text, previous, revenue, sales))
        taken, rank = set(), 0
        for score, _, text, previous, revenue, sales in sorted(scored, key=lambda s: (round(s[0], 7), *s[1:3])):
            if -score >= 0.01 and rank < ranks and not taken & sales:
                taken |= sales
                rank += 1
                found.add((month, rank, text, round(previous, 2), round(revenue, 2)))
    return found


def test_change_drivers(spark, sf001):
    _, profiles = sql_rows(duck(sf001), change_drivers.MONTHLY_PROFILES_SQL)
    rows = rows_of(jobs.revenue_change_drivers(spark, sf001))
    assert {(*r[:3], round(r[3], 2), round(r[4], 2)) for r in rows} == brute_drivers(profiles) and len(rows) > 100


def test_change_drivers_keep_few_sums(spark, monkeypatch):
    """A month's sales are kept once, not once for each group that they are in."""
    months = [dt.date(2000, m, 1) for m in (1, 2, 3)]
    rows = [(m, c, w, None, "G", s, 10 * s + i) for i, m in enumerate(months) for c in ("A", None) for w in (True, False) for s in range(5)]
    profiles = spark.createDataFrame(rows, "month date, customer_country string, is_weekend boolean, language string, rating string, store_key long, revenue long")
    kept, materialize = [], change_drivers.materialize
    monkeypatch.setattr(change_drivers, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    found = rows_of(change_drivers.change_drivers(profiles, change_drivers.ATTRIBUTES, least_score=0.0001))
    assert found and {r[0] for r in found} == set(months[1:]) and kept[0].count() == len(rows)
    assert not any(kind.startswith("array") for frame in kept for _, kind in frame.dtypes)
