"""Each store's weeks: lasting shifts of its share of revenue, and a forecast for the coming quarter.

Facts are summed to one row per store and week; everything after that is small.  Weeks start on Sunday.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.calendar import week_start
from starloom.operators.keys import materialize
from starloom.plans.rental import STAR_SQL, Star

MONEY = "decimal(38,2)"
FORECAST_FROM = dt.date(2002, 12, 29)
FORECAST_WEEKS = 13
YEAR = 52


def weekly_revenue(star: Star) -> DataFrame:
    """``store_key``, ``week_start`` and ``revenue`` of the weeks in which a store has sales."""
    dates = star.dates().select("date_key", week_start("date").alias("week_start"))
    return star.facts.join(dates, "date_key").groupBy("store_key", "week_start").agg(F.sum("sales_amount").cast(MONEY).alias("revenue"))


def level_runs(values: np.ndarray) -> list[int]:
    """Where the runs of a series begin that fit it best: the first is 0.

    The best cut has the least sum of squared deviations from the runs' means and 2 V ln(n) for each run, where V is
    half the mean squared step from value to value.  Of equal cuts, the one with fewer runs is taken, then the earlier one.
    """
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * np.log(n) if n > 1 else 0.0
    x = values - values.mean()
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    close = 1e-12 * squares[-1]
    costs, starts = np.zeros(n + 1), [()]
    for end in range(1, n + 1):
        begin = np.arange(end)
        total = costs[:end] + squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - begin) + price
        best = np.flatnonzero(total <= total.min() + close)
        starts.append(min(((*starts[b], int(b)) for b in best), key=lambda s: (len(s), s)))
        costs[end] = total.min()
    return list(starts[n])


def store_level_shifts(star: Star) -> DataFrame:
    """The runs of weeks in which each store's share of all revenue kept its level.

    Weeks without revenue are skipped; a store without sales in a week has a share of 0.
    """
    weekly = materialize(weekly_revenue(star))
    # One row per week of at most a hundred years.
    totals = weekly.groupBy("week_start").agg(F.sum("revenue").alias("total")).where("total > 0").orderBy("week_start").toPandas()
    weeks, total = totals["week_start"].tolist(), totals["total"].astype(float).to_numpy()

    def runs(store: pd.DataFrame) -> pd.DataFrame:
        sales = dict(zip(store["week_start"], store["revenue"], strict=True))
        share = np.array([float(sales.get(week, 0)) for week in weeks]) / total
        starts = level_runs(share) if weeks else []
        ends = [*starts[1:], len(weeks)]
        return pd.DataFrame({
            "store_key": store["store_key"].iloc[0], "run": range(1, len(starts) + 1), "from_week": [weeks[s] for s in starts],
            "to_week": [weeks[e - 1] for e in ends[:len(starts)]], "level": [share[s:e].mean() for s, e in zip(starts, ends)]})

    stores = star.dim_store.select("store_key").join(weekly, "store_key", "left")
    return stores.groupBy("store_key").applyInPandas(runs, "store_key long, run int, from_week date, to_week date, level double")


def forecast_store_revenue(star: Star, first: dt.date = FORECAST_FROM, weeks: int = FORECAST_WEEKS) -> DataFrame:
    """Expected weekly revenue of each store from the Sunday ``first`` on, beside the revenue that came in.

    One store's weeks vary much, all stores' together little.  So the season is taken from all stores, a year before, and raised by
    the year's growth as of the last ``weeks`` weeks; each store gets its share of the last half year.  Without sales a year before,
    the last weeks' mean takes the season's place.  Only earlier sales count.
    """
    weekly = materialize(weekly_revenue(star))
    before = F.date_diff("week_start", F.lit(first)) / 7  # negative before the forecast begins

    def revenue(start: int, end: int):
        return F.coalesce(F.sum(F.when(before.between(start, end - 1), F.col("revenue"))), F.lit(0)).cast("double")

    recent, year_ago = revenue(-weeks, 0), revenue(-weeks - YEAR, -YEAR)
    growth = F.when((recent > 0) & (year_ago > 0), recent / year_ago)
    known = weekly.where(before < 0)
    base = known.agg(growth.alias("growth"), (recent / weeks).alias("mean"), revenue(-YEAR // 2, 0).alias("half_year")).first()
    season = known.where(before.between(-YEAR, -YEAR + weeks - 1)).groupBy(F.date_add("week_start", 7 * YEAR).alias("week_start")).agg(
        F.sum("revenue").cast("double").alias("season"))
    shares = known.groupBy("store_key").agg((F.greatest(revenue(-YEAR // 2, 0), F.lit(0.0)) / F.lit(base["half_year"] or 1.0)).alias("share"))
    days = F.array(*[F.lit(first + dt.timedelta(7 * i)) for i in range(weeks)])
    expected = F.coalesce(F.col("season") * F.lit(base["growth"]), F.lit(base["mean"]), F.lit(0.0))
    return (
        star.dim_store.select("store_key", F.explode(days).alias("week_start"))
        .join(F.broadcast(season), "week_start", "left").join(shares, "store_key", "left").join(weekly, ["store_key", "week_start"], "left")
        .select("store_key", "week_start", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
                (expected * F.coalesce("share", F.lit(0.0))).alias("forecast"))
    )


# DuckDB statement of the revenue by store and week, used by the tests.
WEEKLY_REVENUE_SQL = STAR_SQL + """
SELECT store_key, CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE) AS week_start, CAST(sum(sales_amount) AS DECIMAL(38,2)) AS revenue
FROM facts JOIN dim_date USING (date_key) GROUP BY ALL
"""
