"""Calendar expressions on hand-picked days, including year and leap-day edges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starloom.functions.calendar import date_key, week_of_year_sunday, weekend_flag

# (date, date_key, Sunday-based week, weekend by the warehouse rule)
CASES = [
    (dt.date(1999, 12, 31), 991231, 52, False),
    (dt.date(2000, 1, 1), 101, 0, False),
    (dt.date(2000, 1, 2), 102, 1, True),
    (dt.date(2000, 2, 29), 229, 9, False),
    (dt.date(2000, 12, 31), 1231, 53, True),
    (dt.date(2005, 5, 29), 50529, 22, True),
]


def test_calendar_values(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "d date")
    got = df.select(
        "d",
        date_key("d").alias("k"),
        week_of_year_sunday("d").alias("w"),
        weekend_flag("d").alias("we"),
    ).orderBy("d").collect()
    assert [(r.d, r.k, r.w, r.we) for r in got] == CASES


def test_true_weekend_option(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),)], "d date")
    got = df.select(weekend_flag("d", (5, 6)).alias("we")).collect()
    assert [r.we for r in got] == [True, True]


def test_four_digit_keys_and_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(1905, 5, 24, 23, 59),)], "t timestamp_ntz")
    r = df.select(date_key("t").alias("a"), date_key("t", four_digit_year=True).alias("b")).first()
    assert (r.a, r.b) == (50524, 19050524)


def test_week_matches_strftime_over_decades(spark):
    # Every day of 1990-2030 against Python's %U (weeks start on Sunday).
    days = spark.range(0, 14975).select(F.date_add(F.lit(dt.date(1990, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {r.d: r.w for r in days.select("d", week_of_year_sunday("d").alias("w")).collect()}
    assert all(int(d.strftime("%U")) == w for d, w in got.items())
