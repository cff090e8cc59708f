"""Totals that must agree across reports of the same star."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.plans import entrypoints as jobs
from starloom.plans.rental import current_payments


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_cuboids_and_rollups_add_up_to_the_fact(spark, sf001):
    star = jobs.star(spark, sf001)
    fact_total = _total(star.facts, "sales_amount")
    for name in ("olap_cuboid", "olap_roll_up", "olap_drill_down"):
        assert _total(getattr(jobs, name)(spark, sf001), "revenue") == fact_total, name
    grand = jobs.rollup_month_country(spark, sf001).where(F.col("month").isNull()).collect()
    assert len(grand) == 1 and grand[0].revenue == fact_total
    for gid_rows in jobs.full_cube(spark, sf001).groupBy("grouping_id").agg(F.sum("revenue").alias("t")).collect():
        assert gid_rows.t == fact_total
    labelled = jobs.rollup_labelled(spark, sf001).where(F.col("Month") == "Sub-total").collect()
    assert [r.Country for r in labelled] == ["total_month_wise"] and labelled[0].revenue == fact_total


def test_fact_plus_quarantine_is_every_current_payment(spark, sf001):
    src = jobs.sources(spark, sf001)
    star = jobs.star(spark, sf001)
    cur = current_payments(src.payments)
    assert star.facts.count() + star.quarantine.count() == cur.count()
    assert _total(cur, "amount") == _total(star.facts, "sales_amount") + _total(star.quarantine, "amount")
    keys = star.fact_sales().select("sales_key")
    n = keys.count()
    assert keys.agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first() == (1, n, n)
