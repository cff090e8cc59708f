"""Tables that are stored once and then kept current: customer history and revenue cube."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from helpers import assert_same, base_tables, duck, payment, rows_of, tiny_sources
from starloom.plans import cube_refresh, customer_history
from starloom.sources.store import PartedTable, VersionedTable


def test_customer_history_matches_sql_and_repeats(spark, sf001):
    con = duck(sf001)
    for _ in range(2):
        assert_same(customer_history.customer_history(spark, sf001), con, customer_history.CUSTOMER_HISTORY_SQL)


def test_change_closes_the_version_before_it(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/customers")
    schema = "customer_id long, start_date date, district string, city string, country string"
    customer_history.apply_changes(table, spark.createDataFrame([(1, dt.date(2000, 1, 1), "a", "b", "c")], schema))
    change = spark.createDataFrame([(1, dt.date(2000, 5, 1), "x", "y", "z")], schema)
    for _ in range(2):
        found = rows_of(customer_history.apply_changes(table, change))
        assert found == [
            (1, 1, 1, "a", "b", "c", dt.date(2000, 1, 1), dt.date(2000, 5, 1), False),
            (2, 1, 2, "x", "y", "z", dt.date(2000, 5, 1), dt.date(9999, 12, 31), True)]


def test_revenue_cube_matches_sql(spark, sf001):
    assert_same(cube_refresh.refresh_revenue_cube(spark, sf001).select(
        "title", "month", "city", "total_rev", "sales", "previous_rev", "change"), duck(sf001), cube_refresh.REFRESH_REVENUE_CUBE_SQL)


def test_refresh_moves_corrected_payments_and_repeats_nothing(spark, scratch):
    def day(month, n=1):
        return dt.datetime(2000, month, n)

    first = [payment(1, 7001, 8001, 5, day(1)), payment(2, 7002, 8002, 3, day(2)), payment(3, 7002, 8002, 4, day(3))]
    later = [payment(1, 7001, 8001, 6, day(1), day(6)),       # corrected
             payment(2, 7002, 8002, None, day(2), day(6))]    # no longer valid
    src = tiny_sources(spark, **{**base_tables(), "payments": first + later})
    cube_refresh.refresh(spark, src, scratch, day(5))
    expected = [("Alpha", 1, "Hillview", 6.0, 1, 5.0, "changed"), ("Beta", 3, "Riverton", 4.0, 1, 4.0, "same")]
    for _ in range(2):
        assert rows_of(cube_refresh.refresh(spark, src, scratch)) == expected


def test_refresh_after_a_stop_between_facts_and_cube(spark, scratch):
    """Facts of a refresh whose cube was never committed are not counted, and only changed parts are written."""
    day = [dt.datetime(2000, 1, n + 1) for n in range(9)]
    first = [payment(i, 7001, 8001, 1 + i, day[0]) for i in range(30)]
    later = [payment(3, 7001, 8001, 50, day[0], day[6]), payment(31, 7002, 8002, 2, day[6])]
    src = tiny_sources(spark, **{**base_tables(), "payments": first + later})
    cube_refresh.refresh(spark, src, scratch, day[5], part_width=10)
    facts = PartedTable(spark, f"{scratch}/facts", "payment_id", 10)
    stopped = facts.current().withColumn("sales_amount", F.lit(77).cast("decimal(5,2)"))
    facts.replace([0, 1, 2], stopped)
    expected = [("Alpha", 1, "Hillview", 511.0, 30, 465.0, "changed"), ("Beta", 1, "Riverton", 2.0, 1, None, "new")]
    assert rows_of(cube_refresh.refresh(spark, src, scratch, part_width=10)) == expected
    assert facts.current().agg(F.sum("sales_amount")).first()[0] == 513
    versions = [{r.path for r in facts._newest(v)} for v in (1, 3)]
    assert len(versions[0] & versions[1]) == 2 and len(versions[1]) == 4
