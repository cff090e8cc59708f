"""The plans taken when dimensions are too large to broadcast: salted shuffle joins.

Setting the broadcast row limit to zero makes every checked broadcast
fall back to its shuffle path, which is what runs on large data.
"""

from __future__ import annotations

import contextlib
import io

import pytest

from helpers import assert_same, duck
from starloom.operators.joins import MAX_ROWS_SETTING
from starloom.plans import entrypoints as jobs
from starloom.plans import building_blocks, normalized, rental, rental_activity, star_reports


@pytest.fixture()
def no_broadcasts(spark):
    spark.conf.set(MAX_ROWS_SETTING, "0")
    yield
    spark.conf.unset(MAX_ROWS_SETTING)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.fact_sales, rental.FACT_SALES_SQL),
        (jobs.payment_quarantine, rental.PAYMENT_QUARANTINE_SQL),
        (jobs.olap_cuboid, star_reports.OLAP_CUBOID_SQL),
        (jobs.top_customers_per_city, star_reports.TOP_CUSTOMERS_PER_CITY_SQL),
        (jobs.top_payments, normalized.TOP_PAYMENTS_SQL),
        (jobs.overdue_customers, normalized.OVERDUE_CUSTOMERS_SQL),
        (jobs.join_chain, building_blocks.JOIN_CHAIN_SQL),
        (jobs.distinct_rows, building_blocks.DISTINCT_ROWS_SQL),
        (jobs.star_from_spec, rental_activity.RENTAL_ACTIVITY_FACT_SQL),
    ],
)
def test_shuffle_path_matches(spark, odd, no_broadcasts, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)


def test_shuffle_path_salts_the_hot_account(spark, odd, no_broadcasts):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        jobs.payment_quarantine(spark, odd).explain()
    assert "_salt" in buf.getvalue()
