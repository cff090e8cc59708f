"""Plan shape: built-in operators only, no cross joins, filters reach the scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from starloom.plans import entrypoints as jobs


def physical_plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = [
    "star_revenue_cube", "normalized_revenue_cube", "olap_cuboid", "olap_slice", "olap_dice",
    "olap_roll_up", "olap_drill_down", "rollup_month_country", "rollup_month_country_rating",
    "rollup_labelled", "grouping_sets", "full_cube", "rollup_customer_geography", "top_films",
    "top_cities", "top_customers_per_city", "top_films_per_store", "customer_cohorts",
    "running_revenue_by_store", "moving_average_7d", "month_over_month_growth",
    "median_amount_by_rating", "revenue_by_language", "check_foreign_keys", "payment_duplicates_report",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_cross_joins(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


@pytest.mark.parametrize("name", ["running_revenue_by_store", "moving_average_7d", "customer_cohorts",
                                  "top_customers_per_city", "month_over_month_growth"])
def test_windows_are_partitioned(spark, sf001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf001))
    windows = [b for b in plan.split("\n\n") if b.startswith("(") and b.split("\n")[0].endswith(" Window")]
    assert windows
    for block in windows:
        args = [line for line in block.split("\n") if line.startswith("Arguments:")][0]
        partition_keys = re.search(r"\) AS [^\]]*\], \[(.*?)\](?:, \[|$)", args)
        assert partition_keys and partition_keys.group(1).strip(), args


def test_slice_filter_reaches_the_film_scan(spark, sf001):
    plan = physical_plan(jobs.olap_slice(spark, sf001))
    assert "EqualTo(rating,PG-13)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = physical_plan(jobs.top_districts(spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert [sorted(s.split(",")) for s in schemas] == [["city_id:bigint", "district:string"]]


def test_heavy_hitters_run_in_the_jvm(spark, sf001):
    plan = physical_plan(jobs.approx_top_films(spark, sf001))
    assert "MapInPandas" not in plan and "approx_top_k" in plan


def test_latest_versions_are_found_without_sorting(spark, sf001):
    plan = physical_plan(jobs.payment_latest_version(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan and "Sort [" not in plan
