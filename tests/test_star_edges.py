"""The star on small hand-written tables: versions, rejects, lookups and keys."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from helpers import TS, base_tables, payment, tiny_sources
from starloom.operators.keys import dense_sequence
from starloom.plans import building_blocks, normalized, star_reports
from starloom.plans.rental import build_star_frames

D1 = dt.datetime(2001, 3, 4, 10, 0)
D2 = dt.datetime(2001, 4, 5, 11, 0)


def _sources(spark, payments, **overrides):
    tables = base_tables()
    tables["payments"] = payments
    tables.update(overrides)
    return tiny_sources(spark, **tables)


def test_versions_repeats_and_rejects(spark):
    pays = [
        payment(1, 7001, 8001, 2.5, D1),
        payment(1, 7001, 8001, 2.5, D1),  # delivered twice
        payment(2, 7002, 8002, 4.0, D1, arrived=D1),
        payment(2, 7002, 8002, 5.0, D1, arrived=D2),  # later correction
        payment(3, 7001, None, 1.0, D2),  # no rental
        payment(4, 7001, 8999, 1.0, D2),  # unknown rental
        payment(5, 7999, 8001, 1.0, D2),  # unknown customer
        payment(6, 7001, 8001, None, D2),  # null amount
        payment(7, 7001, 8001, 3.0, dt.datetime(1901, 3, 4)),  # out of the key window
        payment(8, 7001, 8001, -2.0, D2),  # refund
    ]
    star = build_star_frames(_sources(spark, pays))
    facts = {r.payment_id: r for r in star.facts.collect()}
    assert sorted(facts) == [1, 2, 8]
    assert facts[2].sales_amount == decimal.Decimal("5.00")
    assert facts[8].sales_amount == decimal.Decimal("-2.00")
    reasons = {r.payment_id: r.reason for r in star.quarantine.collect()}
    assert reasons == {
        3: "no_rental",
        4: "unknown_rental",
        5: "unknown_customer",
        6: "null_amount",
        7: "date_out_of_range",
    }
    # Dates come from current payments whatever their fate, inside the key window.
    assert sorted(r.date for r in star.dim_date.collect()) == [D1.date(), D2.date()]


def test_dense_keys_are_stable_under_partitioning(spark):
    pays = [payment(i, 7001 + i % 2, 8001 + i % 3, 1 + i % 4, D1 + dt.timedelta(days=i % 5)) for i in range(1, 60)]
    star = build_star_frames(_sources(spark, pays))
    first = {r.sales_key: tuple(r) for r in star.fact_sales().collect()}
    spread = star.facts.repartition(7)
    again = dense_sequence(
        spread, ["date_key", "customer_key", "movie_key", "store_key", "sales_amount", "payment_id"], "sales_key"
    ).drop("payment_id")
    second = {r.sales_key: (r.sales_key, r.date_key, r.customer_key, r.movie_key, r.store_key, r.sales_amount) for r in again.collect()}
    assert sorted(first) == list(range(1, len(first) + 1))
    assert first == second


def test_language_lookup_trims_and_keeps_missing_original(spark):
    star = build_star_frames(_sources(spark, []))
    movies = {r.movie_key: r for r in star.dim_movie.collect()}
    assert movies[1000].language == "English" and movies[1000].original_language is None
    assert movies[1001].original_language == "Dutch"
    assert movies[1002].original_language is None  # id matches no language


def test_duplicate_language_id_fails(spark):
    langs = base_tables()["languages"] + [(100, "Other", TS)]
    star = build_star_frames(_sources(spark, [], languages=langs))
    with pytest.raises(Exception, match="duplicate language_id"):
        star.dim_movie.collect()


def test_unknown_film_language_fails(spark):
    films = base_tables()["films"] + [
        (1003, "Gamma", None, None, 555, None, 3, decimal.Decimal("1.00"), 90,
         decimal.Decimal("9.99"), "G", "Trailers", TS)
    ]
    star = build_star_frames(_sources(spark, [], films=films))
    with pytest.raises(Exception, match="unknown language_id"):
        star.dim_movie.collect()


def test_text_values_are_copied_unchanged(spark):
    star = build_star_frames(_sources(spark, []))
    cust = {r.customer_key: r for r in star.dim_customer.collect()}
    assert cust[7001].first_name == " Ana" and cust[7002].first_name == "BOB"
    stores = {r.store_key: r for r in star.dim_store.collect()}
    assert stores[1].postal_code == "00501" and stores[2].postal_code == "" and stores[2].address2 == ""


def test_same_named_cities_merge_in_reports(spark):
    # Customers 7001 (Hillview) and 7002 (Riverton in another country than store 1's Riverton).
    pays = [payment(1, 7001, 8001, 2.0, D1), payment(2, 7002, 8002, 3.0, D1)]
    src = _sources(spark, pays)
    store_cities = {r.city for r in star_reports.olap_cuboid(build_star_frames(src)).collect()}
    assert store_cities == {"Riverton"}  # stores 1 and 2 are both in a city named Riverton
    geo = star_reports.top_customers_per_city(build_star_frames(src)).collect()
    assert {(r.country, r.city) for r in geo} == {("Aland", "Hillview"), ("Borduria", "Riverton")}


def test_normalized_equals_star(spark):
    pays = [payment(i, 7001 + i % 2, 8001 + i % 3, 1 + i % 4, D1 + dt.timedelta(days=40 * (i % 4))) for i in range(1, 30)]
    src = _sources(spark, pays)
    left = normalized.normalized_revenue_cube(src)
    right = star_reports.star_revenue_cube(build_star_frames(src))
    out = normalized.reconcile_cubes(left, right, ["title", "month", "city"], "total_rev").collect()
    assert [r.status for r in out] == ["both_equal"]


def test_rollup_keeps_real_null_unlabelled(spark):
    # A country named null is made up here to check that labels follow grouping(), not nulls.
    countries = [(1, None, TS), (2, "Borduria", TS)]
    pays = [payment(1, 7001, 8001, 2.0, D1), payment(2, 7002, 8002, 3.0, D2)]
    star = build_star_frames(_sources(spark, pays, countries=countries))
    rows = {(r.Month, r.Country): r.revenue for r in star_reports.rollup_labelled(star).collect()}
    assert ("3", None) in rows  # store 1's country is a real null
    assert rows[("Sub-total", "total_month_wise")] == decimal.Decimal("5.00")


def test_top_k_ties_are_deterministic(spark):
    pays = [payment(i, 7001, 8001 + (i % 3), 1.0, D1) for i in range(1, 7)]
    src = _sources(spark, pays)
    a = star_reports.top_films_per_store(build_star_frames(src)).orderBy("store_key", "rank").collect()
    b = star_reports.top_films_per_store(
        build_star_frames(src.replace(payments=src.payments.repartition(5)))
    ).orderBy("store_key", "rank").collect()
    assert a == b
    assert [r.rank for r in a if r.store_key == 2] == [1, 2]


def test_empty_payments(spark):
    src = _sources(spark, [])
    period = normalized.payment_period(src).collect()
    assert len(period) == 1 and period[0].start_ is None
    assert star_reports.rollup_month_country(build_star_frames(src)).count() == 0


def test_top_districts_cut_is_deterministic(spark):
    addrs = [(i, f"{i} St", None, d, 10, None, "1", TS) for i, d in enumerate(["b", "a", "c", "a", "b", "c"])]
    src = tiny_sources(spark, addresses=addrs)
    got = [(r.district, r.n) for r in normalized.top_districts(src, k=2).collect()]
    assert got == [("a", 2), ("b", 2)]


def test_revenue_reports_are_ordered(spark, sf001):
    from starloom.plans import entrypoints as jobs

    rev = [r.total_rev for r in jobs.star_revenue_cube(spark, sf001).collect()]
    assert rev == sorted(rev, reverse=True)
    films = [r.total_sale for r in jobs.top_films(spark, sf001).collect()]
    assert films == sorted(films, reverse=True) and len(films) == 25
    months = [r.month for r in jobs.revenue_pivot_month_by_rating(spark, sf001).collect()]
    assert months == sorted(months)
    assert F is not None


def test_undated_payments_and_refunds_are_kept(spark):
    """Made-up payments: one without a date, one refund."""
    tables = base_tables()
    tables["payments"] = [payment(1, 7001, 8001, 5, None), payment(2, 7001, 8001, -2, TS), payment(3, 7001, 8001, 7, TS)]
    src = tiny_sources(spark, **tables)
    for job in (building_blocks.date_key_values, building_blocks.date_of_timestamp, building_blocks.date_parts,
                building_blocks.week_of_year, building_blocks.weekend_flags):
        rows = {r[0]: r[1] for r in job(src).collect()}
        assert set(rows) == {1, 2, 3} and rows[1] is None and rows[2] is not None
    assert {r.mnth: float(r.total) for r in building_blocks.derived_table(src).collect()} == {None: 5.0, 1: 5.0}
