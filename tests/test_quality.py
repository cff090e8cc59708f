"""Constraint checks on input with planted violations, and the guarded load."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import TS, base_tables, payment, tiny_sources
from starloom.plans import checks
from starloom.plans.load import ConstraintViolation, build_star, read_star
from starloom.plans.rental import build_star_frames
from starloom.sources.store import try_read

D1 = dt.datetime(2001, 3, 4, 10, 0)


def _src(spark, **overrides):
    tables = base_tables()
    tables["payments"] = [payment(1, 7001, 8001, 2.0, D1)]
    tables.update(overrides)
    return tiny_sources(spark, **tables)


def test_primary_key_reports_repeats_and_nulls(spark):
    cities = base_tables()["cities"] + [(10, "Again", 1, TS), (None, "Nowhere", 1, TS)]
    got = {(r.table_name, r.key_value, r.n) for r in checks.check_primary_key(_src(spark, cities=cities)).collect()}
    assert got == {("cities", 10, 2), ("cities", None, 1)}


def test_not_null_counts_every_checked_column(spark):
    addrs = base_tables()["addresses"] + [(303, None, None, "X", 12, None, None, TS)]
    rows = {r.source: r.violations for r in checks.check_not_null(_src(spark, addresses=addrs)).collect()}
    assert rows["addresses.address"] == 1 and rows["addresses.phone"] == 1
    assert rows["addresses.district"] == 0 and rows["payments.amount"] == 0
    assert len(rows) == 24


def test_foreign_keys_report_orphans_not_nulls(spark):
    pays = [payment(1, 7001, 8001, 2.0, D1), payment(2, 7777, None, 1.0, D1), payment(3, 7777, 8001, 1.0, D1)]
    got = {(r.column_name, r.value, r.n) for r in checks.check_foreign_keys(_src(spark, payments=pays)).collect()}
    assert got == {("payments.customer_id", 7777, 2), ("films.original_language_id", 999, 1)}


def test_domains_count_characters(spark):
    # 45 accented characters pass, 46 break the limit.
    custs = [
        (7001, 1, "é" * 45, "Lee", None, 301, 1, TS, TS),
        (7002, 2, "é" * 46, "Ray", "b@x", 302, 0, TS, TS),
    ]
    star = build_star_frames(_src(spark, customers=custs))
    rows = {r.column_name: r.violations for r in checks.check_column_domains(star).collect()}
    assert rows["dim_customer.first_name"] == 1
    assert rows["dim_customer.last_name"] == 0 and rows["dim_movie.release_year"] == 0


def test_invalid_star_writes_nothing(spark, scratch):
    custs = [(7001, 1, "x" * 46, "Lee", None, 301, 1, TS, TS)]
    with pytest.raises(ConstraintViolation, match="first_name"):
        build_star(spark, _src(spark, customers=custs), scratch)
    assert try_read(spark, f"{scratch}/_commits") is None


def test_build_star_twice_gives_the_same_tables(spark, scratch):
    src = _src(spark)
    first = sorted(tuple(r) for r in build_star(spark, src, scratch).collect())
    star1 = read_star(spark, scratch)
    facts1 = sorted(tuple(r) for r in star1.facts.collect())
    second = sorted(tuple(r) for r in build_star(spark, src, scratch).collect())
    facts2 = sorted(tuple(r) for r in read_star(spark, scratch).facts.collect())
    assert first == second and facts1 == facts2
    assert dict(first)["fact_sales"] == 1


def test_partitioned_fact_reads_back_the_same_rows(spark, scratch):
    src = _src(spark)
    build_star(spark, src, f"{scratch}/flat").collect()
    build_star(spark, src, f"{scratch}/parted", fact_partition_by=["date_key"]).collect()
    cols = ["sales_key", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"]
    flat = sorted(tuple(r) for r in read_star(spark, f"{scratch}/flat").facts.select(cols).collect())
    parted = sorted(tuple(r) for r in read_star(spark, f"{scratch}/parted").facts.select(cols).collect())
    assert flat == parted
