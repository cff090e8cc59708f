"""Stored tables: reload, incremental fact load, dimension merge."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import base_tables, payment, tiny_sources
from starloom.plans import load
from starloom.plans.load import ConstraintViolation
from starloom.plans.rental import build_star_frames, dim_store
from starloom.sources.specs import DIM_STORE
from starloom.sources.store import PartedTable, VersionedTable

D1 = dt.datetime(2000, 6, 1, 10, 0)
D2 = dt.datetime(2002, 6, 1, 10, 0)
CUT = dt.datetime(2001, 1, 1)


def _src(spark, payments):
    tables = base_tables()
    tables["payments"] = payments
    return tiny_sources(spark, **tables)


def test_reload_replaces_and_checks_fact_keys(spark, scratch):
    src = _src(spark, [])
    stores = dim_store(src.stores, src.addresses, src.cities, src.countries, src.staff)
    table = VersionedTable(spark, f"{scratch}/dim_store")
    table.commit(DIM_STORE.conform(stores))
    out = load.reload_table(table, stores, DIM_STORE)
    assert sorted(r.store_key for r in out.collect()) == [1, 2]
    fact = spark.createDataFrame([(3,)], "store_key bigint")
    with pytest.raises(ConstraintViolation):
        load.reload_table(table, stores, DIM_STORE, fact=fact)
    assert table.last_commit().version == 2  # the failed reload kept the old table
    again = load.reload_table(table, stores, DIM_STORE, fact=fact, check_foreign_keys=False)
    assert again.count() == 2


def test_incremental_load_matches_full_fact_and_keeps_keys(spark, scratch):
    pays = [
        payment(1, 7001, 8001, 2.0, D1, arrived=D1),
        payment(2, 7002, 8002, 3.0, D1, arrived=D1),
        payment(3, 7001, 8999, 1.0, D1, arrived=D1),  # unknown rental at first
        payment(2, 7002, 8002, 9.0, D1, arrived=D2),  # correction after the cut
        payment(3, 7001, 8003, 1.0, D1, arrived=D2),  # now valid
        payment(1, 7001, 8999, 2.0, D1, arrived=D2),  # turns invalid
        payment(4, 7001, 8003, 4.0, D2, arrived=D2),
    ]
    src = _src(spark, pays)
    first = load.incremental_fact_load(spark, src, scratch, arrived_before=CUT)
    keys1 = {r.payment_id: r.sales_key for r in first.collect()}
    final = load.incremental_fact_load(spark, src, scratch)
    rerun = load.incremental_fact_load(spark, src, scratch)  # nothing new: unchanged
    got = {r.payment_id: r for r in final.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].sales_key == keys1[2] and str(got[2].sales_amount) == "9.00"
    assert min(got[3].sales_key, got[4].sales_key) > max(keys1.values())
    assert sorted(tuple(r) for r in rerun.collect()) == sorted(tuple(r) for r in final.collect())
    full = {r.payment_id: (r.date_key, r.sales_amount) for r in build_star_frames(src).facts.collect()}
    assert {p: (r.date_key, r.sales_amount) for p, r in got.items()} == full


def test_dimension_merge_stamps_and_is_idempotent(spark, scratch):
    src = _src(spark, [])
    first = load.customer_upsert(spark, src, scratch, None, None, dt.date(2001, 1, 1))
    assert {(r.start_date, r.end_date) for r in first.collect()} == {(dt.date(2001, 1, 1),) * 2}
    second = load.customer_upsert(spark, src, scratch, None, None, dt.date(2003, 4, 1))
    assert {(r.start_date, r.end_date) for r in second.collect()} == {(dt.date(2001, 1, 1), dt.date(2003, 4, 1))}
    third = load.customer_upsert(spark, src, scratch, None, None, dt.date(2003, 4, 1))
    assert sorted(tuple(r) for r in third.collect()) == sorted(tuple(r) for r in second.collect())


def test_removed_top_key_is_never_given_again(spark, scratch):
    """Made-up payments: the second load removes the newest fact, the third adds another."""
    pays = [payment(1, 7001, 8001, 2.0, D1, arrived=D1), payment(2, 7002, 8002, 3.0, D1, arrived=D1)]
    gone = payment(2, 7002, 8999, 3.0, D1, arrived=D2)
    new = payment(4, 7001, 8003, 4.0, D2, arrived=D2 + dt.timedelta(days=1))
    load.incremental_fact_load(spark, _src(spark, pays), scratch)
    first = {r.payment_id: r.sales_key for r in VersionedTable(spark, f"{scratch}/fact_sales").current().collect()}
    load.incremental_fact_load(spark, _src(spark, [*pays, gone]), scratch)
    last = load.incremental_fact_load(spark, _src(spark, [*pays, gone, new]), scratch)
    keys = {r.payment_id: r.sales_key for r in last.collect()}
    assert keys == {1: first[1], 4: max(first.values()) + 1}


def test_append_writes_new_rows_only(spark, scratch, monkeypatch):
    """Earlier folders stay in use, until there are so many that they are merged."""
    monkeypatch.setattr(VersionedTable, "MAX_FOLDERS", 3)
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.range(5), last_key=4)
    first = set(table._folders())
    for i in range(1, VersionedTable.MAX_FOLDERS):
        assert table.append(spark.range(5 * i, 5 * i + 5)) == i + 1
        assert first < set(table._folders())
    assert len(table._folders()) == VersionedTable.MAX_FOLDERS and table.last_commit().last_key == 4
    table.append(spark.range(1000, 1001))
    assert len(table._folders()) == 1
    assert sorted(r.id for r in table.current().collect()) == [*range(5 * VersionedTable.MAX_FOLDERS), 1000]
    with pytest.raises(ValueError):
        table.append(spark.range(3).selectExpr("cast(id as int) id"))
    table.commit(spark.range(2))
    assert table.current().count() == 2


def test_load_rewrites_changed_parts_only(spark, scratch):
    """A payment in one range of ids leaves the folders of the others in use, and the facts are those of one whole load."""
    pays = [payment(i, 7001, 8001, 1.0 + i, D1, arrived=D1) for i in range(40)]
    changes = [payment(12, 7001, 8001, 99.0, D1, arrived=D2), payment(13, 7001, 8999, 1.0, D1, arrived=D2), payment(45, 7002, 8002, 7.0, D2, arrived=D2)]
    facts = PartedTable(spark, f"{scratch}/fact_sales", "payment_id", 10)
    load.incremental_fact_load(spark, _src(spark, pays), scratch, part_width=10)
    before = {r.part: r.path for r in facts._newest()}
    stored = load.incremental_fact_load(spark, _src(spark, pays + changes), scratch, part_width=10)
    after = {r.part: r.path for r in facts._newest()}
    assert {p for p in after if before.get(p) == after[p]} == {0, 2, 3} and set(after) == {0, 1, 2, 3, 4}
    whole = load.incremental_fact_load(spark, _src(spark, pays + changes), f"{scratch}/whole")
    columns = ["payment_id", "customer_key", "date_key", "sales_amount"]
    assert sorted(stored.select(columns).collect()) == sorted(whole.select(columns).collect()) and stored.count() == 40
    assert stored.select("sales_key").distinct().count() == 40


def test_load_without_payments(spark, scratch):
    assert load.incremental_fact_load(spark, _src(spark, []), scratch).count() == 0
