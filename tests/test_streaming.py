"""Streaming sinks on hand-built micro-batches: lateness, corrections and replays."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from helpers import base_tables, payment, tiny_sources
from starloom.sources.raw import RAW_SCHEMAS
from starloom.sources.store import AppendLog
from starloom.streaming import fact_stream
from starloom.streaming.daily_revenue import DailyRevenueSink, daily_revenue, start_daily_revenue_stream, within_horizon
from starloom.streaming.fact_stream import FactStreamSink, current_fact, read_feed, start_fact_stream
from starloom.streaming.unpaid_rentals import STATE_SCHEMA, start_unpaid_rentals_stream, unpaid_rentals

D = dt.datetime(2001, 1, 1, 10)


def _batch(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["payments"])


def _revenue(spark, root):
    return sorted((r.day, r.revenue, r.payments) for r in daily_revenue(spark, root).collect())


def test_lateness_rule_is_per_row(spark):
    rows = [
        payment(1, 1, 1, 1.0, D, arrived=D),
        payment(2, 1, 1, 1.0, D + dt.timedelta(days=400), arrived=D + dt.timedelta(days=400)),
        # Arrives after row 2 and lies more than 150 days before its date: ignored.
        payment(3, 1, 1, 1.0, D + dt.timedelta(days=200), arrived=D + dt.timedelta(days=401)),
        # Within 150 days of the greatest earlier date: kept.
        payment(4, 1, 1, 1.0, D + dt.timedelta(days=300), arrived=D + dt.timedelta(days=402)),
        payment(5, 1, 1, 1.0, None, arrived=D + dt.timedelta(days=403)),
    ]
    kept = within_horizon(_batch(spark, rows), None)
    assert sorted(r.payment_id for r in kept.collect()) == [1, 2, 4]
    # The greatest date of earlier batches counts too.
    kept = within_horizon(_batch(spark, rows[:1]), D + dt.timedelta(days=400))
    assert kept.count() == 0


def test_corrections_replace_and_replays_do_not_double(spark, scratch):
    sink = DailyRevenueSink(spark, scratch)
    sink(_batch(spark, [payment(1, 1, 1, 2.0, D), payment(2, 1, 1, 3.0, D)]), 0)
    late = _batch(spark, [payment(1, 1, 1, 5.0, D, arrived=D + dt.timedelta(days=1))])
    # A stop after the versions were stored, then the replay of the same batch.
    stored = sink.versions.current()
    changed = late.select(stored.columns).unionByName(stored.where("payment_id = 2"))
    sink.versions.replace(sink.versions.parts(changed), changed, last_key=1)
    sink(late, 1)
    sink(late, 1)
    assert _revenue(spark, scratch) == [(D.date(), decimal.Decimal("8.00"), 2)]


def test_fact_sink_upserts_and_skips_replayed_batches(spark, scratch):
    tables = base_tables()
    src = tiny_sources(spark, **tables)
    sink = FactStreamSink(spark, src, scratch)
    sink(_batch(spark, [payment(1, 7001, 8001, 2.0, D), payment(2, 7002, 8002, 3.0, D)]), 0)
    fix = _batch(spark, [payment(1, 7001, 8001, 9.0, D, arrived=D + dt.timedelta(days=1)),
                         payment(2, 7002, 8999, 3.0, D, arrived=D + dt.timedelta(days=1))])
    sink(fix, 1)
    sink(fix, 1)
    facts = {r.payment_id: r.sales_amount for r in current_fact(spark, scratch).collect()}
    assert facts == {1: decimal.Decimal("9.00")}


def test_fact_sink_resolves_a_batch_once(spark, scratch, monkeypatch):
    calls, resolve = spark.sparkContext.accumulator(0), fact_stream.resolve_payments

    def counted(*args):
        seen = F.udf(lambda key: calls.add(1) or key, "long").asNondeterministic()
        return resolve(*args).withColumn("payment_id", seen("payment_id"))

    monkeypatch.setattr(fact_stream, "resolve_payments", counted)
    sink = FactStreamSink(spark, tiny_sources(spark, **base_tables()), scratch)
    sink(_batch(spark, [payment(1, 7001, 8001, 2.0, D), payment(2, 7002, 8999, 3.0, D)]), 0)
    assert calls.value == 2 and [r.payment_id for r in current_fact(spark, scratch).collect()] == [1]


def test_compaction_keeps_rows_batches_and_state(spark, scratch):
    log = AppendLog(spark, scratch)
    schema = "k long, v long"
    for b in range(3):
        log.append(spark.createDataFrame([(b, b * 10)], schema), b, extra=D + dt.timedelta(days=b))
    log.compact(schema)
    log.append(spark.createDataFrame([(3, 30)], schema), 3, extra=D + dt.timedelta(days=3))
    assert sorted(tuple(r) for r in log.read(schema).collect()) == [(0, 0), (1, 10), (2, 20), (3, 30)]
    assert log.has_batch(1) and log.has_batch(3) and not log.has_batch(4)
    log.compact(schema)
    assert log.last_commit().extra == D + dt.timedelta(days=3)
    assert log.read(schema).count() == 4


def test_daily_sink_with_compaction_every_batch(spark, scratch):
    sink = DailyRevenueSink(spark, scratch, compact_every=1)
    sink(_batch(spark, [payment(1, 1, 1, 2.0, D), payment(2, 1, 1, 3.0, D)]), 0)
    sink(_batch(spark, [payment(1, 1, 1, 5.0, D, arrived=D + dt.timedelta(days=1))]), 1)
    assert _revenue(spark, scratch) == [(D.date(), decimal.Decimal("8.00"), 2)]


def test_daily_sink_leaves_other_parts_in_use(spark, scratch):
    sink = DailyRevenueSink(spark, scratch, part_width=10)
    sink(_batch(spark, [payment(1, 1, 1, 2.0, D), payment(25, 1, 1, 3.0, D)]), 0)
    untouched = set(sink.versions.current([2]).inputFiles())
    sink(_batch(spark, [payment(2, 1, 1, 5.0, D)]), 1)
    assert set(sink.versions.current([2]).inputFiles()) == untouched
    assert _revenue(spark, scratch) == [(D.date(), decimal.Decimal("10.00"), 3)]


def _run_twice(spark, scratch, start, early, late):
    """Start a stream on two slices of its feeds, one after the other, from the same checkpoint."""
    for rows in (early, late):
        for table, values in rows.items():
            spark.createDataFrame(values, RAW_SCHEMAS[table]).write.mode("append").parquet(f"{scratch}/{table}")
        start({t: read_feed(spark, f"{scratch}/{t}", t) for t in rows}).awaitTermination()


def test_payment_streams_go_on_after_a_restart(spark, scratch):
    src = tiny_sources(spark, **base_tables())
    early = {"payments": [payment(1, 7001, 8001, 2.0, D), payment(2, 7002, 8002, 3.0, D)]}
    late = {"payments": [payment(1, 7001, 8001, 9.0, D, arrived=D + dt.timedelta(days=1)), payment(1, 7001, 8001, 2.0, D)]}
    _run_twice(spark, f"{scratch}/a", lambda f: start_fact_stream(spark, f["payments"], src, f"{scratch}/fact", f"{scratch}/c1"), early, late)
    _run_twice(spark, f"{scratch}/b", lambda f: start_daily_revenue_stream(f["payments"], f"{scratch}/daily", f"{scratch}/c2"), early, late)
    assert {r.payment_id: r.sales_amount for r in current_fact(spark, f"{scratch}/fact").collect()} == {
        1: decimal.Decimal("9.00"), 2: decimal.Decimal("3.00")}
    assert _revenue(spark, f"{scratch}/daily") == [(D.date(), decimal.Decimal("12.00"), 2)]


def test_unpaid_rentals_with_compaction(spark, scratch):
    def rental(key, day):
        return (key, D + dt.timedelta(days=day), 9001, 7001, None, 501, D)

    early = {"rentals": [rental(1, 0), rental(2, 0)], "payments": [payment(1, 7001, 1, 2.0, D + dt.timedelta(days=3))]}
    late = {"rentals": [rental(3, 50)], "payments": [payment(2, 7001, 3, 2.0, D + dt.timedelta(days=60)), payment(3, 7001, 2, 2.0, D + dt.timedelta(days=40))]}
    _run_twice(spark, f"{scratch}/feeds", lambda f: start_unpaid_rentals_stream(
        f["rentals"], f["payments"], f"{scratch}/out", f"{scratch}/checkpoint", compact_every=1), early, late)
    assert [r.rental_id for r in unpaid_rentals(spark, f"{scratch}/out").collect()] == [2]
    assert AppendLog(spark, f"{scratch}/out/rental_states").read(STATE_SCHEMA).count() == 3
