"""Generic operators against brute force on small built rows, including skewed keys."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.joins import hot_keys, left_join_nullable, salted_join
from starloom.operators.keys import dense_sequence
from starloom.operators.ranking import top_k_per_group
from starloom.operators.versions import latest_version


def _skewed(spark, n=4000):
    rng = random.Random(11)
    # Key 1 holds about a third of the rows; key 99 has no match on the other side.
    keys = [1 if i % 3 == 0 else rng.randint(2, 60) for i in range(n)] + [99, None]
    big = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row_id long, k long")
    small = spark.createDataFrame([(k, f"v{k}") for k in range(1, 61)], "k long, v string")
    return big, small


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hot_keys_finds_the_heavy_key(spark):
    big, _ = _skewed(spark)
    assert [r.k for r in hot_keys(big, "k", partitions=8).collect()] == [1]


def test_salted_join_equals_plain_join(spark):
    big, small = _skewed(spark)
    hot = hot_keys(big, "k", partitions=8)
    for how in ("inner", "left"):
        got = salted_join(big, small, "k", how, "row_id", hot, buckets=8)
        want = big.join(small, "k", how)
        assert _rows(got.select("row_id", "k", "v")) == _rows(want.select("row_id", "k", "v"))


def test_left_join_nullable_keeps_null_keys(spark):
    big, small = _skewed(spark)
    got = left_join_nullable(big, small, "k")
    assert _rows(got.select("row_id", "k", "v")) == _rows(big.join(small, "k", "left").select("row_id", "k", "v"))


def test_two_stage_top_k_equals_single_stage(spark):
    big, _ = _skewed(spark)
    scored = big.where(F.col("k").isNotNull()).withColumn("score", F.col("row_id") % 97)
    order = [F.col("score").desc(), F.col("row_id").asc()]
    salted = top_k_per_group(scored, ["k"], order, 5, salt_by="row_id", salt_buckets=7)
    plain = top_k_per_group(scored, ["k"], order, 5)
    assert _rows(salted.select("k", "rank", "row_id")) == _rows(plain.select("k", "rank", "row_id"))


versions = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 5), st.integers(-3, 3)), min_size=1, max_size=40
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_latest_version_against_brute_force(spark, rows):
    # Equal (id, version) pairs must be identical rows, so the value follows from them.
    data = [(i, v, i * 10 + v) for i, v, _ in rows]
    df = spark.createDataFrame(data, "id long, v long, payload long")
    got = sorted(tuple(r) for r in latest_version(df, "id", "v").collect())
    best = {}
    for i, v, p in data:
        if i not in best or v > best[i][1]:
            best[i] = (i, v, p)
    assert got == sorted(best.values())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions, parts=st.integers(1, 6))
def test_dense_sequence_is_the_global_rank(spark, rows, parts):
    data = [(a, b, n) for n, (a, b, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "a long, b long, n long").repartition(parts)
    got = {r.n: r.seq for r in dense_sequence(df, ["a", "b", "n"], "seq", start=5).collect()}
    ranked = sorted(data)
    assert got == {row[2]: 5 + i for i, row in enumerate(ranked)}


def test_spec_lookup_rejects_a_repeated_key(spark):
    import pytest

    from starloom.operators.modeling import Lookup, apply_lookup

    films = spark.createDataFrame([(1, 10), (2, 11)], "film_id long, language_id long")
    # Language 10 appears twice: the lookup must fail rather than repeat film 1.
    langs = spark.createDataFrame([(10, "A "), (10, "B "), (11, "C ")], "language_id long, name string")
    lk = Lookup("languages", "language_id", "name", on="language_id", output="language", trim_trailing=True)
    with pytest.raises(Exception, match="lookup key repeated"):
        apply_lookup(films, {"languages": langs}, lk).collect()
    ok = apply_lookup(films, {"languages": langs.where("name <> 'B '")}, lk)
    assert sorted((r.film_id, r.language) for r in ok.collect()) == [(1, "A"), (2, "C")]
