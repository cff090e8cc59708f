"""Previews that return any n rows: the right count, and every row a real one."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom.plans import entrypoints as jobs
from starloom.plans.normalized import _linked_payments
from starloom.plans.rental import current_payments


def _within(sample, full) -> bool:
    have = Counter(tuple(r) for r in full)
    need = Counter(tuple(r) for r in sample)
    return all(have[k] >= n for k, n in need.items())


def test_preview_rows(spark, odd):
    sample = jobs.preview_rows(spark, odd).collect()
    full = jobs.sources(spark, odd).addresses.collect()
    assert len(sample) == 10 and _within(sample, full)


def test_payment_film_detail(spark, odd):
    src = jobs.sources(spark, odd)
    sample = jobs.payment_film_detail(spark, odd).collect()
    full = (
        _linked_payments(src, current_payments(src.payments))
        .join(src.films.select("film_id", "title"), "film_id")
        .select("film_id", "title", "amount", "payment_date", "customer_id")
        .collect()
    )
    assert len(sample) == 20 and _within(sample, full)


def test_star_detail(spark, odd):
    star = jobs.star(spark, odd)
    sample = jobs.star_detail(spark, odd).collect()
    full = (
        star.facts.join(star.dim_date.select("date_key", "month"), "date_key")
        .join(star.dim_movie.select("movie_key", "title"), "movie_key")
        .join(star.dim_customer.select("customer_key", "city"), "customer_key")
        .select("title", "month", "city", "sales_amount")
        .collect()
    )
    assert len(sample) == 25 and _within(sample, full)


def test_incremental_load_matches_fact(spark, sf001):
    inc = jobs.incremental_fact_load(spark, sf001)
    facts = jobs.star(spark, sf001).facts
    cols = ["payment_id", "date_key", "customer_key", "movie_key", "store_key", "sales_amount"]
    assert inc.select(cols).exceptAll(facts.select(cols)).count() == 0
    assert facts.select(cols).exceptAll(inc.select(cols)).count() == 0
    assert inc.agg(F.count_distinct("sales_key")).first()[0] == inc.count()
