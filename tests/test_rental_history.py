"""Rental milestones, stock-outs and restated revenue against DuckDB and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_same, duck, tiny_sources
from starloom.plans import rental_history as history


@pytest.mark.parametrize("job", ["fact_rentals", "film_stockouts", "revenue_restatements"])
def test_matches_sql(spark, sf001, job):
    assert_same(getattr(history, job)(spark, sf001), duck(sf001), getattr(history, f"{job.upper()}_SQL"))


def test_stockout_needs_every_copy_out(spark):
    def at(month, day):
        return dt.datetime(2000, month, day)

    src = tiny_sources(
        spark,
        inventory=[(1, 10, 5, at(1, 1)), (2, 10, 5, at(1, 1)), (3, 11, 5, at(1, 1))],
        rentals=[
            (100, at(1, 2), 1, 7, at(3, 9), 1, at(1, 2)),
            (101, at(1, 3), 1, 7, at(1, 4), 1, at(1, 3)),  # within the one before
            (102, at(2, 5), 2, 7, None, 1, at(2, 5)),      # out until rented again
            (103, at(2, 7), 2, 8, at(2, 8), 1, at(2, 7)),
            (104, at(4, 1), 3, 8, None, 1, at(4, 1)),      # never seen again
            (105, at(1, 5), 3, 8, at(1, 5), 1, at(1, 5)),  # keeps nothing out
        ])
    found = {tuple(r) for r in history.stockouts(src.inventory, src.rentals).collect()}
    assert found == {(10, 5, at(2, 5), at(2, 8), 2), (11, 5, at(4, 1), None, 1)}
