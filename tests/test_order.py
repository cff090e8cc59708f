"""Reports that promise an order return their rows in it."""

from __future__ import annotations

import pytest

from starloom.plans import entrypoints as jobs

#: Job and the column by which its rows fall.
FALLING = {
    "sort_desc": "amount", "top_payments": "amount", "top_cities": "revenue", "revenue_by_month": "revenue",
    "revenue_by_language": "revenue", "olap_cuboid": "revenue", "olap_slice": "revenue", "olap_dice": "revenue",
    "olap_roll_up": "revenue", "olap_drill_down": "revenue",
}


@pytest.mark.parametrize("name", sorted(FALLING))
def test_rows_fall(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    column = FALLING[name] if FALLING[name] in df.columns else next(c for c in df.columns if "rev" in c or "amount" in c)
    values = [r[column] for r in df.collect() if r[column] is not None]
    assert len(values) > 1
    assert values == sorted(values, reverse=True)
