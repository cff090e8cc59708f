"""Similar films against a plain count of all pairs, with and without accounts that count as broad."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from starloom.plans.film_similarity import SIMILAR_FILMS_SQL, most_similar_films
from starloom.sources.raw import read_sources


@pytest.mark.parametrize("broad", [1000, 100, 31])
def test_similar_films_match_all_pairs(spark, sf001, broad):
    assert_same(most_similar_films(read_sources(spark, sf001), broad=broad), duck(sf001), SIMILAR_FILMS_SQL)


@pytest.mark.parametrize("broad", [1000, 3])
def test_similar_films_of_odd_tables(spark, odd, broad):
    assert_same(most_similar_films(read_sources(spark, odd), broad=broad), duck(odd), SIMILAR_FILMS_SQL)
