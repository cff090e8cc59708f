"""Scores of a corpus learned and scored at once equal those of a stored model."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.llm import corpus_scores, katz


def same_scores(docs, learned, **options):
    model = katz.train(docs.where(learned))
    expected = sorted(map(tuple, katz.score(docs, model).collect()), key=str)
    got, tokens = corpus_scores.score_corpus(docs, learned, **options)
    assert tokens == model.tokens
    got = sorted(map(tuple, got.collect()), key=str)
    assert len(got) == len(expected) == docs.count()
    for mine, theirs in zip(got, expected, strict=True):
        assert mine[:3] == theirs[:3] and mine[3:] == pytest.approx(theirs[3:], rel=1e-9)


@pytest.mark.parametrize("part", [1 << 21, 150])
def test_scores_equal_those_of_a_stored_model(spark, monkeypatch, part):
    """Small parts also split the frequent histories, among them one that is always followed by the same word."""
    monkeypatch.setattr(katz, "WORDS", 100)
    rng = random.Random(4)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(40)) + " New york" * (i % 3) for i in range(200)]
    texts += [None, "", " \t", "york new", "never Seen before", texts[0], "same " * 300]
    docs = spark.createDataFrame([(i if i != 7 else None, t, "own", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, slice string, place int").repartition(3)
    same_scores(docs, F.coalesce(F.col("doc_id"), F.lit(1)) % 5 != 0, part_tokens=part)


def test_without_texts_or_learned_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    same_scores(docs, F.lit(False))
    same_scores(docs, F.lit(None).cast("boolean"))
    same_scores(docs.where("doc_id = 0"), F.lit(True))
