"""Language identification by rank-order profiles of character n-grams.

A profile is the ``size`` most frequent n-grams (one to three characters, words padded with a space) in order of
frequency.  A language's profile is learned from labelled texts.  A document goes to the language whose profile
it is least out of place with: each of its n-grams adds the difference between its two ranks, or ``size`` if the language lacks it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small

PROFILE = 300
SAMPLE = 4000
UNDETERMINED = "und"
_CHUNK = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space if it is not a letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams of letters, each packed into a number, with their counts."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]
    letter = codes != 32
    codes = codes[letter | np.append(letter[1:], False)].astype(np.int64)  # one space before each word
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.concatenate([[32], codes, [32]]) if codes[0] != 32 else np.append(codes, 32)
    found, counts = [], []
    for i in range(0, len(codes), _CHUNK):
        a = codes[i:i + _CHUNK + 2]
        pairs = a[:-1] << 21 | a[1:]
        grams = np.concatenate([a[:_CHUNK][a[:_CHUNK] != 32], pairs[:_CHUNK], (pairs[:-1] << 21 | a[2:])[:_CHUNK]])
        for into, part in zip((found, counts), np.unique(grams, return_counts=True), strict=True):
            into.append(part)
    if len(found) == 1:
        return found[0], counts[0]
    grams, at = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def ranked(text: str | None, size: int = PROFILE) -> np.ndarray:
    """The text's profile: its most frequent n-grams, ties by n-gram."""
    grams, counts = ngram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   size: int = PROFILE, sample: int = SAMPLE) -> dict[str, np.ndarray]:
    """Each language's profile.

    Texts without a label are left out.  About ``sample`` texts of each language are read, chosen by a hash of
    ``key``, all if there are fewer.  The result has ``size`` numbers for each language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.xxhash64(key).alias("hash")).where("lang is not null")
    counts = broadcast_if_small(rows.groupBy("lang").agg(F.count("*").alias("n")))
    chosen = rows.join(counts, "lang").where(F.pmod("hash", F.lit(1 << 30)) < F.lit(sample * (1 << 30)) / F.col("n"))

    def count(batches):
        for batch in batches:
            for name, texts in batch.groupby("lang")["text"]:
                parts = [ngram_counts(t) for t in texts]
                grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
                yield pd.DataFrame({"lang": name, "gram": grams, "n": n})

    totals = chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    best = totals.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {str(name): part["gram"].to_numpy() for name, part in best.groupby("lang")}


def predict_language(text: str | Column, profiles: dict[str, np.ndarray], size: int = PROFILE) -> Column:
    """A struct ``lang_pred``, ``score``.

    The score is 1 for a text in the language's own order and 0 for one that shares no n-gram with it.  A text that
    is null or has no letter is ``und`` with score 0, as is every text if no language was learned.  Of equally near
    languages the first by name is taken.
    """
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
    places = np.full((len(known) + 1, len(names)), -1, np.int32)
    for i, name in enumerate(names):
        places[np.searchsorted(known, profiles[name]), i] = np.arange(len(profiles[name]))

    def one(text: str | None) -> tuple[str, float]:
        own = ranked(text, size)
        if not len(own) or not names:
            return UNDETERMINED, 0.0
        at = np.searchsorted(known, own)
        at[known[np.minimum(at, len(known) - 1)] != own] = len(known)
        there = places[at]
        away = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(0)
        best = int(away.argmin())
        return names[best], 1 - float(away[best]) / (size * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return of(text)
