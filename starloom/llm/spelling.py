"""Spelling variants: words of a corpus that differ by one edit, found by an index of grams of variable length.

Words of ``length`` code points meet those of the same length and those one longer, in one class per length.  Each class has
its own gram dictionary: a gram that many words hold at one place is extended by the next code point, up to half a word, so
common beginnings get long grams and rare ones short.  A word is the grams that begin at each of its places, less those that lie in an
earlier one.  One edit changes only grams whose end lies within a gram's greatest length after it, so for each word there is a bound
on how many it can change, and two near words share one of the bound's rarest grams and the one after them.  Only the
lists of these are merged; pairs that meet there are verified by their edit distance.

A list longer than ``LONG_LIST`` is not compared pairwise: its words are dealt to shorter lists by what is left of them without
one code point, which near words have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import ascii_lower, stored, whole

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM = 2
LONGEST_GRAM = 8
#: A gram is common if more than this share of all words have it at one place; so there are few common grams at any size.
COMMON_SHARE = 1 / 4096
LEAST_COMMON = 16
LONG_LIST = 512


def frequent_words(texts: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in column ``text``, A-Z lower-cased, with these least lengths and counts."""
    runs = texts.select(F.explode(F.regexp_extract_all(ascii_lower(whole("text")), F.lit(LETTERS), F.lit(0))).alias("word"))
    counted = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def longest_gram(length: int) -> int:
    """Greatest gram length for words of ``length`` and one more: some gram then always survives an edit."""
    return min(LONGEST_GRAM, length // 2)


def decompose(word: str, length: int, common: dict[str, int]) -> list[tuple[int, str]]:
    """The word's grams with their places, in the class of ``length``; ``common`` grams are extended."""
    longest, grams, reached = longest_gram(length), [], 0
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(word) and end - start < longest and word[start:end] in common:
            end += 1
        if end > reached:
            grams.append((start, word[start:end]))
            reached = end
    return grams


def most_affected(grams: list[tuple[int, str]], length: int) -> int:
    """How many of a word's grams one edit can change at most: those with an end in one window of the greatest length."""
    ends = [start + len(gram) for start, gram in grams]
    window, most, first = longest_gram(length), 0, 0
    for i, end in enumerate(ends):
        while ends[first] <= end - window:
            first += 1
        most = max(most, i - first + 1)
    return most


def rarest(word: str, length: int, common: dict[str, int]) -> list[tuple[int, str]]:
    """The grams to look a word up by: as many of its rarest as an edit can change, and one."""
    grams = decompose(word, length, common)
    order = sorted(grams, key=lambda g: (common.get(g[1], 0), g[1], g[0]))
    return order[:most_affected(grams, length) + 1]


def _common_grams(words: DataFrame, total: int) -> dict[int, dict[str, int]]:
    """By class, the grams that are extended, with their counts.

    Their number is bounded: each is at one of a word's places in more than ``COMMON_SHARE`` of all words.
    """
    limit = max(LEAST_COMMON, int(total * COMMON_SHARE))
    size = F.length("word")
    found: dict[int, dict[str, int]] = {}
    for n in range(SHORTEST_GRAM, LONGEST_GRAM):
        places = F.sequence(F.lit(1), size - n + 1)
        grams = words.where(size > n).select(size.alias("size"), F.posexplode(
            F.transform(places, lambda p, n=n: F.substring(F.col("word"), p, F.lit(n)))).alias("place", "gram"))
        counts = grams.groupBy("size", "place", "gram").agg(F.count("*").alias("n")).where(F.col("n") > limit)
        rows = counts.groupBy("size", "gram").agg(F.max("n").alias("n")).toArrow().to_pylist()
        for row in rows:
            for length in (row["size"], row["size"] - 1):
                common = found.setdefault(length, {})
                common[row["gram"]] = max(common.get(row["gram"], 0), row["n"])
        if not rows:
            break
    return found


def _postings(shared):
    """Rows of the index: as the shorter word of a pair under its grams' places, as the other one under those it may meet."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist(), strict=True):
                own = len(word)
                for place, gram in rarest(word, own, common.get(own, {})):
                    rows.append((own, gram, place, True, word, n))
                for place, gram in rarest(word, own - 1, common.get(own - 1, {})):
                    rows.extend((own - 1, gram, at, False, word, n) for at in (place - 1, place) if at >= 0)
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            types = [pa.int32(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["length", "gram", "place", "shorter", "word", "n"])

    return index


def _without_one(word: str) -> Column:
    """The word without each of its code points in turn."""
    w = F.col(word)
    return F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, F.length(w))))


def near_words(words: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """Pairs of distinct words one inserted, deleted or replaced code point apart, each pair once: ``a``, ``a_n``, ``b``, ``b_n``.

    ``words`` holds distinct words of four code points or more (``word``) with their counts (``n``).
    """
    context = words.sparkSession.sparkContext
    common = context.broadcast(_common_grams(words, words.count()))
    key = ["length", "gram", "place"]
    index = stored(words.select("word", "n").mapInArrow(
        _postings(common), "length int, gram string, place int, shorter boolean, word string, n long"))
    long = index.groupBy(*key).agg(F.count("*").alias("size")).where(F.col("size") > long_list).select(*key, F.lit(True).alias("long"))
    marked = index.join(long, key, "left")
    parts = F.when(F.col("long").isNull(), F.array(F.lit(""))).when(
        F.col("shorter"), F.concat(F.array("word"), _without_one("word"))).otherwise(_without_one("word"))
    lists = marked.select(*key, "shorter", "word", "n", F.explode(parts).alias("part"))
    shorter = lists.where("shorter").select(*key, "part", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = lists.select(*key, "part", "shorter", F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = shorter.join(other, [*key, "part"]).where((~F.col("shorter") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    return met.select("a", "a_n", "b", "b_n").distinct()


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For each word its usual form: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the near word with the largest count (of equal ones the first in code-point order) if it is ``ratio`` times as
    frequent or more, else null.  ``root`` is reached by following forms to the last; it is the word itself if it has none.
    """
    words = stored(words.select("word", "n"))
    pairs = stored(near_words(words))
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    known = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")))
    # Counts grow along a chain, so it ends after a few steps; each round doubles the steps taken.
    steps = stored(known.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = steps.join(onward, "root", "left")
        if longer.where("further is not null").isEmpty():
            break
        steps = stored(longer.select("word", F.coalesce("further", "root").alias("root")))
    return known.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
