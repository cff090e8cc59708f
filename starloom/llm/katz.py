"""Scoring texts with a Katz backoff language model.

Tokens are lower-cased words and one end per text, which also stands before the first word.  Every word is modelled in context:

* ``P(word | history)`` is a bigram's Good-Turing discounted count over the history's, or, for a bigram that was
  not seen, the word's own probability times the history's backoff weight.  That weight is what discounting left free,
  over the probability of all words not seen after the history, so each history's probabilities add up to 1.
* ``P(word)`` is a word's discounted count over all tokens; what is left free goes in equal parts to the words not seen, whose
  number is estimated from those seen once and twice.

Words and bigrams lie in stored tables that grow with the corpus and are joined to the texts by key.  Only the most
frequent of them are also sent to every task, which looks them up where the text lies; the scores are the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import stored

WORDS = 1 << 17
BIGRAMS = 1 << 20
LARGEST_DISCOUNTED = 5
END_WORD = b"\n"  # no word holds white space
_SLICE = 1 << 24


def discounts(types: dict[int, int]) -> dict[int, float]:
    """Katz's factors for counts 1 to 5, from the number of types seen 1, 2, ... 6 times.

    Where Good-Turing's estimate is not between 0 and 1 (few types), half a count is taken off instead.
    """
    last = LARGEST_DISCOUNTED + 1
    once = types.get(1, 0)
    common = last * types.get(last, 0) / once if once else 1.0
    factors = {}
    for r in range(1, last):
        ratio = (r + 1) * types.get(r + 1, 0) / (r * types[r]) if types.get(r) else 0.0
        factor = (ratio - common) / (1 - common) if common < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def word_factors(types: dict[int, int], tokens: int) -> tuple[dict[int, float], float, float]:
    """Single words' discounts, the probability left to all words not seen, and log10 of that of one of them."""
    factors = discounts(types)
    free = (1 + sum((1 - f) * r * types.get(r, 0) for r, f in factors.items())) / (tokens + 2)
    return factors, free, log10(free / max(1.0, types.get(1, 0) ** 2 / (2 * max(1, types.get(2, 0)))))


def _factor(count: str, factors: dict[int, float]) -> Column:
    chosen = F.lit(1.0)
    for r, factor in factors.items():
        chosen = F.when(F.col(count) == r, factor).otherwise(chosen)
    return chosen


def _types(table: DataFrame, count: str) -> dict[int, int]:
    return {r[0]: r[1] for r in table.where(F.col(count) <= LARGEST_DISCOUNTED + 1).groupBy(count).agg(F.count("*")).collect()}


class Model(NamedTuple):
    """A trained model: tables ``words`` (word, count, own, scale, backoff) and ``bigrams`` (history, word, gain), what tasks
    hold, and totals.

    All but counts are log10.  A seen bigram's score is its gain less the history's scale, another's is backoff and own.
    """

    words: DataFrame
    bigrams: DataFrame
    hot: pa.Table
    hot_pairs: np.ndarray
    hot_gains: np.ndarray
    tokens: int
    types: int
    unseen_score: float


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about 16 MB of text, one text at least."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _SLICE, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the end being the last, each token's place among them and the text it is in."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat, text = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(flat), 0)
    coded, text = flat.filter(full).cast(pa.binary()).dictionary_encode(), text.filter(full).to_numpy()
    ends = np.cumsum(np.bincount(text, minlength=len(texts)))
    words = pa.concat_arrays([coded.dictionary, pa.array([END_WORD], pa.binary())])
    return (words, np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(words) - 1),
            np.insert(text.astype(np.int64), ends, np.arange(len(texts))))


def _pairs(words: pa.Array, tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it as one number."""
    return np.append(len(words) - 1, tokens[:-1]) * len(words) + tokens


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, tokens, _ = tokenize(part["text"])
        yield pa.RecordBatch.from_arrays([words, pa.array(np.bincount(tokens, minlength=len(words)))], ["word", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        words, tokens, _ = tokenize(part["text"])
        pairs, n = np.unique(_pairs(words, tokens), return_counts=True)
        yield pa.RecordBatch.from_arrays([words.take(pa.array(pairs // len(words))), words.take(pa.array(pairs % len(words))),
                                          pa.array(n)], ["history", "word", "n"])


def train(texts: DataFrame) -> Model:
    """Learn a model from column ``text``; null counts as an empty text.  Without any text, all words are unseen."""
    texts = texts.select("text")
    counted = stored(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("count")))
    tokens, types = counted.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    is_end = F.col("word") == F.lit(END_WORD)
    seen_types = _types(counted.where(~is_end), "count")
    factors, free, unseen_score = word_factors(seen_types, tokens)
    # Neither an end nor a new word is impossible.
    own = F.when(is_end, F.col("count") + 1).otherwise(F.col("count") * _factor("count", factors)) / (tokens + 2)
    words = counted.withColumn("own", own)
    frequent = F.col("count") * WORDS >= tokens

    seen = stored(texts.mapInArrow(_count_pairs, "history binary, word binary, n long").groupBy("history", "word").agg(
        F.sum("n").alias("count")))
    discounted = F.col("count") * _factor("count", discounts(_types(seen, "count")))
    sums = looked_up(seen.select("history", "word", "count", discounted.alias("kept")), words.select("word", "own"),
                     words.where(frequent).select("word", "own")).groupBy("history").agg(
        F.sum("count").alias("total"), F.sum("kept").alias("kept"), F.sum("own").alias("covered"))
    # A history without discounted counts gives half a count to what was not seen after it.
    scale = F.col("total") + F.when(F.col("kept") > F.col("total") - 1e-9, 0.5).otherwise(0.0)
    left = F.greatest(1 - F.col("covered"), F.lit(free))  # new words are never seen after a history
    histories = sums.select(F.col("history").alias("word"), F.log10(scale).alias("scale"),
                            F.log10((1 - F.col("kept") / scale) / left).alias("backoff"))
    words = stored(words.join(histories, "word").select("word", "count", F.log10("own").alias("own"), "scale", "backoff"))
    bigrams = seen.select("history", "word", F.log10(discounted).alias("gain"))
    hot = words.where(frequent).toArrow().combine_chunks()
    top = seen.where(F.col("count") * BIGRAMS >= tokens).select("history", "word", F.log10(discounted).alias("gain")).toArrow()
    first, second = (pc.fill_null(pc.index_in(top[c], hot["word"]), -1).to_numpy().astype(np.int64) for c in ("history", "word"))
    local = (first >= 0) & (second >= 0)
    pairs, gains = (first * len(hot) + second)[local], top["gain"].to_numpy()[local]
    order = np.argsort(pairs)
    return Model(words, bigrams, hot, pairs[order], gains[order], tokens, types, unseen_score)


def looked_up(rows: DataFrame, words: DataFrame, hot: DataFrame) -> DataFrame:
    """``rows`` with their words' columns, null for words not seen.  Rows of the ``hot`` words stay where they are."""
    near = F.broadcast(hot)  # at most WORDS rows
    return rows.join(near, "word").unionByName(rows.join(near, "word", "left_anti").join(words, "word", "left"))


def _base(count, tokens: int, types: int):
    return np.log10((count + 0.1) / (tokens + 0.1 * (types + 1)))


def _spread(docs: np.ndarray) -> pa.Array:
    """Keys that no table holds, different for each text, so that the texts' own rows spread over all tasks."""
    return pa.array([b"\n%x" % (d & (1 << 64) - 1) for d in docs.tolist()], pa.binary())


def _local_words(shared):
    """A row for each text with the sums over its frequent words, and rows to be joined for its other words."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, _, _, tokens_seen, types = shared.value
        base, scale = _base(hot["count"].to_numpy(), tokens_seen, types), hot["scale"].to_numpy()
        for part in slices(batches):
            words, tokens, text = tokenize(part["text"])
            docs = part["doc"].to_numpy()
            at = pc.fill_null(pc.index_in(words, hot["word"]), -1).to_numpy()[tokens]
            near, size = at >= 0, len(docs)
            sums = [np.bincount(text[near], v[at[near]], size) for v in (base, -scale)]
            keys, n = np.unique(text[~near] * len(words) + tokens[~near], return_counts=True)
            none = pa.nulls(len(keys), pa.float64())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(docs, docs[keys // len(words)])),
                pa.concat_arrays([_spread(docs), words.take(pa.array(keys % len(words)))]),
                pa.array(np.append(np.bincount(text, minlength=size), n)),
                pa.concat_arrays([pa.array(np.bincount(text[near], minlength=size)), pa.nulls(len(keys), pa.int64())]),
                *[pa.concat_arrays([pa.array(s.astype(np.float64)), none]) for s in sums]], ["doc", "word", "n", "known", "base", "own_part"])

    return local


def _local_pairs(shared):
    """A row for each text with the sum over its frequent bigrams, and rows to be joined for its other bigrams."""
    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot, hot_pairs, hot_gains, _, _ = shared.value
        for part in slices(batches):
            words, tokens, text = tokenize(part["text"])
            docs = part["doc"].to_numpy()
            pairs, place = np.unique(_pairs(words, tokens), return_inverse=True)
            ids = pc.fill_null(pc.index_in(words, hot["word"]), -1).to_numpy().astype(np.int64)
            first, second = ids[pairs // len(words)], ids[pairs % len(words)]
            wanted = np.where((first >= 0) & (second >= 0), first * len(hot) + second, -1)
            at = np.minimum(np.searchsorted(hot_pairs, wanted), max(len(hot_pairs) - 1, 0))
            near = hot_pairs[at] == wanted if len(hot_pairs) else np.zeros(len(pairs), bool)
            gains = np.where(near, hot_gains[at], 0.0) if len(hot_pairs) else np.zeros(len(pairs))
            far = ~near[place]
            keys, n = np.unique(text[far] * len(pairs) + place[far], return_counts=True)
            other = pairs[keys % len(pairs)]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(docs, docs[keys // len(pairs)])),
                pa.concat_arrays([_spread(docs), words.take(pa.array(other // len(words)))]),
                pa.concat_arrays([pa.array([b""] * len(docs), pa.binary()), words.take(pa.array(other % len(words)))]),
                pa.array(np.append(np.zeros(len(docs), np.int64), n)),
                pa.concat_arrays([pa.array(np.bincount(text, gains[place], len(docs)).astype(np.float64)), pa.nulls(len(keys), pa.float64())])],
                ["doc", "history", "word", "n", "own_part"])

    return local


def score(docs: DataFrame, model: Model, key: str = "doc_id") -> DataFrame:
    """``key`` with ``n_tokens``, ``n_known``, ``base_score`` and ``score``, one row per row of ``docs``.

    ``score`` is the text's log10 probability, ``base_score`` that of single tokens with 0.1 added to each count.
    Rows that repeat a key with the same text are scored once for all.
    """
    rows = docs.select(key, F.xxhash64(key, "text").alias("doc"), "text")
    shared = docs.sparkSession.sparkContext.broadcast((model.hot, model.hot_pairs, model.hot_gains, model.tokens, model.types))
    texts = rows.select("doc", "text")
    head, none, zero = F.col("own_part").isNotNull(), F.lit(0).cast("long"), F.lit(0.0)
    count = F.coalesce("count", F.lit(0))
    base = F.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
    # Every token is a history once, so all scales are taken off here and given back for bigrams not seen.
    by_word = texts.mapInArrow(_local_words(shared), "doc long, word binary, n long, known long, base double, own_part double").join(
        model.words.select("word", "count", "scale"), "word", "left").select(
        "doc", head.cast("long").alias("copies"), F.when(head, F.col("n")).otherwise(none).alias("n_tokens"),
        F.when(head, F.col("known")).otherwise(F.when(count > 0, F.col("n")).otherwise(none)).alias("n_known"),
        F.when(head, F.col("base")).otherwise(F.col("n") * base).alias("base_score"),
        F.when(head, F.col("own_part")).otherwise(-F.col("n") * F.coalesce("scale", zero)).alias("score"))

    def part(word: Column, before: Column, after: Column, value: Column) -> Column:
        return F.struct(word.alias("word"), before.alias("before"), after.alias("after"), value.alias("value"))

    pairs = texts.mapInArrow(_local_pairs(shared), "doc long, history binary, word binary, n long, own_part double").join(
        model.bigrams, ["history", "word"], "left")
    n, nothing = F.col("n"), F.lit(None).cast("binary")
    parts = F.when(head | F.col("gain").isNotNull(), F.array(part(nothing, none, none, F.coalesce("own_part", n * F.col("gain"))))).otherwise(
        F.array(part(F.col("history"), n, none, zero), part(F.col("word"), none, n, zero)))
    summed = stored(pairs.select("doc", F.inline(parts)).groupBy("doc", "word").agg(
        *[F.sum(c).alias(c) for c in ("before", "after", "value")]))
    columns = ["word", "own", "scale", "backoff"]
    unseen = looked_up(summed.where("word is not null"), model.words.select(columns),
                       model.words.where(F.col("count") * WORDS >= model.tokens).select(columns)).select(
        "doc", (F.col("before") * F.coalesce(F.col("scale") + F.col("backoff"), zero)
                + F.col("after") * F.coalesce("own", F.lit(model.unseen_score))).alias("score"))
    by_pair = summed.where("word is null").select("doc", F.col("value").alias("score")).unionByName(unseen).select(
        "doc", *[none.alias(c) for c in ("copies", "n_tokens", "n_known")], zero.alias("base_score"), "score")
    sums = [F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base_score", "score")]
    totals = by_word.unionByName(by_pair).groupBy("doc").agg(*sums)
    return rows.select(key, "doc").join(totals, "doc").select(
        key, *[(F.col(c) / F.col("copies")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        *[(F.col(c) / F.col("copies")).alias(c) for c in ("base_score", "score")])
