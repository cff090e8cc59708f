"""Scoring a whole corpus with a Katz backoff model learned from a part of it.

The probabilities are those of ``katz.train`` and ``katz.score``.  Where the texts to score are also those to learn from, each
word pair travels only once, packed with others:

1. Texts are stored in slices as numbers, each slice with a list of its words.  Lists are cut by hash and sent to parts,
   which number and count the words and send both back to the slices.
2. Slices send their pairs to parts by history.  Frequent histories are split over parts by the next word.  A part counts its
   pairs and stores what each text gains by them and what each history leaves to words not seen.
3. With the discounts of all pairs known, each part weighs its histories, and slices add up their texts' scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import katz
from starloom.llm.text import stored

PART_TOKENS = 1 << 20
_LAST = katz.LARGEST_DISCOUNTED
_END, _NEW = 0, -1  # numbers of the end and of words not learned
_PACKED = "part int, slice long, texts boolean, data array<binary>, sums array<double>, split array<array<double>>"
Batches = Iterator[pa.RecordBatch]


def _pack(values: np.ndarray) -> bytes:
    """Numbers of 8 bytes with all first bytes together, all second bytes and so on, compressed."""
    return zstandard.compress(np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return planes.T.copy("C").view(kind).ravel()


def _row(part: int, number: int | None, data: list[bytes], texts: bool = False, sums: np.ndarray | None = None,
         split: np.ndarray | None = None) -> pa.RecordBatch:
    """One row of packed columns; ``sums`` are to be added up over all parts, ``split`` over those of a history."""
    numbers = pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays([
        pa.array([part], pa.int32()), pa.array([number], pa.int64()), pa.array([texts]), pa.array([data], pa.list_(pa.binary())),
        pa.array([None if sums is None else sums.tolist()], numbers),
        pa.array([None if split is None else split.tolist()], pa.list_(numbers))], ["part", "slice", "texts", "data", "sums", "split"])


def _each(batches: Batches) -> Iterator[dict]:
    """The rows one by one, without holding a whole batch as Python values."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def _encode(batches: Batches) -> Batches:
    """One row for each slice of texts, its words in order of their hashes."""
    for number, part in enumerate(katz.slices(batches)):
        words, tokens, text = katz.tokenize(part["text"])
        learned = part["learned"].to_numpy(zero_copy_only=False).astype(bool)[text]
        words = words.to_pylist()
        order = np.argsort(np.fromiter(map(crc32, words), np.int64, len(words)), kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        tokens = place[tokens]
        counts = np.bincount(tokens[learned], minlength=len(words))
        keys = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["key"])
        lists = [[zstandard.compress(b" ".join([words[i] for i in order])), _pack(counts)], [_pack(tokens), _pack(text * 2 + learned)]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([(TaskContext.get().partitionId() << 32) + number]), keys, pa.array([len(tokens)]),
             *[pa.array([c], pa.list_(pa.binary())) for c in lists]], ["slice", "keys", "size", "words", "tokens"])


def _send_words(parts: int) -> Callable[[Batches], Batches]:
    """Each slice's words, cut into parts by hash."""
    def send(batches: Batches) -> Batches:
        for row in _each(batches):
            words, counts = zstandard.decompress(row["words"][0]).split(b" "), _unpack(row["words"][1])
            part = np.fromiter(map(crc32, words), np.int64, len(words)) * parts >> 32
            bounds = np.searchsorted(part, np.arange(parts + 1))
            for to in np.flatnonzero(np.diff(bounds)).tolist():
                cut = slice(bounds[to], bounds[to + 1])
                yield _row(to, row["slice"], [zstandard.compress(b" ".join(words[cut])), _pack(counts[cut])])

    return send


def _number_words(batches: Batches) -> Batches:
    """Number and count one part's words over all slices; ``sums``: tokens, words, and words seen 1 to 6 times but for the end."""
    rows, lists, part = [], [], 0
    for row in _each(batches):
        part = row["part"]
        lists.append(pa.array(zstandard.decompress(row["data"][0]).split(b" "), pa.binary()))
        rows.append((row["slice"], _unpack(row["data"][1])))
    if not rows:
        return
    coded = pa.chunked_array(lists).combine_chunks().dictionary_encode()
    at = coded.indices.to_numpy()
    counts = np.bincount(at, np.concatenate([n for _, n in rows])).astype(np.int64)
    ids = np.where(counts > 0, (part << 32) + 1 + np.arange(len(counts)), _NEW)
    others = counts.copy()
    end = coded.dictionary.index(pa.scalar(katz.END_WORD, pa.binary())).as_py()
    if end >= 0 and counts[end]:
        ids[end], others[end] = _END, 0
    sums, begin = [counts.sum(), (counts > 0).sum(), *[(others == r).sum() for r in range(1, _LAST + 2)]], 0
    for i, (number, n) in enumerate(rows):
        cut, begin = at[begin:begin + len(n)], begin + len(n)
        yield _row(part, number, [_pack(ids[cut]), _pack(counts[cut])], sums=None if i else np.array(sums, float))


class _Words(NamedTuple):
    """What parts need to know of all words."""

    parts: int
    part_tokens: int
    tokens: int
    types: int
    factors: dict[int, float]
    free: float
    unseen_score: float

    def own(self, ids: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The words' own probabilities."""
        factors = np.array([1.0, *[self.factors[r] for r in range(1, _LAST + 1)], 1.0])
        seen = np.where(ids == _END, count + 1, count * factors[np.minimum(count, _LAST + 1)]) / (self.tokens + 2)
        return np.where(ids == _NEW, 10 ** self.unseen_score, seen)

    def splits(self, count: np.ndarray) -> np.ndarray:
        """Over how many parts a history of this count is spread."""
        return 1 + count // self.part_tokens

    def spread(self, batches: Batches) -> Batches:
        """Each slice's pairs by part, and the sums of its texts that need no pairs."""
        def mixed(numbers: np.ndarray) -> np.ndarray:
            return ((numbers.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)

        for row in _each(batches):
            known = [k["data"] for k in sorted(row["known"], key=lambda k: k["part"])]
            ids, count = (np.concatenate([_unpack(k[c]) for k in known]) for c in (0, 1))
            tokens, text = (_unpack(d) for d in row["tokens"])
            size, words = int(text[-1] // 2) + 1, len(ids)
            before = np.append(tokens[-1], tokens[:-1])  # an end stands last and before the first word
            base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.types + 1)))
            new = ids[before] == _NEW
            alone = np.log10(self.own(ids, count))[tokens[new]]
            yield _row(row["slice"] % self.parts, row["slice"], [_pack(np.bincount(text // 2, v, size).astype(float)) for v in (
                np.ones(len(text)), count[tokens] > 0, base[tokens])] + [_pack(np.bincount(text[new] // 2, alone, size).astype(float))], True)

            pairs, n = np.unique((before * words + tokens)[~new] * (2 * size) + text[~new], return_counts=True)
            pairs, text = pairs // (2 * size), pairs % (2 * size)
            before, tokens = pairs // words, pairs % words
            part = (mixed(ids[before]) + mixed(ids[tokens]) % self.splits(count[before])) % self.parts
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(self.parts + 1))
            for to in np.flatnonzero(np.diff(bounds)).tolist():
                rows = order[bounds[to]:bounds[to + 1]]
                used = np.zeros(words, bool)
                used[before[rows]] = used[tokens[rows]] = True
                short = np.cumsum(used) - 1
                yield _row(to, row["slice"], [_pack(c) for c in (
                    ids[used], count[used], np.diff(short[before[rows]], prepend=0), short[tokens[rows]], text[rows], n[rows])])

    def count(self, batches: Batches) -> Batches:
        """Count one part's pairs; ``sums``: pairs seen 1 to 6 times."""
        slices, columns, part = [], [], 0
        for row in _each(batches):
            part = row["part"]
            if row["texts"]:
                yield _row(part, row["slice"], row["data"], True)
            else:
                slices.append(row["slice"])
                columns.append(row["data"])
        if not slices:
            return
        found = []
        for at, data in enumerate(columns):
            ids, count, before, tokens, text, n = map(_unpack, data)
            before = np.cumsum(before)
            found.append((ids[before], ids[tokens], count[before], count[tokens], (at << 32) + text, n))
            columns[at] = None
        joined = list(zip(*found, strict=True))
        del found
        for i, column in enumerate(joined):  # one by one, so that few copies are held at a time
            joined[i] = np.concatenate(column)
        del column
        order = np.lexsort((joined[1], joined[0]))
        for i in range(len(joined)):
            joined[i] = joined[i][order]
        history, word, total, word_count, text, n = joined
        del joined, order
        own, learned, text = self.own(word, word_count), text % 2, text // 2

        new_history = np.append(True, history[1:] != history[:-1])
        new_pair = new_history | np.append(True, word[1:] != word[:-1])
        pair, group = np.cumsum(new_pair) - 1, np.cumsum(new_history) - 1
        count = np.bincount(pair, n * learned).astype(np.int64)
        first, group_of = np.flatnonzero(new_history), group[new_pair]
        types = np.stack([np.bincount(group_of, count == r, len(first)) for r in range(1, _LAST + 2)])
        covered = np.bincount(group_of, np.where(count > 0, own[new_pair], 0.0))
        history, total = history[first], total[first]
        split = self.splits(total) > 1

        # Scales of split histories wait for the other parts.
        count, waits = count[pair], split[group]
        seen = count > 0
        scale = np.log10(total + np.where(types[:_LAST].sum(0) > 0, 0.0, 0.5))[group]
        value = n * np.where(seen, np.log10(np.maximum(count, 1)) - np.where(waits, 0.0, scale), np.log10(own))
        texts, at = np.unique(text, return_inverse=True)
        gains = [np.bincount(at, value), *[np.bincount(at, n * (count == r)).astype(float) for r in range(1, _LAST + 1)]]
        asks = ~seen | waits
        pairs, place = np.unique(at[asks] * len(first) + group[asks], return_inverse=True)
        unseen, unscaled = (np.bincount(place, n[asks] * s, len(pairs)).astype(float) for s in (~seen[asks], seen[asks] & waits[asks]))
        asked, short = np.unique(pairs % len(first), return_inverse=True)
        numbers = np.array(slices)
        data = [numbers[texts >> 31], texts & (1 << 31) - 1, *gains, pairs // len(first), short, unseen, unscaled,
                history[asked], total[asked], covered[asked], *types[:_LAST, asked]]
        yield _row(part, None, [_pack(c) for c in data], sums=types.sum(1),
                   split=np.stack([history, total, covered, *types[:_LAST]], 1)[split])

    def weigh(self, factors: dict[int, float], split: dict[int, np.ndarray]) -> Callable[[Batches], Batches]:
        """Each part's share of the texts' scores by slice, from the discounts and the sums of split histories."""
        factor = np.array([factors[r] for r in range(1, _LAST + 1)])
        taken = (1 - factor) * np.arange(1, _LAST + 1)

        def weigh(batches: Batches) -> Batches:
            for row in _each(batches):
                if row["texts"]:
                    yield _row(row["part"], row["slice"], row["data"], True)
                    continue
                whole, real = set(range(2)) | {_LAST + 3, _LAST + 4, _LAST + 7, _LAST + 8}, float
                numbers, places, score, *rest = (_unpack(d, np.int64 if i in whole else real) for i, d in enumerate(row["data"]))
                gains, (text, at, unseen, unscaled, history, total, covered), types = rest[:_LAST], rest[_LAST:_LAST + 7], rest[_LAST + 7:]
                types = np.stack(types, 1)
                for i in np.flatnonzero(self.splits(total) > 1):
                    covered[i], types[i] = split[int(history[i])][0], split[int(history[i])][1:]
                kept = total - types @ taken
                # A history without discounted counts gives half a count to what was not seen after it.
                scale = total + np.where(types.sum(1) > 0, 0.0, 0.5)
                backoff = np.log10((1 - kept / scale) / np.maximum(1 - covered, self.free))  # new words are never seen after a history
                score = score + np.stack(gains, 1) @ np.log10(factor) + np.bincount(
                    text, unseen * backoff[at] - unscaled * np.log10(scale)[at], len(score))
                order = np.argsort(numbers, kind="stable")
                for rows in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
                    yield _row(row["part"], int(numbers[rows[0]]), [_pack(places[rows]), _pack(score[rows])])

        return weigh


def _add_up(batches: Batches) -> Batches:
    """The scores of each slice's texts."""
    for batch in batches:
        for i in range(len(batch)):
            sums, score = [], 0.0
            for found in batch["found"][i].as_py():
                if found["texts"]:
                    *sums, alone = (_unpack(d, float) for d in found["data"])
                    score = score + alone
                else:
                    score = score + np.bincount(_unpack(found["data"][0]), _unpack(found["data"][1], float), len(batch["keys"][i]))
            yield pa.RecordBatch.from_arrays([batch["keys"][i].values, *[pa.array(s.astype(np.int64)) for s in sums[:2]], pa.array(sums[2]),
                                              pa.array(score)], ["key", "n_tokens", "n_known", "base_score", "score"])


def _sums(rows: DataFrame, size: int) -> list[int]:
    return [int(n) for n in rows.agg(*[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(size)]).first()]


def score_corpus(docs: DataFrame, learned: Column, key: str = "doc_id", part_tokens: int = PART_TOKENS) -> tuple[DataFrame, int]:
    """Score every row's ``text`` with a model learned from the rows where ``learned`` is true; also the number of tokens learned.

    The result has ``key``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` as ``katz.score`` returns them, one row per
    row of ``docs``.  A null text counts as empty, and a null ``learned`` as false.  One task counts about ``part_tokens`` pairs.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(learned, F.lit(False)).alias("learned"), "text")
    key_type = texts.schema["key"].dataType.simpleString()
    slices = stored(texts.mapInArrow(
        _encode, f"slice long, keys array<{key_type}>, size long, words array<binary>, tokens array<binary>"))
    parts = 1 + (slices.agg(F.sum("size")).first()[0] or 0) // part_tokens
    numbered = stored(slices.select("slice", "words").mapInArrow(_send_words(parts), _PACKED).repartitionById(
        parts, F.col("part")).mapInArrow(_number_words, _PACKED))
    tokens, types, *seen = _sums(numbered, _LAST + 3)
    words = _Words(parts, part_tokens, tokens, types, *katz.word_factors(dict(enumerate(seen, 1)), tokens))

    known = numbered.groupBy("slice").agg(F.collect_list(F.struct("part", "data")).alias("known"))
    pairs = slices.select("slice", "tokens").join(known, "slice").mapInArrow(words.spread, _PACKED)
    counted = stored(pairs.repartitionById(parts, F.col("part")).mapInArrow(words.count, _PACKED))
    factors = katz.discounts(dict(enumerate(_sums(counted, _LAST + 1), 1)))
    # Only words that make up a whole part or more are split.
    split = counted.select(F.explode("split").alias("s")).groupBy(F.col("s")[0].alias("history")).agg(
        *[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(2, _LAST + 3)]).collect()
    found = counted.mapInArrow(words.weigh(factors, {int(h): np.array(s) for h, *s in split}), _PACKED).groupBy("slice").agg(
        F.collect_list(F.struct("texts", "data")).alias("found"))
    return slices.select("slice", "keys").join(found, "slice").select("keys", "found").mapInArrow(
        _add_up, f"key {key_type}, n_tokens long, n_known long, base_score double, score double").withColumnRenamed("key", key), tokens
