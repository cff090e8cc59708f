"""Finding benchmark passages in documents by q-gram counts in diagonal bands.

Texts are compared by their letters and digits, lower-cased, so spacing, punctuation and case don't matter.  A passage of n
characters with at most k edits shares n + 1 - q - kq of the item's q-grams at least, and all of them lie on
diagonals (place in the document less place in the item) at most k apart.  Shared q-grams are counted in overlapping bands of
diagonals; a band with fewer holds no such passage.  The others are verified by an alignment within the band.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import stored

Q = 12
EDIT_RATE = 0.05
#: Characters of a benchmark that are searched for at once.
BLOCK_CHARACTERS = 4_000_000
_FILTER_BITS = 23
_BASE = 0x9E3779B97F4A7C15
_BATCH = 1 << 21
_BREAK = np.array([1], np.uint32)  # stands between texts and is in no item


@cache
def _plain() -> np.ndarray:
    """For every code point its lower-case letter or digit, or 0."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalnum() else 0 for i in range(0x110000)], np.uint32)


def _codes(text: str | None) -> np.ndarray:
    """The text's letters and digits, 0 for every other character."""
    return _plain()[np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")]


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 12 characters from each place on, joined from hashes of 2, 4 and 8."""
    if len(codes) < Q:
        return np.empty(0, np.uint64)

    def join(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
        return left[:len(right)] * np.uint64(pow(_BASE, width, 1 << 64)) + right

    one = codes.astype(np.uint64)
    two = join(one, one[1:], 1)
    four = join(two, two[2:], 2)
    eight = join(four, four[4:], 4)
    return join(eight, four[8:], 4)


class Index(NamedTuple):
    """Items by their plain characters, and all their q-grams in order of hash."""

    ids: np.ndarray
    items: list[np.ndarray]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray


def build_index(benchmark: DataFrame, key: str = "item_id", text: str = "text", edit_rate: float = EDIT_RATE) -> Index:
    """The index of a benchmark, which is sent to every task.

    An item allows ``edit_rate`` of its length in edits, fewer if a match would not have to share a q-gram then.
    Items that repeat or have fewer than 12 letters and digits are left out.  ``index_blocks`` takes benchmarks of any size.
    """
    rows = benchmark.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    distinct = sorted({(r["key"], (c := _codes(r["text"]))[c > 0].tobytes()) for r in rows.collect()})
    items = [(k, np.frombuffer(c, np.uint32)) for k, c in distinct if len(c) >= 4 * Q]
    lengths = np.array([len(c) for _, c in items], np.int64)
    edits = np.minimum((lengths * edit_rate).astype(np.int64), (lengths - Q) // Q)
    grams = [_grams(c) for _, c in items]
    every = np.concatenate([np.empty(0, np.uint64), *grams])
    order = np.argsort(every, kind="stable")
    known = np.zeros(1 << _FILTER_BITS, bool)
    known[every >> np.uint64(64 - _FILTER_BITS)] = True
    return Index(np.array([k for k, _ in items], np.int64), [c for _, c in items], edits, lengths + 1 - Q - edits * Q, every[order],
                 np.repeat(np.arange(len(items)), [len(g) for g in grams])[order],
                 np.concatenate([np.empty(0, np.int64), *[np.arange(len(g)) for g in grams]])[order], known)


def index_blocks(benchmark: DataFrame, key: str = "item_id", text: str = "text", edit_rate: float = EDIT_RATE,
                 block_characters: int = BLOCK_CHARACTERS) -> Iterator[Index]:
    """Indexes that together hold a benchmark of any size, each built when it is asked for.

    Items are dealt to blocks by a hash, twice as many blocks as ``block_characters`` calls for, if one isn't enough.
    """
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    blocks = 1 if size <= block_characters else -(-2 * size // block_characters)
    for block in range(blocks):
        yield build_index(benchmark.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block), key, text, edit_rate)


def align(item: np.ndarray, region: np.ndarray, band: int) -> tuple[int, int]:
    """Fewest edits between the item and a part of the region, and where that part ends.

    The part starts within the first ``band`` characters, and each character of the item is compared with ``band`` places only.
    """
    region = np.concatenate([region, np.zeros(max(0, len(item) + band - len(region)), region.dtype)])
    steps, costs = np.arange(band), np.zeros(band, np.int64)
    for i, c in enumerate(item):
        best = costs + (region[i:i + band] != c)
        best[:-1] = np.minimum(best[:-1], costs[1:] + 1)
        costs = np.minimum.accumulate(best - steps) + steps
    end = int(costs.argmin())
    return int(costs[end]), len(item) + end


def _bands(codes: np.ndarray, index: Index) -> list[tuple[int, int]]:
    """Items and first diagonals of the bands that share enough q-grams."""
    grams = _grams(codes)
    at = np.flatnonzero(index.known[grams >> np.uint64(64 - _FILTER_BITS)])
    first = np.searchsorted(index.grams, grams[at], "left")
    hits = np.searchsorted(index.grams, grams[at], "right") - first
    entry = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(hits.sum())
    item, diagonal = index.item[entry], np.repeat(at, hits) - index.place[entry] + len(codes)
    width = index.edits[item] + 1
    band = np.concatenate([diagonal // width, diagonal // width - 1])  # each covers twice the width
    keys, counts = np.unique(np.tile(item, 2) * (4 * len(codes) + 4) + band + 1, return_counts=True)
    item, band = np.divmod(keys, 4 * len(codes) + 4)
    enough = counts >= index.least[item]
    return [(int(t), int((b - 1) * (index.edits[t] + 1) - len(codes))) for t, b in zip(item[enough], band[enough], strict=True)]


def find_passages(texts: list[str | None], index: Index) -> list[list[tuple[int, int, int, int]]]:
    """For each text its passages: item, start, end (code points, exclusive) and edits."""
    found: list[dict] = [{} for _ in texts]
    parts = [(c := _codes(t))[c > 0] for t in texts]
    starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
    codes = np.concatenate([x for p in parts for x in (p, _BREAK)]) if parts else np.empty(0, np.uint32)
    for t, diagonal in _bands(codes, index):
        item, edits = index.items[t], int(index.edits[t])
        begin, band = max(0, diagonal - edits), 4 * edits + 3
        cost, end = align(item, codes[begin:begin + len(item) + band], band)
        if cost > edits:
            continue
        end = min(begin + end, len(codes))
        after = min(end + edits, len(codes))  # backwards, to find where the passage begins
        back = align(item[::-1], codes[max(0, end - len(item) - edits):after][::-1], 2 * edits + 1)[1] - (after - end)
        text = int(np.searchsorted(starts, end - 1, "right")) - 1
        places = np.flatnonzero(_codes(texts[text]))
        start, stop = max(end - back - starts[text], 0), min(end - starts[text], len(places))
        span = (int(places[start]), int(places[stop - 1]) + 1)
        known = found[text].get((t, span[0]))
        if known is None or cost < known[3]:
            found[text][t, span[0]] = (int(index.ids[t]), *span, cost)
    return [sorted(f.values()) for f in found]


def passages(text: str | Column, index: Index) -> Column:
    """``find_passages`` of a text column: an array of structs, empty for clean, empty and null texts."""
    @F.pandas_udf("array<struct<item_id:long,start:int,end:int,edits:int>>")
    def of(texts: pd.Series) -> pd.Series:
        out, held, size = [], [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= _BATCH:
                out += find_passages(held, index)
                held, size = [], 0
        out += find_passages(held, index) if held else []
        return pd.Series([[dict(zip(("item_id", "start", "end", "edits"), p, strict=True)) for p in found] for found in out], dtype=object)

    return of(text)


def find_benchmark(docs: DataFrame, key: str, indexes: Iterable[Index], text: str = "text") -> DataFrame:
    """``key`` and ``item_id``, ``start``, ``end`` and ``edits`` of every passage; the documents are searched once for each index."""
    return reduce(DataFrame.unionByName, [docs.select(key, F.inline(passages(text, index))) for index in indexes])


def without_benchmark(docs: DataFrame, indexes: Iterable[Index], text: str = "text") -> DataFrame:
    """The documents without any passage.  What one index leaves is stored before the next, so that a task holds one at a time."""
    for i, index in enumerate(indexes):
        docs = (stored(docs) if i else docs).where(F.size(passages(text, index)) == 0)
    return docs
