"""Near-duplicate groups by SimHash fingerprints, compared bit-sliced.

Fingerprints hash every run of ``shingle`` lower-cased words; a bit is 1 if it is set in over
half of the hashes.  Documents whose fingerprints differ in at most ``radius`` bits are linked,
and linked documents form a group.

Work is done on distinct fingerprints, so a group of exact copies costs one.  Tables keyed by
two of radius + 2 bit blocks bring all fingerprints within the radius together.  A bucket of
such a table is compared as a whole: bit i of 64 fingerprints lies in one machine word, and
bitwise adders count the differing bits of all of them at once.  Once every count in a row
exceeds the radius, the row is given up.  Large buckets are cut into tiles, and every pair
of tiles is a task of its own.  A tile reports its own groups instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.fingerprints import BITS, permuted_blocks
from starloom.llm.text import stored

TILE = 4096
_PACKED = 512
_CHUNK = 1 << 16


def shingle_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint as an unsigned number; 0 for a text without words.

    A text with fewer words than ``shingle`` has its whole sequence as the only shingle.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed)
                           for a, b in zip(starts[i:i + _CHUNK], ends[i:i + _CHUNK], strict=True)], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprint(text: str | Column, shingle: int = 3) -> Column:
    """``shingle_fingerprint`` of a text column as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([shingle_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_pairs(fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all fingerprints (uint64) that differ in at most ``radius`` bits."""
    n = len(fingerprints)
    lanes = -(-n // 64) * 64
    bits = np.zeros((BITS, lanes), np.uint8)
    bits[:, :n] = np.unpackbits(fingerprints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    # A row per fingerprint, a lane for each it is compared with: only later ones count.
    over = np.packbits(np.arange(lanes)[None, :] <= np.arange(n)[:, None], axis=1, bitorder="little").view("<u8")
    over[:, -1] |= np.uint64(((1 << 64) - 1) ^ ((1 << (64 - (lanes - n))) - 1))
    rows = np.arange(n)
    width = max(1, (radius + 1).bit_length())
    # Counters start so high that one difference over the radius overflows them.
    begin = (1 << width) - 1 - radius
    counters = [np.full_like(over, np.uint64((1 << 64) - 1) if begin >> k & 1 else np.uint64(0)) for k in range(width)]
    for at in range(0, BITS, 2):
        x, y = (planes[b][None, :] ^ (np.uint64(0) - bits[b, rows].astype(np.uint64))[:, None] for b in (at, at + 1))
        both = x ^ y
        carry = (x & y) | (counters[0] & both)
        counters[0] ^= both
        for k in range(1, width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if at % 8 == 6:
            open_rows = (~over).any(axis=1)
            if not open_rows.all():
                rows, over = rows[open_rows], over[open_rows]
                counters = [c[open_rows] for c in counters]
            if not len(rows):
                break
    i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little")) if len(rows) else (rows, rows)
    return rows[i], j


def _groups(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of the first one in its group."""
    first = np.arange(len(fingerprints))
    i, j = near_pairs(fingerprints, radius)
    while len(i):
        before = first.copy()
        least = np.minimum(first[i], first[j])
        np.minimum.at(first, i, least)
        np.minimum.at(first, j, least)
        first = first[first]
        if (first == before).all():
            break
    return first


def _links(radius: int):
    """Compare the buckets of a sorted partition, several small ones together."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def link(part: np.ndarray) -> pa.RecordBatch:
            part = np.unique(part)
            first = _groups(part, radius)
            away = first != np.arange(len(part))
            a, b = part[first[away]].view(np.int64), part[away].view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held, held_bucket = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            held = np.concatenate([held, batch["fingerprint"].to_numpy().view(np.uint64)])
            held_bucket = np.concatenate([held_bucket, batch["bucket"].to_numpy()])
            cuts = np.flatnonzero(np.diff(held_bucket)) + 1
            begin = 0
            while len(cuts) and cuts[-1] > begin:
                fits = np.searchsorted(cuts, begin + _PACKED, "right") - 1
                end = cuts[max(fits, np.searchsorted(cuts, begin, "right"))]
                yield link(held[begin:end])
                begin = end
            held, held_bucket = held[begin:], held_bucket[begin:]
        if len(held):
            yield link(held)

    return compare


def fingerprint_groups(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """``node`` and ``component`` for every distinct ``fingerprint`` within ``radius`` bits of another one."""
    bucket = ["table", "key"]
    keyed = fingerprints.select("fingerprint").where("fingerprint is not null").distinct().select(
        "fingerprint", F.inline(permuted_blocks(F.col("fingerprint"), radius)))
    sizes = keyed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE)
    own, other = F.pmod(F.xxhash64("fingerprint"), "tiles"), F.col("other")
    tiled = (
        keyed.join(sizes, bucket).withColumn("tiles", tiles)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("fingerprint", F.xxhash64(*bucket, F.least(own, other), F.greatest(own, other)).alias("bucket"))
    )
    links = tiled.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links(radius), "a long, b long")
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          radius: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the smallest key in the document's group, its own if it has no near
    duplicate; keys that are null don't count.  Texts without words have fingerprint 0 and are linked like any other.
    """
    rows = stored(docs.select(F.col(key), fingerprint(text, shingle).alias("fingerprint")))
    groups = fingerprint_groups(rows, radius)
    smallest = rows.groupBy("fingerprint").agg(F.min(key).alias("least"))
    labels = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    components = labels.groupBy("component").agg(F.min("least").alias("component_id"))
    return rows.join(labels.select("fingerprint", "component").join(components, "component"), "fingerprint").select(
        key, "fingerprint", "component_id")


def deduplicate(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key, null keys last."""
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"),
                              fingerprint(text, shingle).alias("fingerprint")))
    order = F.struct(F.col("row")[key].isNull().alias("unknown"), F.col("row")[key].alias("key"), "place")
    first = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    groups = fingerprint_groups(rows, radius)
    kept = (
        first.join(groups, first["fingerprint"] == groups["node"], "left")
        .groupBy(F.coalesce("component", "fingerprint")).agg(F.min("first")["place"].alias("place"))
    )
    return rows.join(kept, "place", "left_semi").select("row.*")
