"""SimHash fingerprints of texts and a search within a Hamming radius, in DataFrame operations.

A text's terms are its pairs of neighbouring words, each hashed to 64 bits.  A term votes
on every bit: for it where its hash has a 1, against it where it has a 0, with the pair's
length as weight, since longer words are rarer.  A fingerprint bit is 1 if the votes for it
outweigh those against it.

The votes for bits i and i + 32 are summed in the two halves of one long, so 32 sums count
all 64 bits, combined in each task before rows move.

``permuted_blocks`` cuts a fingerprint into radius + 2 blocks.  Two fingerprints that differ
in at most ``radius`` bits agree on two blocks at least, so a table for each pair of blocks,
keyed by their bits, finds all of them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import words

BITS = 64
_HALVES = 0x0000000100000001
_LOW = 0xFFFFFFFF


def _votes(hashed: Column, weight: Column) -> list[Column]:
    """32 aggregates, each with the weights voting for bit i (low half) and bit i + 32 (high half)."""
    return [F.sum(F.shiftrightunsigned(hashed, i).bitwiseAND(F.lit(_HALVES)) * weight).alias(f"votes_{i}")
            for i in range(BITS // 2)]


def _decided(total: Column) -> Column:
    """The fingerprint from the 32 sums: bits with over half of the total weight."""
    def bit(votes: Column, at: int) -> Column:
        return F.when(votes * 2 > total, F.shiftleft(F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long"))

    return reduce(lambda a, b: a.bitwiseOR(b), [
        bit(part, at) for i in range(BITS // 2)
        for part, at in ((F.col(f"votes_{i}").bitwiseAND(F.lit(_LOW)), i), (F.shiftrightunsigned(f"votes_{i}", 32), i + 32))])


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and ``fingerprint`` (long), one row for each distinct combination of the keys.

    The keys must tell the texts apart.  A one-word text has that word as its only term; null,
    empty and blank texts share one fingerprint, and so do equal texts.
    """
    neighbours = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", F.lit(2), F.size("_words")).alias("b"))
    terms = texts.select(*keys, words(text).alias("_words")).select(*keys, F.inline(neighbours).alias("_a", "_b"))
    weighed = terms.select(*keys, F.xxhash64("_a", "_b").alias("_hash"),
                           (F.length("_a") + F.coalesce(F.length("_b"), F.lit(0)) + 1).cast("long").alias("_weight"))
    return (
        weighed.groupBy(*keys)
        .agg(F.sum("_weight").alias("_total"), *_votes(F.col("_hash"), F.col("_weight")))
        .select(*keys, _decided(F.col("_total")).alias("fingerprint"))
    )


def distance(a: str | Column, b: str | Column) -> Column:
    """Number of differing bits of two fingerprints."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return F.bit_count(a.bitwiseXOR(b))


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal bits, 0 to 1."""
    return 1 - distance(a, b) / float(BITS)


def as_hex(fingerprint: str | Column) -> Column:
    """A fingerprint as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def permuted_blocks(fingerprint: Column, radius: int) -> Column:
    """An array of (table, key): one entry for each pair of the radius + 2 blocks."""
    cuts = [round(i * BITS / (radius + 2)) for i in range(radius + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:], strict=False)]
    signed = [(a | b) - (1 << BITS if (a | b) >> (BITS - 1) else 0) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(m).cast("long")).alias("key"))
                     for i, m in enumerate(signed)])


def search(queries: DataFrame, corpus: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs (``query``, ``found``, ``bits``) of distinct fingerprints within ``radius`` bits of each other.

    Both inputs have a column ``fingerprint``.  Repeats are reduced first, so a large group of
    copies is one row.  Nulls match nothing.
    """
    def tables(df: DataFrame, name: str) -> DataFrame:
        distinct = df.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct()
        return distinct.select(name, F.inline(permuted_blocks(F.col(name), radius)))

    return (
        tables(queries, "query").join(tables(corpus, "found"), ["table", "key"])
        .where(distance("query", "found") <= radius)
        .select("query", "found", distance("query", "found").alias("bits")).distinct()
    )
