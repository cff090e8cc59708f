"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source has a size (its words) and a weight.  ``source_targets`` shares
the corpus's whole size by weight, but gives no source more than
``max_repeats`` times its size; what a full source cannot take is shared
among the others by weight.  ``mix`` then turns targets into decisions:

1. Targets become whole blocks of ``block_words`` words.  A source gets a
   block for each of its quotients target / (k - 1/2), k = 1, 2, ..., that
   reaches the block size; these are the highest quotients of all sources.
2. A source's documents are dealt into shards by a seeded hash.  Its blocks go
   to its shards by highest quotients in the same way, so each shard gets a whole number.
3. In each shard the documents stand in seeded order and form one stream of
   words that repeats.  The shard's blocks are taken from the start of that
   stream, so a document is taken whole, repeatedly, in part or not at all.

The decisions depend only on the rows and the seed.  Sources are compared
null-safely: rows without a source form one.  Rows that repeat take their own
places in the stream.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.text import SPACES, whole, word_count
from starloom.operators.joins import broadcast_if_small

BLOCK_WORDS = 16
SHARD_WORDS = 1 << 18
_SEATS_LEFT_OPEN = 2


def cyclic_weight(position: Column, cycle: int = 3) -> Column:
    """Weights 1, 2, ..., ``cycle``, repeating over the sources in order."""
    return (position - 1) % cycle + 1


def source_targets(sized: DataFrame, max_repeats: int = 3, weight=cyclic_weight) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    ``sized`` has ``source`` and ``size``; ``weight`` maps a source's position
    (by code point, null last) to its weight.  With a common level L each source gets
    min(max_repeats * size, weight * L).  L is the largest of the levels found
    when the sources that fill up first are taken as full, one more each time.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fills_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_weight", weight(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))))
        .withColumn("_cap", F.col("source_size") * F.lit(max_repeats))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_full", F.sum("_cap").over(fills_first.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_cap"))
        .withColumn("_open", F.sum("_weight").over(fills_first.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_level", F.max((F.col("_total") - F.col("_full")) / F.col("_open")).over(everything))
        .select("source", "source_size",
                F.least(F.col("_cap").cast("double"), F.col("_weight") * F.col("_level")).alias("target"))
    )


def shard_quotas(shards: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """Words each shard gives: ``source``, ``shard``, ``shard_size``, ``quota``.

    A shard's share of its source's blocks is proportional to its size.  It surely gets
    the blocks well below its share; the rest go to the highest quotients share / (k - 1/2).
    """
    by_source = Window.partitionBy("source")
    share = F.col("shard_size") * F.col("_blocks") / F.col("source_size")
    sure = F.greatest(F.floor("_share") - _SEATS_LEFT_OPEN, F.lit(0))
    candidates = (
        shards.withColumn("_blocks", F.round(F.col("target") / block_words))
        .withColumn("_share", F.when(F.col("source_size") > 0, share).otherwise(0.0))
        .withColumn("_sure", sure)
        .withColumn("_left", F.col("_blocks") - F.sum("_sure").over(by_source))
        .withColumn("_seat", F.explode(F.sequence(F.lit(1), F.lit(2 * _SEATS_LEFT_OPEN + 1))))
    )
    best = by_source.orderBy((F.col("_share") / (F.col("_sure") + F.col("_seat") - 0.5)).desc(), "shard", "_seat")
    blocks = F.first("_sure") + F.count_if(F.col("_rank") <= F.col("_left"))
    return (
        candidates.withColumn("_rank", F.row_number().over(best))
        .groupBy("source", "shard", "shard_size")
        .agg(blocks.alias("_blocks"))
        .select("source", "shard", "shard_size",
                F.least(F.col("_blocks") * block_words, F.col("shard_size") * max_repeats).cast("long").alias("quota"))
    )


def mix(docs: DataFrame, size: Column | None = None, key: str = "doc_id", max_repeats: int = 3,
        block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17,
        weight=cyclic_weight) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` added.

    ``taken`` is the number of the document's words in the mix, repeats counted, at most
    ``max_repeats * size``.  ``size`` defaults to the words of column ``text``; it is evaluated
    for the totals and again for the rows, so pass a stored column where that matters.
    A column of ``docs`` named like an added one is replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("source"), F.col(key).alias("key"),
                       (word_count("text") if size is None else size).alias("size"))
    targets = broadcast_if_small(source_targets(rows, max_repeats, weight).withColumn(
        "shards", F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / shard_words)).withColumnRenamed("source", "_source"))
    dealt = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "shard", F.pmod(F.xxhash64("key", F.lit(seed)), F.col("shards")))
    shards = dealt.groupBy("source", "source_size", "target", "shard").agg(F.sum("size").alias("shard_size"))
    quotas = broadcast_if_small(shard_quotas(shards, block_words, max_repeats).withColumnsRenamed(
        {"source": "_source", "shard": "_shard"}))
    # Rows without words give none, wherever they stand, so they are spread over all tasks.
    spread = F.when(F.col("size") == 0, F.xxhash64("key"))
    in_shard = Window.partitionBy("source", "shard", spread).orderBy(F.xxhash64("key", F.lit(seed + 1)), "key", "size")
    start = F.sum("size").over(in_shard.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    length = F.greatest(F.col("shard_size"), F.lit(1))
    rest = F.greatest(F.least(F.col("quota") % length - F.col("start"), F.col("size")), F.lit(0))
    added = ["size", "source_size", "target", "taken"]
    return (
        dealt.withColumn("start", start)
        .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
        .withColumn("taken", (F.floor(F.col("quota") / length) * F.col("size") + rest).cast("long"))
        .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)
    )


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """One row per copy of a document in the mix, each copy's text holding the words it gives.

    Whole copies keep their text unchanged; the last one may be the text's first words with
    the white space between them.  ``copy`` counts from 1; a column of that name is replaced.  Documents of which the mix takes nothing go.
    """
    pieces = F.regexp_extract_all(whole(text), F.lit(SPACES.replace("+", "*") + r"[^\x20\x09-\x0D]+"), F.lit(0))
    copies = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    words_here = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    return (
        mixed.where(F.col("taken") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn(text, F.when(words_here == F.col("size"), F.col(text))
                    .otherwise(F.array_join(F.slice(pieces, F.lit(1), words_here), "")))
    )
