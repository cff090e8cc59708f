"""Filtering URLs by rules and listed hosts with cascades of Bloom filters.

A Bloom filter answers membership with false positives.  As all keys of the corpus are known, these
can be listed and encoded in a second filter, the listed keys which that one holds wrongly in a third,
and so on until none are left.  Reading the levels in turn then gives exact membership for every key of
the corpus, from a few bits per listed key inside an expression: URLs are judged where they lie, without a join.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import ascii_lower, stored, whole

BITS_PER_KEY = 10
HASHES = 6
MOST_BYTES = 64 << 20

#: Words that mark a host as unwanted when they stand between dots or hyphens.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "xxx")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level * HASHES + i)), F.lit(bits).cast("long")) for i in range(HASHES)]


def _filter(keys: DataFrame, level: int, longs: int) -> Column:
    """A Bloom filter of ``keys`` as a constant array of longs."""
    marks = keys.select(F.explode(F.array(*_positions(F.col("key"), level, longs * 64))).alias("at")).select(
        F.floor(F.col("at") / 64).alias("long"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    blank = keys.sparkSession.range(longs).select(F.col("id").alias("long"), F.lit(0).cast("long").alias("bits"))
    filled = marks.unionByName(blank).groupBy("long").agg(F.bit_or("bits").alias("bits"))
    packed = filled.agg(F.array_sort(F.collect_list(F.struct("long", "bits"))).alias("all"))
    return F.split(F.lit(packed.select(F.array_join(F.col("all.bits"), ",")).first()[0]), ",").cast("array<bigint>")


def _holds(bits: Column, key: Column, level: int, longs: int) -> Column:
    return reduce(lambda a, b: a & b, [
        F.get(bits, F.floor(at / 64).cast("int")).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))) != 0
        for at in _positions(key, level, longs * 64)])


def cascade(listed: DataFrame, universe: DataFrame, most_bytes: int = MOST_BYTES):
    """A function from a key column to exact membership in ``listed``, for every key of ``universe``.

    Both tables have a string column ``key``; listed keys outside the universe are left out, as nothing asks for
    them.  A filter takes 10 bits per key it encodes.  One above ``most_bytes`` raises ``ValueError``
    rather than being sent to every task.
    """
    universe = universe.select("key").where("key is not null").distinct()
    inside = stored(universe.join(listed.select("key").distinct(), "key", "left_semi"))
    outside = stored(universe.join(inside, "key", "left_anti"))
    levels: list[tuple[Column, int]] = []
    encoded, other = inside, outside
    while count := encoded.count():
        longs = -(-count * BITS_PER_KEY // 64)
        if longs * 8 > most_bytes:
            raise ValueError(f"a filter of {count} keys takes {longs * 8} bytes; the limit is {most_bytes}")
        bits, level = _filter(encoded, len(levels), longs), len(levels)
        levels.append((bits, longs))
        # Keys of the other kind that this level holds wrongly are what the next level encodes.
        encoded, other = stored(other.where(_holds(bits, F.col("key"), level, longs))), encoded

    def listed_key(key: Column) -> Column:
        answer = F.lit(len(levels) % 2 == 1)
        for level in reversed(range(len(levels))):
            answer = F.when(_holds(levels[level][0], key, level, levels[level][1]), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return listed_key


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(whole(url), pattern, 1)), F.regexp_extract(whole(url), pattern, 2)


def _domains(depth: int) -> Column:
    """The host and its parent domains, those of up to ``depth`` labels."""
    labels = F.split("host", r"\.")
    n = F.size(labels)
    return F.transform(F.sequence(F.greatest(F.lit(1), n - (depth - 1)), n), lambda i: F.array_join(F.slice(labels, i, n), "."))


def _keys(lengths: list[int], depth: int) -> Column:
    """Every key that a rule for a URL can have: its domains, each with the path's beginnings of these lengths."""
    return F.array_distinct(F.flatten(F.transform(
        _domains(depth), lambda d: F.array(*[F.concat(d, F.substring("path", 1, n)) for n in lengths]))))


def unwanted_hosts(pages: DataFrame, url: str = "url", words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``host``: the hosts of ``pages`` that have one of the words between dots or hyphens."""
    host, _ = host_and_path(url)
    return pages.select(host.alias("host")).where(F.col("host").rlike(rf"(^|[.-])({'|'.join(words)})([.-]|$)")).distinct()


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest rule that fits decides; ``rule`` names it as host and path.  Without one, ``rule`` is null, and a
    URL is blocked if its host or a parent domain is in the column ``host`` of ``listed`` (lower case, nulls are passed over), else
    allowed.  Columns of ``pages`` with these names are replaced.
    """
    host, path = host_and_path(url)
    added = ["host", "path", "rule", "verdict"]
    lengths = sorted({len(r.path) for r in rules} or {0}, reverse=True)
    urls = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    rule_depth = max([r.host.count(".") + 1 for r in rules], default=1)
    listed = listed.select(F.col("host").alias("key")).where("key is not null")
    list_depth = listed.agg(F.max(F.size(F.split("key", r"\.")))).first()[0] or 1
    given = pages.sparkSession.createDataFrame([(r.host + r.path,) for r in rules], "key string")
    places = stored(urls.select("host", "path").distinct())
    is_rule = cascade(given, places.select(F.explode(_keys(lengths, rule_depth)).alias("key")))
    is_listed = cascade(listed, places.select("host").distinct().select(F.explode(_domains(list_depth)).alias("key")))
    fitting = F.filter(_keys(lengths, rule_depth), is_rule)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))["key"]
    judged = urls.withColumn("rule", longest)
    by_rule = F.col("rule").isin([r.host + r.path for r in rules if r.verdict == "block"])
    blocked = F.when(F.col("rule").isNotNull(), by_rule).otherwise(F.exists(_domains(list_depth), is_listed))
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow")).select(
        *[F.col("row")[c].alias(c) for c in pages.columns if c not in added], *added)
