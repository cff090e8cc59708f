"""Finding secrets with a trigram index in front of regular expressions.

``trigram_query`` derives from a regular expression which trigrams a text must hold for a
match to be possible, as a Boolean query.  ``trigram_index`` has, for each trigram that some
query names, one Boolean column over all texts: that trigram's posting list as a bitmap.
Intersecting postings is an ``and`` of columns, so each text's candidate rules are known
where the text lies, and no row moves.  Only a rule's candidates are searched with its
expression.  A rule without a mandatory trigram (a run of hex digits) is searched in every text.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import IGNORECASE, _constants, _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import whole


class Rule(NamedTuple):
    """A kind of secret.  If ``group`` is given, that group must have ``least`` characters, else the whole match."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
)

#: A Boolean query: True (any text), a trigram, or ("and" | "or", parts).
Query = bool | str | tuple
_MOST_STRINGS = 64


def _join(kind: str, parts: list[Query]) -> Query:
    neutral = kind == "and"
    if kind == "or" and True in parts:
        return True
    left = list(dict.fromkeys(p for p in parts if p is not neutral))
    return left[0] if len(left) == 1 else (kind, tuple(left)) if left else True


def _of_strings(strings: set[str]) -> Query:
    """Texts that hold one of the strings, as far as trigrams tell."""
    return _join("or", [_join("and", [s[i:i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _strings(op, value) -> set[str] | None:
    """All strings an element matches, or None if they are many."""
    if op is _constants.LITERAL:
        return {chr(value).lower()}
    if op is _constants.IN and all(kind is _constants.LITERAL for kind, _ in value):
        return {chr(c).lower() for _, c in value}
    if op is _constants.SUBPATTERN:
        return _all_strings(value[-1])
    if op is _constants.BRANCH:
        options = [_all_strings(x) for x in value[1]]
        return None if None in options else set().union(*options)
    if op is _constants.MAX_REPEAT and value[1] == 1:
        once = _all_strings(value[2])
        return None if once is None else once | {""} if value[0] == 0 else once
    return None


def _all_strings(elements) -> set[str] | None:
    found = {""}
    for op, value in elements:
        more = _strings(op, value)
        if more is None or len(found) * len(more) > _MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def _derive(elements) -> Query:
    """And over the elements; neighbours with few strings are joined first, as their trigrams overlap."""
    parts, run = [], {""}
    for op, value in elements:
        more = _strings(op, value)
        if more is not None and len(run) * len(more) <= _MOST_STRINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        parts.append(_of_strings(run))
        run = {""} if more is None else more
        if more is None and op is _constants.SUBPATTERN:
            parts.append(_derive(value[-1]))
        elif more is None and op is _constants.BRANCH:
            parts.append(_join("or", [_derive(x) for x in value[1]]))
        elif more is None and op is _constants.MAX_REPEAT and value[0] > 0:
            parts.append(_derive(value[2]))
    return _join("and", [*parts, _of_strings(run)])


def trigram_query(pattern: str) -> Query:
    """The Boolean query over lower-cased trigrams that every text with a match satisfies."""
    return _derive(_parser.parse(pattern, IGNORECASE if pattern.startswith("(?i)") else 0))


def trigrams_of(query: Query) -> set[str]:
    """The trigrams a query names."""
    if isinstance(query, tuple):
        return set().union(*(trigrams_of(p) for p in query[1]))
    return set() if query is True else {query}


def trigram_index(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` as column ``row``, with ``postings``: a Boolean field for each trigram the rules need."""
    needed = sorted(set().union(*(trigrams_of(trigram_query(r.pattern)) for r in rules)))
    lowered = F.lower(whole(text))
    return docs.select(
        F.struct("*").alias("row"),
        F.struct(F.lit(True).alias("any"), *[lowered.contains(t).alias(t) for t in needed]).alias("postings"))


def candidates(query: Query) -> Column:
    """Whether a row of the index satisfies a query: postings intersected and united."""
    if query is True:
        return F.lit(True)
    if isinstance(query, str):
        return F.col("postings").getField(query)
    return reduce(lambda a, b: a & b if query[0] == "and" else a | b, map(candidates, query[1]))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as structs (start, order, end, kind), from the lengths of matches and of the gaps before them."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(found))
    steps = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("match"), counted.alias("counted")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["match"]).alias("match"), F.length(x["counted"]).alias("counted")))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), (start + x["match"]).alias("end"),
                        F.lit(rule.kind).alias("kind"))
        spans = F.when(x["counted"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((start + x["match"]).alias("at"), spans.alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, order, end, kind) by start, then by the rules' order.

    Starts and ends count code points, ends exclusive.  Matches of one rule do not overlap;
    those of different rules may.  A null, empty or clean text has an empty array.  A column
    of ``docs`` named ``secrets`` is replaced.
    """
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    body = whole(F.col("row").getField(text))
    found = [F.when(candidates(trigram_query(r.pattern)), _spans(body, r, i)).otherwise(none) for i, r in enumerate(rules)]
    return trigram_index(docs, text, rules).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "secrets"],
        F.array_sort(F.concat(*found)).alias("secrets"))


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
