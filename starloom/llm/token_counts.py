"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens at their borders than training on the whole document does.  Here each
document is encoded once; every token has a span of characters, and an interval join gives it to the section it belongs to.
A token that crosses a border goes to the section with its first byte, so the sections' counts add up to the document's.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LINE = re.compile(rb"[^\n]*\n|[^\n]+\Z")
#: Very long white space, which the tokenizer's pattern can't match.  By that pattern it is one piece, without its last
#: character if other text follows.
_LONG_SPACE = re.compile(r"((?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}(?:(?=[^\S\x1c-\x1f][\S\x1c-\x1f])|\Z))")


@cache
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding, np.ndarray]:
    """The tokenizer of a rank file's content, one that takes any text as a single piece, and each token's length in bytes."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    pieces, single = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (SPLIT, r"[\s\S]+"))
    return pieces, single, lengths


def lines(text: bytes) -> np.ndarray:
    """Where the lines of a text begin, in bytes; a line ends after its line feed."""
    return np.array([m.start() for m in _LINE.finditer(text)], np.int64)


def token_starts(text: str, ranks: bytes) -> np.ndarray:
    """The first byte of each token of the whole text."""
    pieces, single, lengths = _encoding(ranks)
    parts = enumerate(_LONG_SPACE.split(text))  # every second one is long white space
    sizes = lengths[[token for i, part in parts for token in (single if i % 2 else pieces).encode_ordinary(part)]]
    return np.cumsum(sizes) - sizes


def section_tokens(text: str | None, ranks: bytes, sections: Callable[[bytes], np.ndarray] = lines) -> list[tuple[int, int, int, int]]:
    """(section, start, end, tokens) of a text: sections count from 0, starts and ends are code points, ends exclusive."""
    if not text:
        return []
    raw = text.encode()
    starts = sections(raw)
    owner = np.searchsorted(starts, token_starts(text, ranks), "right") - 1
    before = np.concatenate([[0], np.cumsum(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)])
    edges = before[np.append(starts, len(raw))]
    tokens = np.bincount(owner, minlength=len(starts))
    return [(i, int(edges[i]), int(edges[i + 1]), int(n)) for i, n in enumerate(tokens)]


def count_section_tokens(text: str | Column, ranks: bytes, sections: Callable[[bytes], np.ndarray] = lines) -> Column:
    """``section_tokens`` of a text column as an array of structs, empty for null and empty texts.

    ``ranks`` is the content of a tokenizer's rank file.
    """
    @F.pandas_udf("array<struct<section:int,start:int,end:int,tokens:int>>")
    def of(texts: pd.Series) -> pd.Series:
        names = ("section", "start", "end", "tokens")
        return pd.Series([[dict(zip(names, s, strict=True)) for s in section_tokens(t, ranks, sections)] for t in texts], dtype=object)

    return of(text)
