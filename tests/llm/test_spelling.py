"""Spelling variants against comparing all pairs of words, on words made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starloom.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(seed: int, size: int) -> dict[str, int]:
    """Words of few syllables with many near ones, some sharing a long beginning or end, with counts."""
    rng = random.Random(seed)
    parts = ["an", "ber", "be", "ré", "ung", "tion", "a", "s"]
    words = {}
    while len(words) < size:
        word = "".join(rng.choices(parts, k=rng.randint(3, 6)))
        if rng.random() < 0.5:
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "x", "é"]) + word[at + rng.randint(0, 1):]
        if 6 <= len(word) <= 20:
            words[word] = rng.choice([5, 5, 6, 7, 30, 150, 900])
    return words


def expected(words: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[word] = best if best is not None and words[best] >= 5 * words[word] else None
    rows = set()
    for word, n in words.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), words[form[word]] if form[word] else None))
    return rows


@pytest.mark.parametrize("long_list", [512, 3])
def test_pairs_are_those_of_all_comparisons(spark, long_list):
    words = vocabulary(1, 700)
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), long_list).collect()
    pairs = Counter(frozenset((r.a, r.b)) for r in found)
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)} and max(pairs.values()) == 1
    assert all(r.a_n == words[r.a] and r.b_n == words[r.b] for r in found)


def test_forms_and_roots(spark):
    words = vocabulary(2, 600) | {"lettre": 5, "lettres": 25, "lettress": 125, "lettresss": 625, "lettressss": 3125}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = {tuple(r) for r in found.collect()}
    assert rows == expected(words)
    assert any(r[0] == "lettre" and r[2] == "lettressss" for r in rows)


@pytest.mark.parametrize("common", [{}, {"an": 9, "ung": 8, "un": 9, "be": 7, "ber": 6}, None])
def test_an_edit_changes_no_more_grams_than_the_bound(common):
    rng = random.Random(3)
    for word in vocabulary(3, 400):
        for other in (word[:-1], word[1:], word[:3] + word[4:], word[:2] + "ü" + word[3:], word + "s", "s" + word):
            length = min(len(word), len(other))
            known = common if common is not None else {word[i:i + n]: 20 for i in range(9) for n in (2, 3, 4) if rng.random() < 0.7}
            grams = [Counter(g for _, g in spelling.decompose(w, length, known)) for w in (word, other)]
            bound = spelling.most_affected(spelling.decompose(word, length, known), length)
            assert sum((grams[0] - grams[1]).values()) <= bound
            if length >= 4:
                assert sum((grams[0] & grams[1]).values()) >= 1


def test_odd_texts(spark):
    texts = [None, "", " \t", "Straße Straße straße strasse", "x" * 100_000, "ABCDEF abcdef abcdefÉ", "élève élèves " * 30]
    docs = spark.createDataFrame([(t, 1) for t in texts] * 2, "text string, word int")
    counted = {r.word: r.n for r in spelling.frequent_words(docs, least_count=2).collect()}
    assert counted == {"straße": 2, "Straße".lower(): 6, "strasse": 2, "x" * 100_000: 2, "abcdef": 4, "abcdefÉ": 2, "élèves": 60} | {"straße": 6}
    nothing = spelling.spelling_variants(spelling.frequent_words(docs.where("word = 2")))
    assert nothing.count() == 0
