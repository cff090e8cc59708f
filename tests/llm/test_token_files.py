"""Packed token files: exact round trips, and the same ids as encoding each whole text, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import token_files

TEXTS = [
    None, "", " ", "  ", "a", "a b", "a  b", "a \n b", " a", "a ", "a\n b", "a\n\nb  \n", "don't, we'll. (yes) no!", "x" * 30_000, "word " * 30_000,
    "ß İ 日本語 🎉 é, a b 　c \x1c d\x1c e", "<|endoftext|> and <|endoftext|>", "12, 3.4 %&, a,b c;d e., f?!", "\t tab \r\n",
]


@pytest.fixture(scope="module")
def tokenizer() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()


@pytest.mark.parametrize("width", [1, 5, 16, 17, 31, 32])
def test_packing(width):
    rng = np.random.default_rng(width)
    for count in (0, 1, 63, 64, 65, 5000):
        ids = rng.integers(0, 1 << width, count, dtype=np.uint64).astype("<u4")
        packed = token_files.pack(ids, width)
        assert len(packed) == -(-count // 64) * width * 8
        assert (token_files.unpack(packed, width)[:count] == ids).all()


def whole_texts(tokenizer: bytes, texts: list[str]) -> list[bytes]:
    from tokenizers import Tokenizer

    plain = Tokenizer.from_buffer(tokenizer)
    plain.encode_special_tokens = True
    return [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_pieces_encode_like_whole_texts(tokenizer):
    rng = random.Random(5)
    odd = [" ", " ", "  ", "\n", "\t", "a", "Word", "'s", "'", ".", ",", "é", "́", "7", " ", "\x1c", "\x85", "<|endoftext|>", "日"]
    texts = [t or "" for t in TEXTS] + ["".join(rng.choices(odd, k=rng.randint(1, 12))) for _ in range(3000)]
    encode, expected = token_files.Encoder(tokenizer), whole_texts(tokenizer, texts)
    for part in (slice(None), slice(None, None, -1), slice(7, 900), slice(0, 0)):
        assert [np.array(ids, "<u4").tobytes() for ids in encode(pa.array(texts[part], pa.string())).to_pylist()] == expected[part]
    assert [np.array(ids, "<u4").tobytes() for ids in encode(pa.array(texts).slice(9, 50)).to_pylist()] == expected[9:59]


def test_files_hold_all_texts_in_order(spark, scratch, tokenizer):
    rows = [(7 * i % 101, t, "own") for i, t in enumerate(TEXTS * 3)] + [(None, "no key", "own")]
    docs = spark.createDataFrame(rows, "id long, text string, start string").repartition(4)
    index = token_files.write_token_files(docs, f"{scratch}/ids", tokenizer, "id", end_id=3)
    found = token_files.read_token_files(index).collect()
    end = np.array([3], "<u4").tobytes()
    expected = {key: ids + end for (key, _, _), ids in zip(rows, whole_texts(tokenizer, [t or "" for _, t, _ in rows]), strict=True)}
    assert {r.id: bytes(r.ids) for r in found} == expected and len(found) == len(rows)
    start = 0
    for row in sorted(found, key=lambda r: (r.id is not None, r.id)):
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    some = token_files.read_token_files(index.where("id % 10 = 4")).collect()
    assert {r.id: bytes(r.ids) for r in some} == {k: v for k, v in expected.items() if k is not None and k % 10 == 4}


def test_random_access(spark, scratch, tokenizer):
    docs = spark.createDataFrame([(i, f"number {i} " * 200) for i in range(40)], "doc_id long, text string").coalesce(1)
    index = token_files.write_token_files(docs, f"{scratch}/ids", tokenizer).orderBy("start").collect()
    first = index[0].file
    file = token_files.TokenFile(first)
    everything = file.read(0, file.ids)
    assert len(file.offsets) == -(-file.ids // token_files.BLOCK) and file.width == 16
    for start, count in ((0, 1), (4095, 2), (4096, 4096), (5000, 9000), (file.ids - 1, 1), (10, 0)):
        assert (file.read(start, count) == everything[start:start + count]).all()


def test_no_texts(spark, scratch, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.read_token_files(token_files.write_token_files(docs, f"{scratch}/ids", tokenizer)).count() == 0
