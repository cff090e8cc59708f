"""Token ids in binary files, each id in as few bits as the vocabulary needs.

A file holds the ids of many texts one after the other.  Groups of 64 ids fill ``width`` 64-bit words exactly, so
numpy packs and unpacks a whole block of groups at once.  Files are read from anywhere: they end with the blocks' offsets.

    blocks of 4,096 ids (the last one may be shorter) | offset of each block, 8 bytes | ids, blocks, width: 8 bytes each

All numbers are little-endian.  An index, stored as Parquet beside the files, has each text's file, place and length.  Only files that
the index names belong to the data: a task that is lost leaves at most a file that nothing reads, and its successor writes another.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.llm.text import stored, whole

GROUP = 64
BLOCK = 4096
_TEXT_SLICE = 1 << 23
_ID_SLICE = 1 << 22
#: Pieces of text whose ids a Python worker remembers.
_REMEMBERED = 600_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """The ids in ``width`` bits each; the last group is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), width), "<u8")
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.tobytes()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """The ids of whole groups."""
    words = np.frombuffer(packed, "<u8").reshape(-1, width)
    groups = np.empty((len(words), GROUP), "<u4")
    mask = np.uint64((1 << width) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * width, 64)
        ids = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            ids = ids | words[:, word + 1] << np.uint64(64 - shift)
        groups[:, i] = ids & mask
    return groups.reshape(-1)


class TokenFile:
    """Random access to a file's ids."""

    def __init__(self, path: str) -> None:
        files, name = FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        end = self.file.size()
        self.ids, blocks, self.width = (int(n) for n in np.frombuffer(self.file.read_at(24, end - 24), "<u8"))
        self.offsets = np.frombuffer(self.file.read_at(8 * blocks, end - 24 - 8 * blocks), "<u8").astype(np.int64)
        self.end = end - 24 - 8 * blocks

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from ``start`` on, as unsigned 32-bit integers."""
        if not count:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (start + count - 1) // BLOCK
        begin = self.offsets[first]
        stop = self.offsets[last + 1] if last + 1 < len(self.offsets) else self.end
        return unpack(self.file.read_at(stop - begin, begin), self.width)[start - first * BLOCK:][:count]

    def close(self) -> None:
        self.file.close()


class _Writer:
    def __init__(self, path: str, width: int) -> None:
        files, name = FileSystem.from_uri(path)
        files.create_dir(name.rsplit("/", 1)[0])
        self.file, self.width, self.ids = files.open_output_stream(name), width, 0
        self.waiting, self.offsets, self.offset = np.empty(0, "<u4"), [], 0

    def _write(self, ids: np.ndarray) -> None:
        packed = pack(ids, self.width)
        self.file.write(packed)
        for i in range(0, len(ids), BLOCK):
            self.offsets.append(self.offset + i // GROUP * self.width * 8)
        self.offset += len(packed)

    def add(self, ids: np.ndarray) -> None:
        self.ids += len(ids)
        waiting = np.concatenate([self.waiting, ids])
        ready = len(waiting) // BLOCK * BLOCK
        self._write(waiting[:ready])
        self.waiting = waiting[ready:]

    def close(self) -> None:
        self._write(self.waiting)
        self.file.write(np.array([*self.offsets, self.ids, len(self.offsets), self.width], "<u8").tobytes())
        self.file.close()


class Encoder:
    """A tokenizer that encodes each distinct piece of text once.

    For byte-level vocabularies that split texts into words, numbers and marks, each with the space before it: no token there reaches
    from a character to a space behind it.  So texts are cut at single spaces.
    """

    MARKS = ",.;:!?"

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.width = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.marks = dict(zip(self.MARKS, self._encode([*self.MARKS]), strict=True))
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as bytes of unsigned 32-bit integers."""
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _after_space(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces with a space before them."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        # A mark behind a letter or digit is a token of its own, so words are encoded without it.
        stems = [p[:-1] if p[-1:] in self.marks and p[-2:-1].isalnum() else p for p in pieces]
        new = list(set(stems).difference(self.known))
        self.known.update(zip(new, self._encode([" " + stem for stem in new]), strict=True))
        return [self.known[s] if s is p else self.known[s] + self.marks[p[-1]] for s, p in zip(stems, pieces, strict=True)]

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        cut = pc.split_pattern(texts, " ")
        starts = cut.offsets.to_numpy().astype(np.int64) - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        pieces, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy().astype(np.int64)
        heads = [pieces[code] for code in codes[starts[:-1]]]
        # White space next to a space is encoded together with it, so texts that hold any are encoded as a whole.
        trimmed = pc.utf8_trim_whitespace(coded.dictionary)
        spaced = pc.or_(pc.equal(trimmed, ""), pc.not_equal(trimmed, coded.dictionary))
        joined = spaced.to_numpy(zero_copy_only=False).astype(bool)[codes]
        joined[starts[:-1]] = [head[-1:].isspace() for head in heads]
        whole_texts = np.flatnonzero(np.add.reduceat(joined, starts[:-1], dtype=np.int64)) if len(texts) else []
        codes[starts[:-1]] = len(pieces) + np.arange(len(texts))
        nothing = len(pieces) + len(texts)
        for i in whole_texts:
            heads[i] = texts[i].as_py()
            codes[starts[i] + 1:starts[i + 1]] = nothing
        encoded = [*self._after_space(pieces), *self._encode(heads), b""]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        known = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.uint32)))
        found = known.take(pa.array(codes))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(starts)), found.flatten())


@lru_cache(1)
def _encoder(definition: bytes) -> Encoder:
    """The worker's encoder, kept with its pieces from task to task."""
    return Encoder(definition)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about 8 MB of text, one text at least."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(batch):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _TEXT_SLICE, "right")))
            yield batch.slice(at, stop - at)
            at = stop


def _write_files(folder: str, definition, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer = TaskContext.get().partitionId(), None
        path = f"{folder}/ids-{part:06d}-{uuid.uuid4().hex[:12]}.bin"
        for batch in _slices(batches):
            encoder = _encoder(definition.value)
            writer = writer or _Writer(path, encoder.width)
            encoded = encoder(batch["text"])
            ends = encoded.offsets.to_numpy()[1:].astype(np.int64)
            sizes = np.diff(ends, prepend=0) + 1
            starts = writer.ids + np.cumsum(sizes) - sizes
            writer.add(np.insert(encoded.flatten().to_numpy(), ends, end_id))
            yield pa.RecordBatch.from_arrays([
                batch["key"], pa.array([path] * len(batch)), pa.array([part] * len(batch), pa.int32()), pa.array(starts), pa.array(sizes)],
                ["key", "file", "part", "place", "n_tokens"])
        if writer:
            writer.close()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, key: str = "doc_id", end_id: int = 0) -> DataFrame:
    """Encode column ``text`` of all rows and write the ids, in ascending order of ``key``, to a new folder; returns the index.

    ``tokenizer`` is the content of a byte-level tokenizer's JSON file.  ``end_id`` is written after each text; a null text counts as empty.
    The index has ``key``, ``file``, ``place`` (ids before the text in its file), ``start`` (in all files) and ``n_tokens``.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    texts = docs.select(F.col(key).alias("key"), whole("text").alias("text"))
    in_order = texts.repartitionByRange("key").sortWithinPartitions("key")
    kind = texts.schema["key"].dataType.simpleString()
    written = stored(in_order.mapInArrow(
        _write_files(folder, definition, end_id), f"key {kind}, file string, part int, place long, n_tokens long"))
    # One row per file: a window over them without partitioning stays small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = written.groupBy("part").agg(F.sum("n_tokens").alias("ids")).select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    written.join(F.broadcast(files), "part").select(
        F.col("key").alias(key), "file", "place", (F.col("base") + F.col("place")).alias("start"), "n_tokens").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name, file = None, None
    for batch in batches:
        names, places, sizes = (batch[c].to_pylist() for c in ("file", "place", "n_tokens"))
        at = 0
        while at < len(batch):
            stop, total = at + 1, sizes[at]
            # Texts that follow each other in a file are read at once.
            while (stop < len(batch) and names[stop] == names[at] and places[stop] == places[at] + total
                   and total + sizes[stop] <= _ID_SLICE):
                total += sizes[stop]
                stop += 1
            if names[at] != name:
                if file:
                    file.close()
                name, file = names[at], TokenFile(names[at])
            ids = file.read(places[at], total).tobytes()
            ends = 4 * np.cumsum([0, *sizes[at:stop]])
            column = pa.array([ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            part = batch.slice(at, stop - at)
            yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "ids"])
            at = stop
    if file:
        file.close()


def read_token_files(index: DataFrame) -> DataFrame:
    """The index's rows with ``ids``, read from the files: little-endian unsigned 32-bit integers in a binary column.

    Rows may be any part of an index.
    """
    files = max(1, index.select("file").distinct().count())
    by_file = index.repartition(files, "file").sortWithinPartitions("file", "place")
    return by_file.mapInArrow(_read_files, StructType([*index.schema.fields]).add("ids", "binary"))
