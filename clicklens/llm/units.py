"""Texts as arrays: many documents in one buffer, seen as bytes or as words.

Everything here works on whole arrays of a few million characters at a time,
inside Spark tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


class RangeHash:
    """Hashes of any stretch of an array, in constant time each."""

    def __init__(self, values: np.ndarray):
        self.power, self.inverse = _powers(1 << int(len(values) + 1).bit_length())
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mix(values.astype(np.uint64) + np.uint64(1)) * self.power[: len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Texts:
    """Documents of one chunk; a space stands after each text in ``data``.

    ``known`` tells which ids are not NULL. In ``ids`` a NULL is the largest integer,
    so that such documents come after all others.
    """

    def __init__(self, ids: np.ndarray, known: np.ndarray, sizes: np.ndarray, data: np.ndarray, rest: bytes | None = None):
        self.ids, self.known, self.sizes, self.data, self.rest = ids, known, sizes, data, rest
        self.starts = np.cumsum(sizes + 1) - sizes - 1

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Texts:
        raw = [b"" if t is None else t for t in texts.cast(pa.binary()).to_pylist()]
        data = b" ".join([*raw, b""]) if raw else b""
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        numbers = ids.fill_null(np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
        return cls(numbers, known, np.array([len(t) for t in raw], np.int64), np.frombuffer(data, np.uint8))

    def id_column(self) -> pa.Array:
        """The ids as they were given, with NULLs."""
        return pa.array(self.ids, pa.int64(), mask=~self.known)

    def carried(self) -> pa.RecordBatch:
        """The further columns that came with the documents."""
        return pa.ipc.open_stream(self.rest).read_next_batch()


class Bytes:
    """The bytes of texts as symbols."""

    def __init__(self, texts: Texts):
        self.symbols, self.first, self.count = texts.data, texts.starts, texts.sizes

    def grams(self, k: int) -> np.ndarray:
        """A hash of the ``k`` bytes, 16 to 24, from each position."""
        words = leading_words(self.symbols)
        found = mix(words)
        for at, turn in ((8, 1), (k - 8, 3)):
            found[: len(found) - at] += mix(words[at:] + np.uint64(turn))
        return mix(found)


class Words:
    """The words of texts as symbols: hashes of runs between white space."""

    def __init__(self, texts: Texts, lower: bool = False):
        data = texts.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        white = _WHITE[data]
        before = np.concatenate([[True], white[:-1]]) if len(white) else white
        self.starts, self.ends = np.flatnonzero(~white & before), np.flatnonzero(white & ~before)
        self.symbols = RangeHash(data).of(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, texts.starts)
        self.count = np.searchsorted(self.starts, texts.starts + texts.sizes) - self.first

    def grams(self, k: int) -> np.ndarray:
        """A hash of the ``k`` words from each position; the last ones are short."""
        n = len(self.symbols)
        at = np.arange(n)
        return RangeHash(self.symbols).of(at, np.minimum(at + k, n))


def leading_words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as an integer that sorts like the bytes."""
    n = len(data)
    found = np.zeros(n + 8, np.uint64)
    found[:n] = data
    for shift in (1, 2, 4):
        found[: n + 8 - shift] = (found[: n + 8 - shift] << np.uint64(8 * shift)) | found[shift:]
    return found[:n]


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the given stretches, one after the other."""
    total = int(sizes.sum())
    return np.arange(total) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def chunk_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: list[Column] | None = None
) -> DataFrame:
    """Gather documents into rows of about a megabyte: ``chunk, ids, known, sizes, data``.

    A text is never divided, so one of many megabytes has a chunk to itself.
    NULL texts are empty. The texts are compressed. Columns in ``carried`` come along as
    ``rest`` (see :meth:`Texts.carried`).
    """

    def packed(rows: pa.StructArray) -> bytes:
        batch, sink = pa.RecordBatch.from_struct_array(rows), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = Texts.of(batch["doc_id"], batch["text"]).sizes
            group = (np.cumsum(sizes + 1) - sizes - 1) // CHUNK_BYTES
            ends = [*np.flatnonzero(np.diff(group)) + 1, len(group)]
            for a, b in zip([0, *ends], ends, strict=False):
                texts = Texts.of(batch["doc_id"].slice(a, b - a), batch["text"].slice(a, b - a))
                parts = {name: [getattr(texts, name).tobytes()] for name in ("ids", "known", "sizes", "data")}
                parts["data"] = [pa.compress(parts["data"][0], "zstd", asbytes=True)]
                if has_rest:
                    parts["rest"] = [packed(batch["rest"].slice(a, b - a))]
                yield pa.RecordBatch.from_pydict({"chunk": [uuid.uuid4().int >> 65], **parts})

    has_rest = bool(carried)
    rest = [F.struct(*carried).alias("rest")] if has_rest else []
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"), *rest)
    return rows.mapInArrow(gather, "chunk long, ids binary, known binary, sizes binary, data binary" + ", rest binary" * has_rest)


def read_chunk(row: dict) -> Texts:
    """The documents of a row of :func:`chunk_texts`."""
    ids, known, sizes = (np.frombuffer(row[name], kind) for name, kind in (("ids", np.int64), ("known", bool), ("sizes", np.int64)))
    data = pa.decompress(row["data"], int(sizes.sum()) + len(sizes), "zstd", asbytes=True)
    return Texts(ids, known, sizes, np.frombuffer(data, np.uint8), row.get("rest"))
