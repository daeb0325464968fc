"""Rearranging texts so that a model learns to fill in their middle.

A text is cut at two random unit borders into prefix, middle and suffix, and the
middle moves to the end. A unit is a word with the white space before it; white
space at the end of a text is a unit of its own.

Units are found eight bytes at a time: the UTF-8 text is read as 64-bit words, a few
arithmetic steps mark every byte that ends a unit, and counting the marks per word
leads from the number of a unit to its last byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Texts of a batch that are read together.
TOGETHER = 256


def _each(byte: int) -> np.uint64:
    """The same byte eight times."""
    return np.uint64(byte * 0x0101010101010101)


_ONE, _HIGH, _LOW = _each(0x01), _each(0x80), _each(0x7F)


def white_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a space or one of 0x09 to 0x0D."""
    low, other = words & _LOW, words ^ _each(0x20)
    spaces = ~(((other & _LOW) + _LOW) | other)
    # Adding 0x80 - n sets the high bit of the bytes from n on.
    controls = (low + _each(0x80 - 0x09)) & ~(low + _each(0x80 - 0x0E)) & ~words
    return (spaces | controls) & _HIGH


def first_bytes(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that begins a character."""
    return ~(words & ~(words << np.uint64(1))) & _HIGH


class Marks:
    """Bytes marked by their high bit, counted per word."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def count(self, end: np.ndarray) -> np.ndarray:
        """Marks before each byte position."""
        word, bits = end >> 3, (end & 7).astype(np.uint64) << np.uint64(3)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bits) - np.uint64(1)))

    def end(self, nth: np.ndarray) -> np.ndarray:
        """The position after each ``nth`` mark, counted from 1."""
        word = np.searchsorted(self.before, nth) - 1
        left = (nth - self.before[word]).astype(np.uint64)
        # Byte i of ``seen`` has the number of marks up to byte i of the word.
        seen = (self.words[word] >> np.uint64(7)) * _ONE
        reached = ((seen | _HIGH) - left * _ONE) & _HIGH
        return 8 * word + 9 - np.bitwise_count(reached)


class Units:
    """The units and characters of several texts that lie in one buffer."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        """``data`` has the texts' bytes, ``ends`` where each text ends."""
        padded = np.full((len(data) // 8 + 1) * 8, 0x20, np.uint8)
        padded[: len(data)] = data
        words = padded.view("<u8")
        white = white_bytes(words)
        following = (white >> np.uint64(8)) | (np.append(white[1:], _HIGH) << np.uint64(56))
        marks = ~white & following & _HIGH
        # A text's last byte ends a unit whatever it is, and nothing after the texts does.
        marked = marks.view(np.uint8)
        starts = np.concatenate([[0], ends[:-1]])
        marked[ends[ends > starts] - 1] = 0x80
        marked[len(data):] = 0
        self.starts, self.ends = starts, ends
        self.units, self.characters = Marks(marks), Marks(first_bytes(words))
        self.first = self.units.count(starts)
        self.count = self.units.count(ends) - self.first

    def cut(self, after: np.ndarray) -> np.ndarray:
        """The position in each text after so many of its units."""
        found = self.starts.copy()
        some = after > 0
        found[some] = self.units.end((self.first + after)[some])
        return found


def _draws(id_column: str, seed: int) -> Column:
    """Four 32-bit numbers that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])


def fill_in_middle(
    docs: DataFrame,
    seed: int = 42,
    percent: int = 50,
    suffix_first: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Move the middle of ``percent`` of all texts to their end.

    Returns ``doc_id, form, text, n_units, prefix_chars, middle_chars``, one row per
    document. Of the moved texts, ``suffix_first`` percent have the form ``spm``:
    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle; the others are ``psm``: ``<P>`` prefix
    ``<S>`` suffix ``<M>`` middle. All others are ``plain`` and unchanged, without
    lengths. So are empty texts and those that have one of the three marks already.
    A NULL text counts as an empty one. Equal ids are cut by equal numbers, and a NULL
    id like an empty one.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def part_of(rows: pa.RecordBatch) -> pa.RecordBatch:
        raw = [t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()]
        units = Units(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(t) for t in raw]))
        draws = np.array(rows["draws"].flatten()).reshape(-1, 4)
        places = np.sort(draws[:, :2] % (units.count + 1)[:, None], axis=1)
        begin, end = units.cut(places[:, 0]), units.cut(places[:, 1])
        characters = [units.characters.count(at) for at in (units.starts, begin, end)]
        moved = (draws[:, 2] % 100 < percent) & (units.ends > units.starts)
        moved &= ~np.array([any(m in t for m in marks) for t in raw], bool)
        swapped = draws[:, 3] % 100 < suffix_first
        p, s, m = marks
        first, second = (begin - units.starts).tolist(), (end - units.starts).tolist()
        texts = [
            t if not move else
            b"".join((s, t[b:], p, t[:a], m, t[a:b])) if swap else b"".join((p, t[:a], s, t[b:], m, t[a:b]))
            for t, move, swap, a, b in zip(raw, moved.tolist(), swapped.tolist(), first, second, strict=True)
        ]
        columns = {
            "doc_id": rows["doc_id"],
            "form": pa.array(np.where(moved, np.where(swapped, "spm", "psm"), "plain"), pa.string()),
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
            "n_units": pa.array(units.count, pa.int64()),
            "prefix_chars": pa.array(characters[1] - characters[0], pa.int64(), mask=~moved),
            "middle_chars": pa.array(characters[2] - characters[1], pa.int64(), mask=~moved),
        }
        return pa.RecordBatch.from_pydict(columns)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                yield part_of(batch.slice(at, TOGETHER))

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), _draws(id_column, seed).alias("draws"))
    schema = "form string, text string, n_units long, prefix_chars long, middle_chars long"
    return rows.mapInArrow(rearrange, f"doc_id {rows.dtypes[0][1]}, {schema}")


def restored(form: str | Column = "form", text: str | Column = "text") -> Column:
    """The text that :func:`fill_in_middle` was given, from its form and output."""
    form, text = (F.col(c) if isinstance(c, str) else c for c in (form, text))
    # What stands between two marks; no part holds a mark itself.
    middle = F.substring_index(text, MIDDLE, -1)
    first = F.substring_index(F.substring_index(text, SUFFIX, 1), PREFIX, -1)
    last = F.substring_index(F.substring_index(text, MIDDLE, 1), SUFFIX, -1)
    swapped_first = F.substring_index(F.substring_index(text, MIDDLE, 1), PREFIX, -1)
    swapped_last = F.substring_index(F.substring_index(text, PREFIX, 1), SUFFIX, -1)
    return (
        F.when(form == "psm", F.concat(first, middle, last))
        .when(form == "spm", F.concat(swapped_first, middle, swapped_last))
        .otherwise(text)
    )
