"""SentencePiece encoding and decoding by a streaming Viterbi search.

For models of the byte-pair kind. Such a model defines its segmentation by merges,
best score first. Seen from the boundaries of a text, that is a shortest-path
problem in which one rule decides about each step: a piece may follow another
only if no merge across their border would have come first. So every boundary
keeps one surviving way to reach it, and needs only the boundaries one longest
piece back. As soon as the ways to all of those pass through one boundary, the
pieces before it are final and are given out.

No piece holds a space after another character, so words are searched apart and
the ids of recent words are remembered. Where no piece of the model joins a letter to
another kind of character after it, or has a line break, words end there as well.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
# The raised two counts as part of a word, but pieces join it to signs.
_LETTER, _OTHER = r"[^\W\d_²]", rf"(?:[^\w{SPACE}\n]|[\d_²])"
_LETTER_WORDS = re.compile(rf"{SPACE}*{_OTHER}*{_LETTER}+|{SPACE}*{_OTHER}+|{SPACE}+|\n")
_ACROSS = re.compile(rf"{_LETTER}[\W\d_²]|\n")
# Words of more characters are searched as a stream.
SHORT = 64
REMEMBERED = 400_000
# Lengths of words' beginnings whose search is remembered, longest first.
BEGINNINGS = (12, 9, 7, 5)


class PieceModel:
    """The pieces and scores of a model file, and the search over them."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.ids = {model.id_to_piece(i): i for i in ids if not special[i] and not model.is_byte(i)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.pattern = _WORDS if any(map(_ACROSS.search, self.ids)) else _LETTER_WORDS
        # What each id stands for in UTF-8; special pieces stand for nothing.
        self.text = [b""] * len(ids)
        for piece, i in self.ids.items():
            self.text[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])
        # The last pieces of all boundaries of a word's beginning, which many words share.
        self.beginnings: dict[str, list[str]] = {}
        self.borders: dict[str, tuple[list, list]] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def halves(self, piece: str) -> tuple[str, str]:
        """The two parts whose merge makes ``piece``."""
        parts = list(piece)
        while len(parts) > 2:
            options = [(-self.scores.get(a + b, -np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            i = min(options)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def edges(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """The parts that once stood at the piece's left and right end.

        Each comes with the score of the merge that took it up.
        """
        found = self.borders.get(piece)
        if found is None:
            left, right = [(piece, -np.inf)], [(piece, -np.inf)]
            if len(piece) > 1:
                first, last = self.halves(piece)
                score = self.scores[piece]
                left += [(p, score if p == first else s) for p, s in self.edges(first)[0]]
                right += [(p, score if p == last else s) for p, s in self.edges(last)[1]]
            found = self.borders[piece] = (left, right)
        return found

    def may_follow(self, piece: str, before: str) -> bool:
        """Whether no merge across the border of two pieces would come first."""
        found = self.follows.get((before, piece))
        if found is None:
            found = True
            for a, taken_a in self.edges(before)[1]:
                for b, taken_b in self.edges(piece)[0]:
                    score = self.scores.get(a + b)
                    if score is not None and score > taken_a and score >= taken_b:
                        found = False
            if len(self.follows) > 2_000_000:
                self.follows.clear()
            self.follows[before, piece] = found
        return found

    def search(self, characters: Iterable[str]) -> Iterator[str]:
        """The pieces of a stream of characters, each as soon as it is certain."""
        last: dict[int, str] = {0: ""}  # boundary -> the piece that ends there
        window, end, done = "", 0, 0
        for c in characters:
            window = (window + c)[-self.longest:]
            end += 1
            for size in range(len(window), 0, -1):
                piece = window[-size:]
                before = last.get(end - size)
                if before is not None and (piece in self.ids or size == 1) and (not before or self.may_follow(piece, before)):
                    last[end] = piece
                    break
            if end - done >= 4 * self.longest:
                live = {b for b in range(end - self.longest + 1, end + 1) if b in last}
                while len(live) > 1:
                    furthest = max(live)
                    live.remove(furthest)
                    live.add(furthest - len(last[furthest]))
                certain = live.pop()
                yield from self._path(last, done, certain)
                for b in range(done, certain):
                    last.pop(b, None)
                done = certain
        yield from self._path(last, done, end)

    def search_word(self, word: str) -> list[str]:
        """The same search where the whole word is at hand and short."""
        ids, follows, longest = self.ids, self.follows, self.longest
        last = [""]
        for size in BEGINNINGS:
            known = self.beginnings.get(word[:size]) if size < len(word) else None
            if known:
                last = known.copy()
                break
        for end in range(len(last), len(word) + 1):
            # One piece at most may end here, so the likely short ones are tried first.
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                piece = word[start:end]
                if piece in ids or start == end - 1:
                    before = last[start]
                    allowed = not before or follows.get((before, piece))
                    if allowed or (allowed is None and self.may_follow(piece, before)):
                        break
            last.append(piece)
            if end in BEGINNINGS and end < len(word):
                if len(self.beginnings) >= REMEMBERED:
                    self.beginnings.clear()
                self.beginnings[word[:end]] = last.copy()
        return self._path(last, 0, len(word))

    @staticmethod
    def _path(last: dict[int, str] | list[str], start: int, end: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def word_ids(self, word: str) -> bytes:
        found = self.words.get(word)
        if found is None:
            ids = array("i")
            for piece in self.search_word(word) if len(word) <= SHORT else self.search(word):
                known = self.ids.get(piece)
                if known is not None:
                    ids.append(known)
                else:
                    ids.extend(self.bytes[b] for b in piece.encode("utf-8", "replace"))
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            found = self.words[word] = ids.tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``; empty for an empty text."""
        if not text:
            return np.zeros(0, "<i4")
        words = self.pattern.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.word_ids, words)), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        text = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@cache
def piece_model(path: str) -> PieceModel:
    """The model of a file, loaded once per process."""
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` for every row; NULL and empty texts have no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids = [piece_model(model).encode(t.as_py() or "") for t in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.dtypes[0][1]}, ids array<int>")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text`` to rows with ``ids``; NULL ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                texts = [piece_model(model).decode(ids.values.to_pylist() if ids.is_valid else []) for ids in part["ids"]]
                yield part.append_column("text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{n}` {kind}" for n, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{schema}, text string")
