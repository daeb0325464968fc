"""Groups of tokens that two tokenizers share, within tasks and as fragments.

Wherever a token of each tokenizer ends at the same byte, a text can be cut; what lies
between two such places is a group. A part of a text yields a :class:`Fragment`: the
tokens up to its first shared end, closed groups, and the tokens after its last one.
Adding the fragments of neighbouring parts gives that of both, whichever are added
first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import cache

import numpy as np

from clicklens.llm.sentencepieces import piece_model
from clicklens.llm.tokens import encoder
from clicklens.llm.units import spread

# Groups of more links count equal tokens first.
WIDE = 1024
# Places where each tokenizer begins a new token whatever stands around them. No piece
# has a space after another character, and no byte-level token white space.
_BYTE_CUT, _PIECE_CUT = re.compile(r"(?<=\S)[ \t\n]"), re.compile(r"(?<=[^ ▁]) (?=[^ ▁])")

Side = tuple[np.ndarray, np.ndarray]


class Tokenizers:
    """Both tokenizers; side 0 is the byte-level one, side 1 the SentencePiece model."""

    def __init__(self, byte_vocabulary: str, piece_file: str):
        import sentencepiece

        self.bytes = encoder(byte_vocabulary)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.text = [self.bytes.text, piece_model(piece_file).text]
        self.lengths = [np.array([len(t) for t in side]) for side in self.text]
        # Ids as they are written inside a group and at its end.
        self.names = [
            [np.array([f"{i}{mark}" for i in range(len(side))], object) for mark in marks]
            for side, marks in zip(self.text, (",|", ",;"), strict=True)
        ]

    def encode(self, side: int, text: str) -> np.ndarray | None:
        """The ids of a text that begins with a space; None where they do not spell it."""
        ids = np.array(self.pieces.encode(text[1:]), np.int64) if side else self.bytes.encode(text, special=False).astype(np.int64)
        spelt = b"".join(map(self.text[side].__getitem__, ids.tolist()))
        return ids if spelt == text.encode() else None


@cache
def tokenizers(byte_vocabulary: str, piece_file: str) -> Tokenizers:
    """Both tokenizers, loaded once per process."""
    return Tokenizers(byte_vocabulary, piece_file)


def parts_of(text: str, size: int) -> list[tuple[int, int, int, str]]:
    """A text in parts of about ``size`` characters: part, side, first byte, text.

    Each tokenizer has cuts of its own, so the two sides of a part may differ a little.
    """
    found = []
    for side, pattern in enumerate((_BYTE_CUT, _PIECE_CUT)):
        cuts = [0]
        for target in range(size, len(text), size):
            if target > cuts[-1]:
                cut = pattern.search(text, target)
                cuts.append(cut.start() if cut else len(text))
            else:
                cuts.append(cuts[-1])
        first = 0
        for part, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(text)], strict=True)):
            found.append((part, side, first, text[a:b]))
            first += len(text[a:b].encode())
    return found


class Fragment:
    """Aligned tokens of a part of a text.

    ``head`` and ``tail`` have ids and end bytes per side, ``closed`` ids and the sizes
    of their groups. Without a shared end (``cut`` is false) all tokens are in ``head``.
    """

    def __init__(self, head: Sequence[Side], closed: Sequence[Side], tail: Sequence[Side], cut: bool):
        self.head, self.closed, self.tail, self.cut = head, closed, tail, cut

    @classmethod
    def of(cls, tokens: Sequence[Side]) -> Fragment:
        """The fragment of both sides' ids and end bytes."""
        shared = np.intersect1d(tokens[0][1], tokens[1][1], assume_unique=True)
        if not len(shared):
            none = [(ids[:0], ends[:0]) for ids, ends in tokens]
            return cls(tokens, none, none, False)
        upto = [np.searchsorted(ends, shared, "right") for _, ends in tokens]
        sides = list(zip(tokens, upto, strict=True))
        return cls(
            [(ids[:n[0]], ends[:n[0]]) for (ids, ends), n in sides],
            [(ids[n[0]:n[-1]], np.diff(n)) for (ids, _), n in sides],
            [(ids[n[-1]:], ends[n[-1]:]) for (ids, ends), n in sides],
            True,
        )

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of this part and the one right after it."""
        between = Fragment.of(_joined(self.tail if self.cut else self.head, other.head))
        closed = [self.closed, between.closed, other.closed]
        if self.cut and between.cut:
            closed.insert(1, [(ids, np.array([len(ids)])) for ids, _ in between.head])
        left = between.tail if between.cut or not self.cut else between.head
        return Fragment(
            self.head if self.cut else between.head, _joined(*closed), other.tail if other.cut else left, self.cut or between.cut
        )

    def groups(self) -> Sequence[Side]:
        """Ids and group sizes per side, for the fragment of a whole text."""
        return [
            (np.concatenate([first, ids]), np.concatenate([[len(first)] * self.cut, sizes]).astype(np.int64))
            for (first, _), (ids, sizes) in zip(self.head, self.closed, strict=True)
        ]

    def dump(self) -> list[bytes]:
        arrays = [x for part in (self.head, self.closed, self.tail) for side in part for x in side]
        return [np.array([self.cut], np.int64).tobytes(), *(x.astype(np.int64).tobytes() for x in arrays)]

    @classmethod
    def load(cls, dumped: list[bytes]) -> Fragment:
        cut, *arrays = (np.frombuffer(x, np.int64) for x in dumped)
        sides = list(zip(arrays[::2], arrays[1::2], strict=True))
        return cls(sides[:2], sides[2:4], sides[4:], bool(cut[0]))


def _joined(*parts: Sequence[Side]) -> list[Side]:
    return [tuple(np.concatenate(arrays) for arrays in zip(*side, strict=True)) for side in zip(*parts, strict=True)]


class Aligned:
    """Aligned groups of several documents, one after the other."""

    def __init__(self, own: Tokenizers, sides: Sequence[Side], of: np.ndarray, documents: int):
        """``sides`` has ids and group sizes, ``of`` the document of each group."""
        self.own, self.of, self.documents = own, of, documents
        (self.a, self.a_sizes), (self.b, self.b_sizes) = sides

    @classmethod
    def texts(cls, own: Tokenizers, texts: Sequence[str]) -> Aligned:
        """Both tokenizers' tokens of whole texts."""
        found: list[list[np.ndarray]] = [[], []]
        none = np.zeros(0, np.int64)
        sizes = []
        for text in texts:
            ids = [own.encode(side, " " + text) for side in (0, 1)] if text else [None, None]
            fits = ids[0] is not None and ids[1] is not None
            for side in (0, 1):
                found[side].append(ids[side] if fits else none)
            sizes.append(len(text.encode()) + 1 if fits else 0)
        ids = [np.concatenate([none, *side]) for side in found]
        ends = [np.cumsum(lengths[side]) for lengths, side in zip(own.lengths, ids, strict=True)]
        seen = np.zeros((2, sum(sizes) + 1), bool)
        for side in (0, 1):
            seen[side][ends[side]] = True
        shared = seen.all(axis=0)
        last = [np.flatnonzero(shared[e]) for e in ends]
        of = np.searchsorted(np.cumsum(sizes), ends[0][last[0]])
        return cls(own, [(i, np.diff(n, prepend=-1)) for i, n in zip(ids, last, strict=True)], of, len(texts))

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per group over each document."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return np.diff(sums[np.searchsorted(self.of, np.arange(self.documents + 1))])

    def written(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        pieces = np.empty(len(self.a) + len(self.b), object)
        before_a, before_b = np.cumsum(self.a_sizes), np.cumsum(self.b_sizes) - self.b_sizes
        for ids, sizes, moved, (inner, outer) in (
            (self.a, self.a_sizes, before_b, self.own.names[0]), (self.b, self.b_sizes, before_a, self.own.names[1])
        ):
            names, last = inner[ids], np.cumsum(sizes) - 1
            names[last] = outer[ids[last]]
            pieces[np.arange(len(ids)) + np.repeat(moved, sizes)] = names
        ends = np.cumsum(self.per_document(self.a_sizes + self.b_sizes)).tolist()
        listed = pieces.tolist()
        return ["".join(listed[a:b])[:-1] for a, b in zip([0, *ends], ends, strict=False)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The different linked id pairs of each document: document, pair, times.

        A pair is ``a * size of vocabulary b + b``.
        """
        wide = self.a_sizes * self.b_sizes > WIDE
        sides = []
        for ids, sizes in ((self.a, self.a_sizes), (self.b, self.b_sizes)):
            group, times = np.repeat(np.arange(len(sizes)), sizes), np.ones(len(ids), np.int64)
            if wide.any():
                crowded = wide[group]
                keys, counts = np.unique((group[crowded] << 32) | ids[crowded], return_counts=True)
                group = np.concatenate([group[~crowded], keys >> 32])
                order = np.argsort(group, kind="stable")
                group, ids = group[order], np.concatenate([ids[~crowded], keys & 0xFFFFFFFF])[order]
                times = np.concatenate([times[~crowded], counts])[order]
            sides.append((group, ids, times, np.bincount(group, minlength=len(sizes))))
        (group, a, a_times, _), (_, b, b_times, width) = sides
        left = np.repeat(np.arange(len(a)), width[group])
        right = spread((np.cumsum(width) - width)[group], width[group])
        kinds = len(self.own.text[1])
        every = len(self.own.text[0]) * kinds
        keys = self.of[group][left] * every + a[left] * kinds + b[right]
        order = np.argsort(keys)
        keys, times = keys[order], (a_times[left] * b_times[right])[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[new] // every, keys[new] % every, np.add.reduceat(times, new) if len(new) else times


def digest(groups: str) -> str:
    """The SHA-256 of written groups; empty without any."""
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""
