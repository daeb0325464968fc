"""Removing long passages wherever their words occur more than once.

Every shard holds a compressed full-text index of the passages that could be
repeated. Backward search streams each window of words through the index and
tells how far back it matches a second place; windows that match in full are
removed. Passages equal in whole are counted instead of searched.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clicklens.llm.fm_index import FMIndex
from clicklens.llm.repeats import repeated_windows
from clicklens.llm.storage import written
from clicklens.llm.units import Texts, Words, chunk_texts, spread

LENGTH = 35
GRAM = 10


def repeated_in_shard(runs: dict[str, np.ndarray], words: np.ndarray, length: int) -> np.ndarray:
    """For every window of a shard's runs, whether its words occur twice."""
    # Equal windows of crowded anchors have equal hashes; they come without words and need no search.
    sizes, crowded = runs["size"], runs["crowded"]
    held = np.where(crowded, 0, sizes)
    begins = np.cumsum(held) - held
    _, lead, kind = np.unique(runs["hash"], return_index=True, return_inverse=True)
    times = np.bincount(kind, weights=runs["times"]).astype(np.int64)
    # Only runs around one anchor can share a window, so a run alone at its anchor needs no search.
    _, anchor, alike = np.unique(runs["key"][lead], return_inverse=True, return_counts=True)
    contested = lead[(alike[anchor] > 1) & ~crowded[lead]]
    flags = np.repeat(times[kind] > 1, sizes - length + 1)
    single = contested[times[kind[contested]] == 1]
    if not len(single):
        return flags
    _, codes = np.unique(words[spread(begins[contested], sizes[contested])], return_inverse=True)
    # Each run is followed by symbol 0, which no pattern contains.
    apart = np.cumsum(sizes[contested] + 1) - sizes[contested] - 1
    text = np.zeros(int((sizes[contested] + 1).sum()), np.int64)
    text[spread(apart, sizes[contested])] = codes + 1
    index = FMIndex(text, int(codes.max()) + 2, length)
    place = np.zeros(len(sizes), np.int64)
    place[contested] = apart
    count = sizes[single] - length + 1
    ends = spread(place[single] + length, count)
    first = np.cumsum(sizes - length + 1) - (sizes - length + 1)
    flags[spread(first[single], count)] = index.matched(text, ends, length) == length
    return flags


def _kept(texts: Texts, words: Words, removed: np.ndarray, with_text: bool) -> pa.Table:
    """Each document's remaining words, joined by single spaces."""
    data = texts.data.copy()
    data[words.ends] = 0x20
    at = spread(words.starts[~removed], (words.ends - words.starts)[~removed] + 1)
    left = data[at]
    edges = np.searchsorted(at, np.append(texts.starts, len(data)))
    gone = np.concatenate([[0], np.cumsum(removed)])
    rows = []
    for i, doc in enumerate(texts.id_column().to_pylist()):
        first, n = int(words.first[i]), int(words.count[i])
        kept = left[edges[i]:max(edges[i + 1] - 1, edges[i])].tobytes()
        rows.append((doc, n, int(gone[first + n] - gone[first]), hashlib.sha256(kept).hexdigest(), *[kept.decode()] * with_text))
    kinds = [pa.int64()] * 3 + [pa.string()] * 2
    names = ["doc_id", "n_words", "n_removed", "kept_sha256", *["kept_text"] * with_text]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)], names=names)


def remove_passages(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text", with_text: bool = False
) -> DataFrame:
    """Remove every word inside ``length`` consecutive words that occur elsewhere.

    "Elsewhere" is any other start, in the same document or another one, so no
    copy stays. Windows are judged on the input. One row per document, also
    where ids repeat or are NULL: ``doc_id, n_words, n_removed, kept_sha256`` and, if asked
    for, ``kept_text``. NULL texts have no words.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM} words")
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return repeated_windows(
        written(chunk_texts(docs, id_column, text_column), "text_chunks"),
        Words, length, GRAM, lambda runs, words: repeated_in_shard(runs, words, length),
        lambda t, u, r: _kept(t, u, r, with_text), schema, ("times", "key", "hash", "crowded"),
    )
