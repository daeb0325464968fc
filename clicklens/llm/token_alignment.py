"""Aligning the tokens of two tokenizers over a corpus.

Every pair of tokens in a shared group (see :mod:`clicklens.llm.token_groups`) is a
link, and a link is worth as much as there are documents that link its two ids.

1. Documents are aligned in chunks; very long ones are cut into parts that many tasks
   align, and a tree of small groupings puts their fragments together.
2. Each chunk sends its different id pairs, with the number of documents that hold
   them, to the shard of the first id, where all counts meet.
3. The counts return to the chunks and are summed up per document.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.storage import shuffle_partitions, written
from clicklens.llm.token_groups import Aligned, Fragment, digest, parts_of, tokenizers
from clicklens.llm.units import mix

# Characters of a text, or of several short ones, that are aligned at once.
PART = 1 << 16
CHUNK = 1 << 21
# Fragments that one step of the tree adds up.
FAN = 16

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_CHUNKS = (
    "chunk long, docs array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, n_pairs long, groups string>>, "
    "pairs binary, holders binary, place binary, times binary"
)
_DOCS = pa.list_(
    pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in [*_COUNTS, "n_pairs"]), ("groups", pa.string())])
)


def _chunk(ids: list[int | None], aligned: Aligned, with_groups: bool) -> pa.RecordBatch:
    """Aligned documents as one row, with their different id pairs listed once."""
    of, pairs, times = aligned.links()
    kinds, place, holders = np.unique(pairs, return_inverse=True, return_counts=True)
    a, b = aligned.a_sizes, aligned.b_sizes
    counts = [aligned.per_document(x).tolist() for x in (a, b, np.ones(len(a), np.int64), a * b)]
    counts.append(np.bincount(of, minlength=len(ids)).tolist())
    groups = aligned.written() if with_groups else list(map(digest, aligned.written()))
    docs = [dict(zip(["doc_id", *_COUNTS, "n_pairs", "groups"], row, strict=True)) for row in zip(ids, *counts, groups, strict=True)]
    return pa.RecordBatch.from_pydict(
        {
            "chunk": pa.array([uuid.uuid4().int >> 65], pa.int64()),
            "docs": pa.array([docs], _DOCS),
            "pairs": [kinds.tobytes()],
            "holders": [holders.astype(np.int32).tobytes()],
            "place": [place.astype(np.int32).tobytes()],
            "times": [times.astype(np.int64).tobytes()],
        }
    )


def _whole_fragments(long: DataFrame, files: tuple[str, str], part: int) -> DataFrame:
    """``doc_id, spelt, fragment`` of very long documents, aligned in parts."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                document = uuid.uuid4().int >> 65
                sides: dict[int, dict] = {}
                for i, side, first, piece in parts_of(" " + text.as_py(), part):
                    sides.setdefault(i, {}).update({f"first{side}": first, f"text{side}": piece})
                for i, row in sides.items():
                    yield pa.RecordBatch.from_pylist([{"document": document, "doc_id": doc, "part": i, **row}], schema=cut_schema)

    cut_schema = pa.schema(
        [("document", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64())]
        + [(f"{name}{side}", kind) for side in (0, 1) for name, kind in (("first", pa.int64()), ("text", pa.string()))]
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            for row in batch.to_pylist():
                tokens, spelt = [], True
                for side in (0, 1):
                    ids = own.encode(side, row[f"text{side}"]) if row[f"text{side}"] else np.zeros(0, np.int64)
                    spelt &= ids is not None
                    ids = np.zeros(0, np.int64) if ids is None else ids
                    tokens.append((ids, row[f"first{side}"] + np.cumsum(own.lengths[side][ids])))
                yield fragment_row(row["document"], row["doc_id"], row["part"], spelt, Fragment.of(tokens))

    def fragment_row(document: int, doc: int | None, part: int, spelt: bool, fragment: Fragment) -> pa.RecordBatch:
        row = {"document": document, "doc_id": doc, "part": part, "spelt": spelt, "fragment": fragment.dump()}
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.binary())]
        return pa.RecordBatch.from_pylist([row], schema=pa.schema(list(zip(row, kinds, strict=True))))

    def add(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        total = Fragment.load(rows[0]["fragment"])
        for row in rows[1:]:
            total += Fragment.load(row["fragment"])
        first = rows[0]
        spelt = all(row["spelt"] for row in rows)
        return pa.Table.from_batches([fragment_row(first["document"], first["doc_id"], first["part"] // FAN, spelt, total)])

    schema = "document long, doc_id long, part long, spelt boolean, fragment array<binary>"
    columns = "document long, doc_id long, part long, first0 long, text0 string, first1 long, text1 string"
    parts = written(long.mapInArrow(cut, columns), "text_parts")
    last = parts.agg(F.max("part")).first()[0] or 0
    fragments = parts.repartition("document", "part").mapInArrow(align, schema)
    while last:
        fragments = fragments.groupBy("document", F.floor(F.col("part") / FAN)).applyInArrow(lambda _, table: add(table), schema)
        last //= FAN
    return fragments.select("doc_id", "spelt", "fragment")


def align_tokens(
    docs: DataFrame,
    byte_vocabulary: str,
    piece_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_groups: bool = False,
    part: int = PART,
) -> DataFrame:
    """Align the tokens of a byte-level and a SentencePiece tokenizer in every document.

    ``byte_vocabulary`` is a ``.tiktoken`` file and encodes the text with a space in
    front (side a); ``piece_file`` is a model that adds this space itself (side b).
    Returns one row per document: ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links whose id pair is held by as many
    documents as any pair of its first id), ``count_sum`` (documents that hold the
    pair, summed over links) and ``groups``: the SHA-256 of the groups written as
    ``a1,a2|b1;a3|b2,b3``, or with ``with_groups`` that text itself.

    NULL and empty texts have no tokens; nor have texts that one of the tokenizers does
    not spell exactly. Documents with equal or NULL ids count one by one.
    """
    files = byte_vocabulary, piece_file

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids.append(doc)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= CHUNK:
                    yield _chunk(ids, Aligned.texts(own, texts), with_groups)
                    ids, texts, size = [], [], 0
            if ids:
                yield _chunk(ids, Aligned.texts(own, texts), with_groups)

    def finish_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*files)
        for batch in batches:
            for row in batch.to_pylist():
                none = np.zeros(0, np.int64)
                groups = Fragment.load(row["fragment"]).groups() if row["spelt"] else [(none, none)] * 2
                aligned = Aligned(own, groups, np.zeros(len(groups[0][1]), np.int64), 1)
                yield _chunk([row["doc_id"]], aligned, with_groups)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    short = F.octet_length("text") <= part
    long = _whole_fragments(rows.where(~short), files, part)
    chunks = written(
        rows.where(short).mapInArrow(align, _CHUNKS).unionByName(long.mapInArrow(finish_long, _CHUNKS)), "aligned_tokens"
    )
    return _with_counts(chunks, files, with_groups)


def _with_counts(chunks: DataFrame, files: tuple[str, str], with_groups: bool) -> DataFrame:
    """Look up how many documents hold each linked pair and sum up per document."""
    shards = shuffle_partitions(chunks)

    def shard_of(pairs: np.ndarray) -> np.ndarray:
        first = pairs // len(tokenizers(*files).text[1])
        return (mix(first.astype(np.uint64)) % np.uint64(shards)).astype(np.int64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, holders = np.frombuffer(row["pairs"], np.int64), np.frombuffer(row["holders"], np.int32)
                shard = shard_of(pairs)
                full = np.unique(shard)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(full, pa.int64()),
                        "chunk": pa.array([row["chunk"]] * len(full), pa.int64()),
                        "pairs": pa.array([pairs[shard == s].tobytes() for s in full], pa.binary()),
                        "holders": pa.array([holders[shard == s].tobytes() for s in full], pa.binary()),
                    }
                )

    def meet(table: pa.Table) -> pa.Table:
        parts = table["pairs"].to_pylist()
        pairs, place = np.unique(np.frombuffer(b"".join(parts), np.int64), return_inverse=True)
        total = np.zeros(len(pairs), np.int64)
        np.add.at(total, place, np.frombuffer(b"".join(table["holders"].to_pylist()), np.int32))
        first = pairs // len(tokenizers(*files).text[1])
        new = np.flatnonzero(np.diff(first, prepend=-1))
        most = np.repeat(np.maximum.reduceat(total, new), np.diff(np.append(new, len(pairs))))
        # The last bit tells whether no other pair of the first id has more documents.
        found = (total << 1 | (total == most))[place]
        ends = np.cumsum([len(p) // 8 for p in parts])[:-1]
        answers = [x.tobytes() for x in np.split(found, ends)]
        return pa.table({"shard": table["shard"], "chunk": table["chunk"], "found": pa.array(answers, pa.binary())})

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        for row in left.to_pylist():
            pairs = np.frombuffer(row["pairs"], np.int64)
            shard, answer = shard_of(pairs), np.zeros(len(pairs), np.int64)
            for part in right.to_pylist():
                answer[shard == part["shard"]] = np.frombuffer(part["found"], np.int64)
            told, times = answer[np.frombuffer(row["place"], np.int32)], np.frombuffer(row["times"], np.int64)
            ends = np.cumsum([0, *(d["n_pairs"] for d in row["docs"])])
            best, count = (np.concatenate([[0], np.cumsum(times * x)])[ends] for x in (told & 1, told >> 1))
            for doc, n_best, count_sum in zip(row["docs"], np.diff(best).tolist(), np.diff(count).tolist(), strict=True):
                found.append({**doc, "n_best": n_best, "count_sum": count_sum})
        return pa.Table.from_pylist(found, schema=result)

    counts = [*_COUNTS, "n_best", "count_sum"]
    result = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in counts), ("groups", pa.string())])
    sent = chunks.select("chunk", "pairs", "holders").mapInArrow(send, "shard long, chunk long, pairs binary, holders binary")
    answers = sent.groupBy("shard").applyInArrow(meet, "shard long, chunk long, found binary")
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in counts) + ", groups string"
    kept = chunks.select("chunk", "docs", "pairs", "place", "times")
    return kept.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(finish, schema)
