"""Groups of documents whose word shingles overlap by four fifths or more.

The join is exact. Documents with equal shingle sets are one to begin with. Two
sets that are similar enough share one of their first few shingles in any fixed
order (the prefix filter), which leaves few documents to look at closer:

1. In the order of hashes, similar documents share several shingles of slightly
   longer prefixes. A document with too few shared ones there has no partner.
2. Among the rest, shingles are counted. With the rarest first, prefixes avoid
   common passages, and documents with a shared one form families.
3. Within a family, T-occurrence search finds each document's partners. Inverted
   lists that are short are merged and counted; the longest ones are kept as a table
   of who has which shingle, which many documents probe at once (DivideSkip).

A document already in its family's largest group needs no search of its own, as
long as every document outside has one. Large families are divided into blocks,
and each pair of blocks is searched apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.repeats import compared, repeated_keys, shard_of_key
from clicklens.llm.storage import shuffle_partitions, written
from clicklens.llm.units import RangeHash, Texts, Words, chunk_texts, mix, read_chunk, spread
from clicklens.operators.components import connected_components

SHINGLE = 5
# Least similarity, in hundredths.
SIMILARITY = 80
BLOCK = 1500
# A prefix is longer than it must be by a tenth of the set, and so are its demands.
LONGER = 10
# A list is long from this part of the documents on; the table of long lists has so many cells at most.
LONG_PART, TABLE_CELLS = 32, 1 << 24
# Documents that search for partners at once.
QUERIES = 64


def least_overlap(size: np.ndarray | int, similarity: int = SIMILARITY) -> np.ndarray | int:
    """Shingles that a set of ``size`` shares with any similar set, at least."""
    return -(-similarity * size // 100)


class ShingleSets:
    """The distinct shingles of each text of a chunk, ascending, as hashes.

    A text of fewer words than a shingle has one, of all its words.
    """

    def __init__(self, texts: Texts, words_per_shingle: int = SHINGLE):
        words = Words(texts, lower=True)
        many = np.maximum(words.count - words_per_shingle + 1, np.minimum(words.count, 1))
        start = spread(words.first, many)
        end = np.minimum(start + words_per_shingle, np.repeat(words.first + words.count, many))
        shingles, doc = RangeHash(words.symbols).of(start, end), np.repeat(np.arange(len(many)), many)
        order = np.lexsort((shingles, doc))
        shingles, doc = shingles[order], doc[order]
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (shingles[1:] != shingles[:-1])
        self.shingles, self.doc = shingles[new], doc[new]
        self.size = np.bincount(self.doc, minlength=len(many))
        self.start = np.cumsum(self.size) - self.size

    def prefix(self) -> np.ndarray:
        """For every shingle, whether it lies in its document's prefix."""
        nth = np.arange(len(self.doc)) - self.start[self.doc]
        return nth <= (self.size - least_overlap(self.size) + self.size // LONGER)[self.doc]

    def promising(self, shared: np.ndarray) -> np.ndarray:
        """Whether each document shares enough of its prefix to have a partner.

        Of two sets that overlap in ``least_overlap`` shingles or more, the first
        ``k`` common ones lie in both prefixes if those are longer by ``k - 1``.
        The smaller set's ``k`` counts.
        """
        count = np.bincount(self.doc[shared & self.prefix()], minlength=len(self.size))
        return count > least_overlap(self.size) // LONGER

    def signature(self) -> tuple[np.ndarray, np.ndarray]:
        """Two sums that equal sets share."""
        sums = []
        for turn in (1, 2):
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.shingles + np.uint64(turn)), dtype=np.uint64)])
            sums.append((total[self.start + self.size] - total[self.start]).astype(np.int64))
        return sums[0], sums[1]


def set_signatures(chunks: DataFrame) -> DataFrame:
    """``chunk, doc_id, n_shingles, s1, s2`` for every document."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                texts = read_chunk(row)
                sets = ShingleSets(texts)
                chunk, *found = (pa.array(c, pa.int64()) for c in (np.full(len(texts.ids), row["chunk"]), sets.size, *sets.signature()))
                yield pa.RecordBatch.from_arrays([chunk, texts.id_column(), *found], ["chunk", "doc_id", "n_shingles", "s1", "s2"])

    return chunks.mapInArrow(sign, "chunk long, doc_id long, n_shingles long, s1 long, s2 long")


def _joined(column: pa.ChunkedArray, kind: type = np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the ascending array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


_SETS = "chunk long, ids binary, sizes binary, shingles binary"


def possible_partners(chunks: DataFrame, firsts: DataFrame) -> DataFrame:
    """The shingle sets of documents that share enough of their prefix.

    ``firsts`` has the ``chunk`` and ``doc_id`` of one document of each set.
    """

    def prefixes(texts: Texts) -> np.ndarray:
        sets = ShingleSets(texts)
        return sets.shingles[sets.prefix()]

    def pick(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        known, ids = compared(np.sort(_joined(right["keys"]))), np.array(
            [i for some in right["docs"].drop_null().to_pylist() for i in some], np.int64
        )
        for row in left.to_pylist():
            texts = read_chunk(row)
            sets = ShingleSets(texts)
            kept = sets.promising(_isin(compared(sets.shingles), known)) & texts.known & np.isin(texts.ids, ids)
            mine = sets.shingles[kept[sets.doc]]
            rows.append({"chunk": row["chunk"], "ids": texts.ids[kept].tobytes(), "sizes": sets.size[kept].tobytes(), "shingles": mine.tobytes()})
        return pa.Table.from_pylist(rows, schema=_schema(_SETS))

    keys = written(repeated_keys(chunks, prefixes), "shared_prefixes")
    docs = firsts.groupBy("chunk").agg(F.collect_list("doc_id").alias("docs"))
    known = keys.unionByName(docs, allowMissingColumns=True)
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(pick, _SETS)


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(n, kinds[kind]) for n, kind in (c.split() for c in ddl.split(", "))])


def shingle_counts(sets: DataFrame) -> DataFrame:
    """For each chunk, its shingles that occur in two sets or more, and in how many."""
    shards = 2 * shuffle_partitions(sets)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = np.unique(np.frombuffer(row["shingles"], np.uint64), return_counts=True)
                ends = np.searchsorted(shard_of_key(keys, shards).astype(np.int64), np.arange(shards + 1))
                rows = [
                    {"shard": i, "chunk": row["chunk"], "keys": keys[a:b].tobytes(), "times": times[a:b].astype(np.int32).tobytes()}
                    for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_schema("shard int, chunk long, keys binary, times binary"))

    def count(table: pa.Table) -> pa.Table:
        keys, times = _joined(table["keys"]), _joined(table["times"], np.int32)
        _, of = np.unique(keys, return_inverse=True)
        total = np.bincount(of, weights=times).astype(np.int64)[of]
        at, rows = 0, []
        for chunk, size in zip(table["chunk"].to_pylist(), pc.binary_length(table["keys"]).to_pylist(), strict=True):
            part = slice(at, at + size // 8)
            shared = total[part] > 1
            rows.append({"chunk": chunk, "keys": keys[part][shared].tobytes(), "times": total[part][shared].tobytes()})
            at += size // 8
        return pa.Table.from_pylist(rows, schema=_schema("chunk long, keys binary, times binary"))

    sent = sets.mapInArrow(send, "shard int, chunk long, keys binary, times binary")
    return sent.groupBy("shard").applyInArrow(count, "chunk long, keys binary, times binary")


def candidates(sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Documents that share enough shingles, with their rarest shared ones.

    Returns ``doc_id, shingles, prefix``. A document with too many shingles of
    its own cannot reach the similarity with any other.
    """
    schema = "doc_id long, shingles binary, prefix array<long>"

    def pick(left: pa.Table, right: pa.Table) -> pa.Table:
        keys, times = _joined(right["keys"]), _joined(right["times"], np.int64)
        order = np.argsort(keys)
        keys, times, rows = keys[order], times[order], []
        for row in left.to_pylist():
            shingles, at = np.frombuffer(row["shingles"], np.uint64), 0
            shared = _isin(shingles, keys)
            total = np.ones(len(shingles), np.int64)
            total[shared] = times[np.searchsorted(keys, shingles[shared])]
            for doc, n in zip(np.frombuffer(row["ids"], np.int64).tolist(), np.frombuffer(row["sizes"], np.int64).tolist(), strict=True):
                mine, often = shingles[at:at + n], total[at:at + n]
                at += n
                if (often > 1).sum() >= least_overlap(n):
                    first = np.lexsort((mine, often))[: n - least_overlap(n) + 1]
                    rows.append({"doc_id": doc, "shingles": mine.tobytes(), "prefix": mine[first][often[first] > 1].astype(np.int64)})
        return pa.Table.from_pylist(rows, schema=_schema(schema))

    return sets.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(pick, schema)


class OccurrenceIndex:
    """Inverted lists over shingle sets, searched for sets that overlap enough."""

    def __init__(self, sets: list[np.ndarray], similarity: int = SIMILARITY):
        self.similarity = similarity
        self.sizes = np.array([len(s) for s in sets], np.int64)
        doc = np.repeat(np.arange(len(sets)), self.sizes)
        _, lists = np.unique(np.concatenate(sets), return_inverse=True)
        length, n = np.bincount(lists), len(sets)
        long = np.argsort(-length, kind="stable")[: TABLE_CELLS // n]
        long = long[length[long] * LONG_PART > n]
        column = np.full(len(length), -1)
        column[long] = np.arange(len(long))
        held = column[lists] >= 0
        self.table = np.zeros((n, len(long)), np.float32)
        self.table[doc[held], column[lists[held]]] = 1
        # The documents of each short list, and the short lists of each document.
        short, doc = lists[~held], doc[~held]
        self.entries = doc[np.argsort(short, kind="stable")]
        self.length = np.bincount(short, minlength=len(length))
        self.start = np.cumsum(self.length) - self.length
        self.of = np.split(short, np.cumsum(np.bincount(doc, minlength=n))[:-1])

    def partners(self, queries: np.ndarray) -> list[np.ndarray]:
        """For each query, the documents similar to it, itself included."""
        overlap = (self.table[queries] @ self.table.T).astype(np.int64)
        for row, query in zip(overlap, queries.tolist(), strict=True):
            lists = self.of[query]
            row += np.bincount(self.entries[spread(self.start[lists], self.length[lists])], minlength=len(self.sizes))
        union = self.sizes[queries][:, None] + self.sizes - overlap
        return [np.flatnonzero(row) for row in 100 * overlap >= self.similarity * union]


def linked_groups(sets: list[np.ndarray], similarity: int = SIMILARITY) -> np.ndarray:
    """A group number per set; similar sets are linked, links are transitive."""
    index = OccurrenceIndex(sets, similarity)
    group = np.arange(len(sets))
    size = np.ones(len(sets), np.int64)
    asked = np.zeros(len(sets), bool)
    while True:
        waiting = np.flatnonzero(~asked & (group != size.argmax()))[:QUERIES]
        if not len(waiting):
            return group
        asked[waiting] = True
        for partners in index.partners(waiting):
            joined = np.unique(group[partners])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
                size[joined[0]] = size[joined].sum()
                size[joined[1:]] = 0


def family_links(docs: DataFrame) -> DataFrame:
    """Edges ``a, b`` that connect all similar documents of :func:`candidates`."""
    postings = docs.select("doc_id", F.explode("prefix").alias("shingle"))
    first = postings.groupBy("shingle").agg(F.min("doc_id").alias("first"))
    edges = postings.join(first, "shingle").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    families = written(connected_components(edges), "families")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        families.groupBy("component").count().where("count > 1").select("component"), "component"
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (
        docs.select("doc_id", "shingles")
        .join(families.withColumnRenamed("node", "doc_id"), "doc_id")
        .join(blocks, "component")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles")
    )

    def link(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        group = linked_groups([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()])
        first = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(first, group, ids)
        return pa.table({"a": ids, "b": first[group]})

    return dealt.groupBy("component", "i", "j").applyInArrow(link, "a long, b long").where("a <> b")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Words are compared with A-Z in lower case. Documents are linked if their
    sets of five-word shingles have a Jaccard similarity of 0.8 or more, and
    ``component_id`` is the smallest id that links lead to. Texts without words
    are linked with nothing, nor are documents with a NULL id, whose
    ``component_id`` is NULL.
    """
    chunks = written(chunk_texts(docs, id_column, text_column), "text_chunks")
    signed = written(set_signatures(chunks), "set_signatures")
    alike = ["n_shingles", "s1", "s2"]
    firsts = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*alike).agg(
        F.min("doc_id").alias("first"), F.min_by("chunk", "doc_id").alias("chunk")
    )
    firsts = written(firsts, "different_sets")
    sets = written(possible_partners(chunks, firsts.select("chunk", F.col("first").alias("doc_id"))), "shingle_sets")
    near = written(candidates(sets, written(shingle_counts(sets), "shingle_counts")), "near_candidates")
    links = written(family_links(near), "similar_links")
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    of = firsts.join(groups, "first", "left").select(*alike, F.coalesce("component", "first").alias("component_id"))
    return signed.join(of, alike, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )
