"""Exact top-k search by inner product over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it. Sorted by that
key, vectors lie in blocks that are thin rings around a pivot. For a query at
distance d from the pivot, the triangle inequality bounds how close any vector of
a ring can be, and with it the inner product. Rings are visited from the closest
outwards, and those that cannot beat a query's k-th score are left out.

Queries and rings meet in a grid of cells of bounded size. A pivot's cell of any
size is many rings, so a crowded pivot, or one vector with many copies, spreads
over tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import shuffle_partitions, written

PIVOTS = 64
# Vectors that pivots and first bounds are taken from.
SAMPLE = 4096
BLOCK = 1024
CELL_QUERIES, CELL_VECTORS = 4096, 8192
# Stands for no score at all.
NONE = np.iinfo(np.int64).min

_BLOCKS = "block long, pivot int, near double, far double, size long, ids binary, vectors binary"


def scaled(vector: Column, factor: int) -> Column:
    """Components as floor(factor * x); NULL for NULL or non-finite components."""
    whole = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double")).cast("double")))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def choose_pivots(sample: np.ndarray, count: int = PIVOTS, rounds: int = 5) -> np.ndarray:
    """Centres of a sample: far points first, then a few rounds of k-means."""
    if not len(sample):
        return sample
    chosen = [0]
    apart = ((sample - sample[0]) ** 2).sum(1)
    while len(chosen) < min(count, len(sample)) and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((sample - sample[chosen[-1]]) ** 2).sum(1))
    pivots = sample[chosen]
    for _ in range(rounds):
        of = distances(sample, pivots).argmin(1)
        pivots = np.stack([sample[of == i].mean(0) if (of == i).any() else p for i, p in enumerate(pivots)])
    return pivots


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1)[None] - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def build_index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Rings of at most ``BLOCK`` vectors from rows ``id, v``, sorted by pivot and distance."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                to = distances(_matrix(batch["v"]), shared.value)
                found = [pa.array(to.argmin(1), pa.int32()), pa.array(to.min(1))]
                yield pa.RecordBatch.from_arrays([batch["id"], batch["v"], *found], ["id", "v", "pivot", "distance"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot, distance = batch["pivot"].to_numpy(), batch["distance"].to_numpy()
            ids, rows = batch["id"].to_numpy(), _matrix(batch["v"])
            for p in np.unique(pivot):
                mine = np.flatnonzero(pivot == p)
                for a in range(0, len(mine), BLOCK):
                    part = mine[a:a + BLOCK]
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "block": uuid.uuid4().int >> 65, "pivot": int(p), "near": distance[part[0]], "far": distance[part[-1]],
                                "size": len(part), "ids": ids[part].tobytes(), "vectors": rows[part].tobytes(),
                            }
                        ],
                        schema=_SCHEMA,
                    )

    keyed = written(vectors.mapInArrow(key, "id long, v array<double>, pivot int, distance double"), "vector_keys")
    dealt = keyed.repartitionByRange(shuffle_partitions(vectors), "pivot", "distance", "id")
    return dealt.sortWithinPartitions("pivot", "distance", "id").mapInArrow(pack, _BLOCKS)


_KINDS = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary()}
_SCHEMA = pa.schema([(n, _KINDS[kind]) for n, kind in (c.split() for c in _BLOCKS.split(", "))])


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact also where doubles are not."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def first_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Which ``k`` scores of each row are the highest; of equal ones the first."""
    if scores.shape[1] <= k:
        return scores > NONE
    last = np.partition(scores, -k, axis=1)[:, -k, None]
    above, equal = scores > last, scores == last
    left = k - above.sum(axis=1, keepdims=True)
    return (above | (equal & (np.cumsum(equal, axis=1) <= left))) & (scores > NONE)


def search_cell(
    queries: tuple[np.ndarray, np.ndarray], rings: list[dict], pivots: np.ndarray, floor: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` vectors of a cell's rings for each query, as flat arrays.

    ``floor`` has a score that at least ``k`` vectors reach, per query; vectors
    below it are left out.
    """
    ids, q = queries
    to, squares = distances(q, pivots), (q**2).sum(1)
    gaps = []
    for ring in rings:
        d = to[:, ring["pivot"]]
        gaps.append(np.maximum(np.maximum(ring["near"] - d, d - ring["far"]), 0))
    best = np.full((len(ids), k), NONE, np.int64)  # ascending
    found = []
    for i in np.argsort([g.mean() for g in gaps], kind="stable"):
        names = np.frombuffer(rings[i]["ids"], np.int64)
        vectors = np.frombuffer(rings[i]["vectors"], np.float64).reshape(len(names), -1)
        # |q - v| >= gap, hence q.v <= (|q|^2 + |v|^2 - gap^2) / 2; a little more makes up for rounding.
        both = squares + (vectors**2).sum(1).max()
        most = (both - gaps[i] ** 2) / 2 + 1e-5 * both + 1
        active = np.flatnonzero(most >= np.maximum(floor, best[:, 0]))
        if not len(active):
            continue
        scores = _products(q[active], vectors)
        order = np.argsort(names, kind="stable")
        scores, names = scores[:, order], names[order]
        scores[ids[active][:, None] == names[None]] = NONE  # the query itself
        top = first_best(scores, k)
        best[active] = np.sort(np.concatenate([best[active], scores if len(names) <= k else np.partition(scores, -k)[:, -k:]], axis=1))[:, -k:]
        row, column = np.nonzero(top & (scores >= floor[active][:, None]))
        found.append((active[row], names[column], scores[row, column]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    of, names, scores = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((names, -scores, of))
    of, names, scores = of[order], names[order], scores[order]
    rank = np.arange(len(of)) - np.searchsorted(of, of)
    return ids[of[rank < k]], names[rank < k], scores[rank < k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Both inputs have ``id`` and ``v``, an array of whole numbers; rows whose ``v``
    is NULL take no part, nor do those of another length than most. A query does
    not find vectors with its own id. Ties go to the smaller id. Returns
    ``query_id, rank, vec_id, score``, fewer than ``k`` rows where fewer exist and none
    for an empty table.
    """
    spark = vectors.sparkSession
    width = vectors.where("v is not null").select(F.mode(F.size("v"), True)).first()[0]
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors, queries = (df.where(F.size("v") == width) for df in (vectors, queries))
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    sample = np.array([r["v"] for r in rows], np.float64).reshape(len(rows), -1)
    known = spark.sparkContext.broadcast((np.array([r["id"] for r in rows], np.int64), sample, choose_pivots(sample)))
    index = written(build_index(vectors, known.value[2]), "vector_index")
    total = index.agg(F.sum("size")).first()[0] or 0
    asked = queries.count()
    across, down = -(-asked // CELL_QUERIES) or 1, -(-total // CELL_VECTORS) or 1

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names, sample, pivots = known.value
        found = (np.zeros(0, np.int64),) * 3
        if left.num_rows and right.num_rows:
            ids, q = left["id"].to_numpy(), _matrix(left["v"].combine_chunks())
            first = _products(q, sample)
            first[ids[:, None] == names[None]] = NONE
            floor = np.sort(first, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(ids), NONE)
            found = search_cell((ids, q), right.to_pylist(), pivots, floor, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    def cells(df: DataFrame, own: str, key: str, count: int, other: str, times: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(times - 1)))).groupBy("a", "b")

    pairs = (
        cells(queries.select("id", "v"), "a", "id", across, "b", down)
        .cogroup(cells(index, "b", "block", down, "a", across))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
