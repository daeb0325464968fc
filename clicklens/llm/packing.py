"""Packing documents into training sequences of a fixed length.

Only the histogram of piece lengths decides how pieces combine, so the choice
costs the same for a thousand documents and for a trillion. A configuration is
a set of lengths that fits one sequence. The linear program over all
configurations is solved by multiplicative weights: lengths that are still
short of room weigh more, and a knapsack over the weights prices the next
configuration. Rounded down, the solution gives whole sequences; what is left,
and what fits their gaps, is placed by best fit, longest first.

Spark then numbers the pieces of each length and looks up each one's place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.storage import shuffle_partitions, written
from clicklens.llm.tokens import encoder

SEQUENCE = 2048
END_OF_DOCUMENT = 0
# The program's lengths are rounded up to so many parts of a sequence.
CLASSES = 256
ROUNDS = 3000
# Pieces shorter than this part of a sequence are kept to fill the others' gaps.
FILLERS = 5

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = n % size or min(n, size)
    return [(0, first), *((start, size) for start in range(first, n, size))]


def token_pieces(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id_column: str = "doc_id", text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Every document's tokens, closed by id 0, in pieces of at most ``size``.

    A NULL text is empty and gives one piece with the closing id. ``with_ids``
    adds the ids themselves as an array.
    """
    schema = PIECE_SCHEMA + (", ids array<long>" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode_text(text.as_py() or ""), END_OF_DOCUMENT).astype("<u4")
                for i, (start, n) in enumerate(cut(len(ids), size)):
                    piece = ids[start:start + n]
                    rows.append((doc, i, start, n, zlib.crc32(piece), *([piece.astype("i8")] if with_ids else [])))
            if rows:
                columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=False)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(encode, schema)


def best_configuration(prices: np.ndarray) -> np.ndarray:
    """The most valuable multiset of classes that fits; class k takes k+1 parts.

    An unbounded knapsack by dynamic programming over the capacity.
    """
    n = len(prices)
    value, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        options = value[room - 1::-1] + prices[:room]
        last[room] = k = int(options.argmax())
        value[room] = options[k]
    taken, room = np.zeros(n, int), n
    while room:
        taken[last[room]] += prices[last[room]] > 0  # a free part stays empty
        room -= last[room] + 1
    return taken


def solve_configurations(
    demand: np.ndarray, rounds: int = ROUNDS, step: float = 0.1, rate: float = 6.0
) -> dict[tuple[int, ...], float]:
    """How often to use each configuration to cover ``demand`` per class.

    Weights start at the lengths themselves, which is what they are worth if
    sequences fill up. Each round adds the configuration that the weights price
    highest, enough of it to meet a tenth of the demand for one of its classes,
    and lowers the weights of the classes it covers.
    """
    wanted = demand > 0
    sizes = np.arange(1, len(demand) + 1.0)
    covered, used = np.zeros(len(demand)), {}
    for _ in range(rounds):
        open_classes = wanted & (covered < 1)
        if not open_classes.any():
            break
        taken = best_configuration(np.where(open_classes, sizes * np.exp(-rate * covered), 0.0))
        of = np.flatnonzero(taken)
        amount = step * (demand[of] / taken[of]).min()
        covered[of] += amount * taken[of] / demand[of]
        key = tuple(np.repeat(of, taken[of]).tolist())
        used[key] = used.get(key, 0.0) + amount
    return used


def plan_sequences(histogram: np.ndarray) -> np.ndarray:
    """Places for all pieces, from ``histogram[length]`` alone.

    Returns rows (length, count, sequence, offset): ``count`` pieces of that
    length lie at ``offset`` in as many sequences, numbered from ``sequence``.
    """
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    parts = min(CLASSES, size)
    class_of = -(-np.arange(size + 1) * parts // size) - 1
    demand = np.bincount(class_of[1:], weights=left[1:], minlength=parts)
    demand[: parts // FILLERS] = 0
    pools = [[n for n in np.flatnonzero(class_of == k) if n and left[n]] for k in range(parts)]
    groups: list[tuple[int, tuple[int, ...]]] = []  # sequences alike: how many, their lengths

    for key, amount in sorted(solve_configurations(demand).items(), key=lambda x: -x[1]):
        free = [sum(left[n] for n in pools[k]) // key.count(k) for k in set(key)]
        times = int(min(round(amount, 6), *free))
        alike = [(times, ())] if times else []
        for k in key:
            longer = []
            for count, lengths in alike:
                while count:
                    n = pools[k][-1]
                    taken = int(min(count, left[n]))
                    longer.append((taken, (*lengths, int(n))))
                    left[n] -= taken
                    count -= taken
                    if not left[n]:
                        pools[k].pop()
            alike = longer
        groups += alike

    gaps = sorted((size - sum(lengths), count, lengths) for count, lengths in groups)
    for n in range(size, 0, -1):
        while left[n]:
            at = bisect_left(gaps, (n,))
            if at == len(gaps):
                each = min(size // n, int(left[n]))
                times = int(left[n]) // each
                insort(gaps, (size - each * n, times, (n,) * each))
                left[n] -= each * times
                continue
            room, count, lengths = gaps.pop(at)
            taken = int(min(count, left[n]))
            left[n] -= taken
            insort(gaps, (room - n, taken, (*lengths, n)))
            if count > taken:
                insort(gaps, (room, count - taken, lengths))

    slots, sequence = [], 0
    for _, count, lengths in gaps:
        offset = 0
        for n in lengths:
            slots.append((n, count, sequence, offset))
            offset += n
        sequence += count
    return np.array(sorted(slots), np.int64).reshape(-1, 4)


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Lengths lie between 1 and ``size``. The pieces of one length are numbered in
    as many parts as there are shuffle partitions, so a length that most
    documents share is no single task's work.
    """
    parts = shuffle_partitions(pieces)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    counts = written(dealt.groupBy("length", "part").count(), "piece_lengths")
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("count").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = plan_sequences(histogram)
    first = np.cumsum(histogram) - histogram  # a piece's number over all lengths begins here
    starts = np.cumsum(slots[:, 1]) - slots[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((first, starts, slots))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = dealt.join(offsets, ["length", "part"]).withColumn("nth", F.col("before") + F.row_number().over(within) - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, starts, slots = shared.value
        for batch in batches:
            number = first[batch["length"].to_numpy()] + batch["nth"].to_numpy()
            at = np.searchsorted(starts, number, "right") - 1
            found = {"sequence_id": slots[at, 2] + number - starts[at], "offset": slots[at, 3]}
            keep = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), *map(pa.array, found.values())], [*keep, *found])

    numbered = numbered.select(*pieces.columns, "nth")
    schema = ", ".join(f"`{n}` {kind}" for n, kind in pieces.dtypes) + ", sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document's pieces with their places, gapless from 0 in a sequence."""
    return pack_pieces(written(token_pieces(docs, tokenizer, size, id_column, text_column), "token_pieces"), size)
