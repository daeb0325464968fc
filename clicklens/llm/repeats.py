"""Finding every window of a fixed length that occurs more than once.

Sending all windows of a corpus through a shuffle would multiply its size. Instead
each window names an anchor: of the short grams inside it, the one with the
smallest hash. Equal windows name equal anchors, and neighbouring windows mostly
share theirs, so a text has one anchor per run of windows.

1. The hashes of all anchors meet, and those that occur twice or more are known.
2. Runs of windows at such anchors are sent to the shard of their anchor, where
   an exact index decides which windows are repeated.
3. The answers return to the texts.

Within a chunk of documents, equal runs are sent once. A run at the edge of a shared
passage also has its document's own neighbouring text, so an anchor in a passage
that many documents share has about as many different runs as documents. The runs
of such a crowded anchor are divided by where the anchor stands in the window. The
windows of a part have most of their symbols in common, and the part goes to the shard
of these symbols' hash: equal windows still meet, and the others spread over all shards.
The more often an anchor occurs, the fewer windows a part has, down to a single one, so
a text is not sent once for each window as soon as its anchor is crowded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicklens.llm.storage import shuffle_partitions, written
from clicklens.llm.units import Bytes, RangeHash, Texts, Words, mix, read_chunk, spread

Units = Bytes | Words
# An anchor is crowded from this part of a shard's runs on, but not below so many runs.
CROWDED_PART, CROWDED_RUNS = 32, 64
# The last bits of an anchor's key are not compared. They tell how often it occurs, as a
# power of two.
_TOLD = np.uint64(6)
_TIMES = np.uint64(63)


def anchor_runs(units: Units, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first window, windows, anchor, key.

    Windows do not cross documents. Of equal smallest grams the leftmost counts.
    """
    grams = units.grams(gram)
    best, place = grams, np.arange(len(grams), dtype=np.int32)
    width, wanted = 1, length - gram + 1
    while width < wanted:
        step = min(width, wanted - width)
        right = best[step:] < best[: len(best) - step]
        place = np.where(right, place[step:], place[: len(place) - step])
        best = np.where(right, best[step:], best[: len(best) - step])
        width += step
    windows = spread(units.first, np.maximum(units.count - length + 1, 0))
    if not len(windows):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    anchors = place[windows]
    new = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(new, len(anchors)))
    return windows[new], count, anchors[new].astype(np.int64), mix(grams[anchors[new]])


def shard_of_key(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def compared(keys: np.ndarray) -> np.ndarray:
    """The part of the keys of :func:`repeated_keys` that tells them apart."""
    return keys >> _TOLD


def repeated_keys(chunks: DataFrame, keys_of: Callable[[Texts], np.ndarray]) -> DataFrame:
    """The keys that occur twice or more anywhere, for each chunk that has them.

    ``keys_of`` gives a chunk's 64-bit keys, of which the last six bits are not compared.
    In the result they hold the power of two up to how often the key occurs; ``found``
    sums up to the occurrences of all these keys.
    """
    shards = 2 * shuffle_partitions(chunks)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, times = np.unique(compared(keys_of(read_chunk(row))), return_counts=True)
                many = times > 1
                keys = (keys << _TOLD) | many  # the last bit: repeated within the chunk
                times, before = times[many].astype(np.int32), np.concatenate([[0], np.cumsum(many)])
                shard = shard_of_key(keys, shards).astype(np.int64)
                ends = np.searchsorted(shard, np.arange(shards + 1))
                full = np.flatnonzero(np.diff(ends))
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": pa.array(full, pa.int32()),
                        "chunk": pa.array([row["chunk"]] * len(full), pa.int64()),
                        "keys": pa.array([keys[ends[i]:ends[i + 1]].tobytes() for i in full], pa.binary()),
                        "times": pa.array([times[before[ends[i]]:before[ends[i + 1]]].tobytes() for i in full], pa.binary()),
                    }
                )

    def meet(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        times = np.ones(len(keys), np.int64)
        times[(keys & np.uint64(1)).astype(bool)] = np.frombuffer(b"".join(table["times"].to_pylist()), np.int32)
        order = np.argsort(keys)
        ordered = compared(keys[order])
        new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        total = np.add.reduceat(times[order], new)
        times[order] = np.repeat(total, np.diff(np.append(new, len(keys))))
        keys = (keys & ~_TIMES) | np.log2(times).astype(np.uint64)
        at, chunks, kept = 0, [], []
        for chunk, part in zip(table["chunk"].to_pylist(), parts, strict=True):
            mine = keys[at:at + len(part)][times[at:at + len(part)] > 1]
            at += len(part)
            if len(mine):
                chunks.append(chunk)
                kept.append(mine.tobytes())
        found = [int(total[total > 1].sum()), *[0] * len(chunks)][: len(chunks)]
        return pa.table({"chunk": pa.array(chunks, pa.int64()), "keys": pa.array(kept, pa.binary()), "found": pa.array(found, pa.int64())})

    sent = chunks.mapInArrow(send, "shard int, chunk long, keys binary, times binary")
    return sent.groupBy("shard").applyInArrow(meet, "chunk long, keys binary, found long")


def crowded_from(keys: DataFrame, shards: int) -> int:
    """The power of two of occurrences from which on an anchor is crowded."""
    found = keys.agg(F.sum("found")).first()[0] or 0
    return int(np.log2(max(found / shards / CROWDED_PART, CROWDED_RUNS)))


class Runs:
    """A chunk's runs of windows at repeated anchors, equal runs grouped.

    At a crowded anchor, which occurs ``2**crowd`` times or more, runs are divided, into
    single windows if ``single``. ``core`` has the hash of what all windows of such a part share.
    ``kind`` numbers the different runs; ``lead`` has the run that stands for
    each kind, from the document with the smallest id.
    """

    def __init__(self, texts: Texts, units: Units, length: int, gram: int, keys: list[bytes], crowd: int, single: bool = False):
        start, count, anchor, key = anchor_runs(units, length, gram)
        known = np.sort(np.concatenate([np.frombuffer(k, np.uint64) for k in keys]))
        at = np.minimum(np.searchsorted(compared(known), compared(key)), len(known) - 1)
        kept = compared(known[at]) == compared(key)
        start, count, anchor, key = start[kept], count[kept], anchor[kept], known[at[kept]]
        crowded = (key & _TIMES) >= crowd
        # Twice the occurrences, half the windows: a part brings a shard about as much as the largest uncrowded anchor.
        places = length - gram + 1
        over = np.where(crowded, (key & _TIMES).astype(np.int64) - crowd + 1, 0)
        width = np.where(crowded & single, 1, -(-places >> over))
        # Places of the anchor in the first and the last window of a run, and the parts they fall into.
        high, low = anchor - start, anchor - start - count + 1
        parts = high // width - low // width + 1
        part = np.repeat(high // width, parts) - spread(np.zeros(len(parts), np.int64), parts)
        self.anchor, self.key, self.crowded, width, high, low = (np.repeat(x, parts) for x in (anchor, key, crowded, width, high, low))
        high, low = np.minimum(high, (part + 1) * width - 1), np.maximum(low, part * width)
        self.start, self.count = self.anchor - high, high - low + 1
        self.size = self.count + length - 1
        self.owner = texts.ids[np.searchsorted(units.first + units.count, self.start, "right")]
        hashes = RangeHash(units.symbols)
        self.hash = hashes.of(self.start, self.start + self.size)
        latest = self.anchor - part * width
        self.core = hashes.of(latest, latest - width + 1 + length)
        order = np.lexsort((self.owner, self.hash))
        new = np.concatenate([[True], self.hash[order][1:] != self.hash[order][:-1]]) if len(order) else np.zeros(0, bool)
        self.kind = np.zeros(len(order), np.int64)
        self.kind[order] = np.cumsum(new) - 1
        self.lead = order[new]
        self.times = np.bincount(self.kind, minlength=len(self.lead))


def repeated_windows(
    chunks: DataFrame,
    units: Callable[[Texts], Units],
    length: int,
    gram: int,
    decide: Callable[[dict[str, np.ndarray], np.ndarray], np.ndarray],
    answer: Callable[[Texts, Units, np.ndarray], pa.Table],
    schema: str | StructType,
    carried: tuple[str, ...],
    shard_of: Callable[[DataFrame, DataFrame, int], Callable[[Units, Runs], np.ndarray]] | None = None,
) -> DataFrame:
    """Decide about every window of every document and build an answer per chunk.

    ``decide`` gets a shard's runs (``size`` and the ``carried`` fields) and
    their symbols; it returns a flag per window. Where hashes are carried, those of
    single windows at crowded anchors say all, and their symbols are left out.
    ``answer`` gets a chunk's texts
    and the flag of each symbol that a flagged window covers.
    """
    shards = 2 * shuffle_partitions(chunks)
    keys = written(repeated_keys(chunks.drop("rest"), lambda texts: anchor_runs(units(texts), length, gram)[3]), "repeated_anchors")
    crowd = crowded_from(keys, shards)
    deal = shard_of(chunks.drop("rest"), keys, crowd) if shard_of else lambda _, runs: shard_of_key(runs.key[runs.lead], shards).astype(np.int64)
    kinds = {"owner": np.int64, "times": np.int64, "key": np.uint64, "hash": np.uint64, "crowded": bool}

    def send(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = {"shard": [], "chunk": [], "kind": [], "size": [], "width": [], "length": [], "symbols": [], **{c: [] for c in carried}}
        for row in left.to_pylist() if right.num_rows else []:
            texts = read_chunk(row)
            seen = units(texts)
            runs = Runs(texts, seen, length, gram, right["keys"].to_pylist(), crowd, "hash" in carried)
            own = shard_of_key(runs.core[runs.lead], shards).astype(np.int64)
            shard = np.where(runs.crowded[runs.lead], own, deal(seen, runs))
            order = np.argsort(shard, kind="stable")
            ends = np.flatnonzero(np.diff(shard[order], append=-1)) + 1
            for a, b in zip([0, *ends], ends, strict=False):
                mine = order[a:b]
                lead = runs.lead[mine]
                rows["shard"].append(int(shard[mine[0]]))
                rows["chunk"].append(row["chunk"])
                rows["kind"].append(mine.astype(np.int32).tobytes())
                rows["size"].append(runs.size[lead].astype(np.int32).tobytes())
                # Neighbouring runs overlap, which compression undoes.
                held = lead[~runs.crowded[lead]] if "hash" in carried else lead
                symbols = seen.symbols[spread(runs.start[held], runs.size[held])]
                rows["symbols"].append(pa.compress(symbols.tobytes(), "zstd", asbytes=True))
                rows["width"].append(symbols.itemsize)
                rows["length"].append(symbols.nbytes)
                for c in carried:
                    rows[c].append((runs.times[mine] if c == "times" else getattr(runs, c)[lead]).astype(kinds[c]).tobytes())
        types = {"shard": pa.int32(), "chunk": pa.int64(), "width": pa.int32(), "length": pa.int64()}
        names = ["shard", "chunk", "kind", "size", "width", "length", "symbols", *carried]
        return pa.table({c: pa.array(rows[c], types.get(c, pa.binary())) for c in names})

    def index(table: pa.Table) -> pa.Table:
        joined = {c: np.frombuffer(b"".join(table[c].to_pylist()), kinds[c]) for c in carried}
        sizes = [np.frombuffer(s, np.int32).astype(np.int64) for s in table["size"].to_pylist()]
        joined["size"] = np.concatenate(sizes)
        width = table["width"][0].as_py()
        symbols = b"".join(
            pa.decompress(part, size, "zstd", asbytes=True)
            for part, size in zip(table["symbols"].to_pylist(), table["length"].to_pylist(), strict=True)
            if size
        )
        flags = decide(joined, np.frombuffer(symbols, np.uint64 if width == 8 else np.uint8))
        ends = np.cumsum([int((s - length + 1).sum()) for s in sizes])
        found = [np.packbits(part).tobytes() for part in np.split(flags, ends[:-1])]
        return pa.table({"chunk": table["chunk"], "kind": table["kind"], "flags": pa.array(found, pa.binary())})

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        tables = []
        for row in left.to_pylist():
            texts = read_chunk(row)
            seen = units(texts)
            covered = np.zeros(len(seen.symbols) + 1, np.int32)
            asked = right.filter(pc.is_valid(right["keys"]))["keys"].to_pylist()
            told = right.filter(pc.is_valid(right["flags"]))
            if told.num_rows:
                runs = Runs(texts, seen, length, gram, asked, crowd, "hash" in carried)
                begin = np.zeros(len(runs.lead), np.int64)
                flags, at = [], 0
                for kind, bits in zip(told["kind"].to_pylist(), told["flags"].to_pylist(), strict=True):
                    mine = np.frombuffer(kind, np.int32)
                    count = runs.count[runs.lead[mine]]
                    begin[mine] = at + np.cumsum(count) - count
                    flags.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=int(count.sum())))
                    at += int(count.sum())
                flag = np.concatenate(flags)[spread(begin[runs.kind], runs.count)].astype(bool)
                if "owner" in carried:  # a copy in the same chunk, of a document with a smaller id
                    flag |= np.repeat(runs.owner > runs.owner[runs.lead[runs.kind]], runs.count)
                hit = spread(runs.start, runs.count)[flag]
                covered[: len(covered)] += np.bincount(hit, minlength=len(covered)).astype(np.int32)
                covered -= np.bincount(hit + length, minlength=len(covered)).astype(np.int32)
            tables.append(answer(texts, seen, np.cumsum(covered[:-1]) > 0))
        return pa.concat_tables(tables)

    columns = "shard int, chunk long, kind binary, size binary, width int, length long, symbols binary" + "".join(f", {c} binary" for c in carried)
    texts_only = chunks.drop("rest")
    sent = texts_only.groupBy("chunk").cogroup(keys.groupBy("chunk")).applyInArrow(send, columns)
    flags = written(
        sent.groupBy("shard").applyInArrow(index, "chunk long, kind binary, flags binary"), "repeated_windows"
    )
    known = keys.unionByName(flags, allowMissingColumns=True)
    return chunks.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(finish, schema)
