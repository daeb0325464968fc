"""Sessions driven by programs, found by an isolation forest.

Each session is a point: how much it does, how far it roams and when it is awake. A
forest divides the space of all sessions at random places, and a session that soon
stands alone is unlike the others. Programs stand out by doing more than people, so a
session only counts if it exceeds the typical one in every respect.

The splits lie anywhere between the smallest and the largest value of all sessions,
not only among the sampled ones, so a rare session is isolated even if no tree has
seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.sources.shared import materialize

TREES = 100
# Sessions per tree, and the depth at which this many are apart on average.
TREE_SAMPLE, DEPTH = 256, 8
# Log-scaled, so that twice as much is the same step everywhere.
FEATURES = ["actions", "pages", "active_hours", "active_days", "span_minutes"]


def session_rhythm(actions: DataFrame) -> DataFrame:
    """One row per session with its :data:`FEATURES`.

    ``pages`` is an approximate distinct count. ``active_hours`` are hours of the day,
    ``active_days`` days of the month; rows without a valid ``action_time`` count for
    neither. All are aggregates that every task begins on its own, so a session of any
    size is no burden.
    """
    time = F.col("action_time").try_cast("timestamp_ntz")
    seconds = F.timestamp_diff("SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), time)
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("actions"),
        F.approx_count_distinct("page_id").alias("pages"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.hour(time)))).cast("long").alias("active_hours"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth(time)))).cast("long").alias("active_days"),
        F.floor((F.max(seconds) - F.min(seconds)) / 60).alias("span_minutes"),
    )


def _path_left(size: np.ndarray) -> np.ndarray:
    """The mean number of further splits that would tell ``size`` sessions apart."""
    size = np.maximum(size, 1).astype(float)
    return np.where(size > 2, 2 * (np.log(np.maximum(size - 1, 1)) + 0.5772156649) - 2 * (size - 1) / size, size - 1)


class IsolationForest:
    """Random trees over a box; node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, seed: int = 0):
        pick = np.random.default_rng(seed)
        nodes = 2 ** (DEPTH + 1) - 1
        self.feature = np.zeros((trees, nodes), np.int64)
        self.split = np.full((trees, nodes), np.inf)
        self.length = np.zeros((trees, nodes))
        size = min(TREE_SAMPLE, len(sample))
        self.usual = float(_path_left(np.array(max(size, 2))))
        for tree in range(trees):
            self._grow(tree, 0, 0, sample[pick.choice(len(sample), size, replace=False)], low, high, pick)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, low: np.ndarray, high: np.ndarray, pick) -> None:
        wide = np.flatnonzero(high > low)
        if depth == DEPTH or len(rows) <= 1 or not len(wide):
            self.length[tree, node] = depth + float(_path_left(np.array(len(rows))))
            return
        feature = pick.choice(wide)
        split = pick.uniform(low[feature], high[feature])
        self.feature[tree, node], self.split[tree, node] = feature, split
        below = rows[:, feature] < split
        middle_high, middle_low = high.copy(), low.copy()
        middle_high[feature] = middle_low[feature] = split
        self._grow(tree, 2 * node + 1, depth + 1, rows[below], low, middle_high, pick)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~below], middle_low, high, pick)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1: about a half for the usual, near 1 for what soon stands alone."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                inner = split[node] < np.inf
                right = rows[every, feature[node]] >= split[node]
                node = np.where(inner, 2 * node + 1 + right, node)
            total += length[node]
        return 2.0 ** (-total / len(self.length) / self.usual)


def crawler_sessions(actions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The sessions that programs seem to drive, with their rhythm and ``score``.

    The forest learns from at most ``TREES * TREE_SAMPLE`` sessions, picked by a hash
    of their id, so neither the order of rows nor the size of the table matters. Every
    session is scored. Without actions there are no rows.
    """
    rhythm = materialize(session_rhythm(actions), "session_rhythm")
    scaled = [F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(c) for c in FEATURES]
    points = rhythm.select("session_id", *scaled)
    box = points.agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.median, F.max) for c in FEATURES]).first()
    if box[0] is None:
        return rhythm.withColumn("score", F.lit(0.0)).where(F.lit(False))
    low, typical, high = np.array(box, float).reshape(3, -1)
    sample = points.orderBy(F.xxhash64("session_id"), "session_id").limit(TREES * TREE_SAMPLE).select(*FEATURES).toPandas()
    forest = rhythm.sparkSession.sparkContext.broadcast(IsolationForest(sample.to_numpy(), low, high))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([np.log1p(batch[c].fill_null(0).to_numpy(zero_copy_only=False).astype(float)) for c in FEATURES], axis=1)
            scores = np.where((rows > typical).all(axis=1), forest.value.score(rows), 0.0)
            yield batch.append_column("score", pa.array(scores)).filter(pa.array(scores >= threshold))

    schema = ", ".join(f"{name} {kind}" for name, kind in rhythm.dtypes)
    return rhythm.mapInArrow(judge, f"{schema}, score double")
