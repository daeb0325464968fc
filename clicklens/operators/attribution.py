"""What each page contributes to sessions that end in a payment."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import ACTION_PAY, action_kind
from clicklens.operators.sequence import with_next

START, PAID, LEFT = "start", "paid", "left"
# The moves between pages are solved as one dense matrix.
MAX_PAGES = 5000


def page_moves(actions: DataFrame) -> DataFrame:
    """How often sessions move from one place to the next: ``src``, ``dst``, ``n``.

    Places are pages, as text, and :data:`START`, :data:`PAID` and :data:`LEFT`. A path
    holds a session's rows up to the time of its first payment, without payments, in
    order of time, then page.
    """
    pays = action_kind() == ACTION_PAY
    sessions = actions.groupBy("session_id").agg(F.min(F.when(pays, F.col("action_time"))).alias("paid_at"))
    paying = sessions.where(F.col("paid_at").isNotNull())
    rows = (
        actions.where(~pays).select("session_id", "action_time", "page_id")
        .join(paying, "session_id", "left")
        .where(F.col("paid_at").isNull() | (F.col("action_time") <= F.col("paid_at")))
    )
    first = rows.groupBy("session_id").agg(F.min(F.struct("action_time", "page_id"))["page_id"].cast("string").alias("first"))
    end = F.when(F.col("paid_at").isNotNull(), F.lit(PAID)).otherwise(F.lit(LEFT))
    steps = with_next(rows.select("session_id", "action_time", "page_id"), "session_id", ["action_time"], "page_id")
    moves = steps.groupBy(
        F.col("page_id").cast("string").alias("src"),
        F.col("next_page_id").cast("string").alias("dst"),
        F.when(F.col("next_page_id").isNull(), F.col("session_id")).alias("ended"),
    ).agg(F.count(F.lit(1)).alias("n"))
    # Of each session, one row has no next page: there the path ends.
    ends = moves.where(F.col("ended").isNotNull()).join(sessions, F.col("ended") == F.col("session_id")).select("src", end.alias("dst"), "n")
    starts = sessions.join(first, "session_id", "left").select(
        F.lit(START).alias("src"), F.coalesce("first", end).alias("dst"), F.lit(1).cast("long").alias("n")
    )
    inner = moves.where(F.col("ended").isNull()).select("src", "dst", "n")
    return inner.unionByName(ends).unionByName(starts).groupBy("src", "dst").agg(F.sum("n").alias("n"))


def removal_effects(moves: list[tuple[str, str, int]]) -> dict[str, float]:
    """By how much the share of paid sessions falls if every move to a page led away.

    The chance to pay without a page is that of all paths minus that of the paths
    through it: the chance to ever reach the page times that to pay from there.
    """
    pages = sorted({place for move in moves for place in move[:2]} - {START, PAID, LEFT})
    if len(pages) > MAX_PAGES:
        raise ValueError(f"{len(pages)} pages are more than the {MAX_PAGES} that can be solved at once")
    place = {name: i for i, name in enumerate([*pages, START, PAID, LEFT])}
    counts = np.zeros((len(place), len(place)))
    for src, dst, n in moves:
        counts[place[src], place[dst]] += n
    n = len(pages)
    chance = counts[: n + 1] / np.maximum(counts[: n + 1].sum(axis=1, keepdims=True), 1)
    visits = np.linalg.inv(np.eye(n) - chance[:n, :n])
    pay = visits @ chance[:n, n + 1]
    total = chance[n, :n] @ pay + chance[n, n + 1]
    reached = chance[n, :n] @ visits / np.diag(visits)
    return dict(zip(pages, (reached * pay / total).tolist(), strict=True)) if total > 0 else {}


def payment_attribution(actions: DataFrame) -> DataFrame:
    """Each page's ``removal_effect`` on payments and its ``share`` of all effects.

    A Markov chain over the moves of all sessions. One task solves it from the counts of
    moves, at most one per pair of pages. Where no page has an effect there are no rows.
    """

    def solve(moves: pa.Table) -> pa.Table:
        effects = removal_effects([(r["src"], r["dst"], r["n"]) for r in moves.to_pylist()])
        total = sum(effects.values())
        found = effects if total > 0 else {}
        kinds = {"page_id": pa.int64(), "removal_effect": pa.float64(), "share": pa.float64()}
        columns = [int(page) for page in found], list(found.values()), [effect / total for effect in found.values()]
        return pa.table({c: pa.array(x, kind) for (c, kind), x in zip(kinds.items(), columns, strict=True)})

    schema = "page_id bigint, removal_effect double, share double"
    return page_moves(actions).groupBy().applyInArrow(solve, schema)
