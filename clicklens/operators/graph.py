"""Graph reports: PageRank over page moves, co-click product clusters.

Both are iterative DataFrame jobs. Each round is a join and an aggregate;
the state of a round is written to the session's shared folder and read
back, which cuts its lineage, so plans stay small and a lost executor
recomputes one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions import has_id, is_click
from clicklens.operators.components import connected_components
from clicklens.operators.conversion import session_transitions
from clicklens.sources.shared import ensure_checkpoint_dir, materialize

# PageRank damping factor.
DAMPING = 0.85


def page_move_weights(actions: DataFrame) -> DataFrame:
    """``(src, dst, w)``: the number of moves from page src to page dst."""
    return (
        session_transitions(actions)
        .where(F.col("next_page_id").isNotNull())
        .groupBy(F.col("page_id").alias("src"), F.col("next_page_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def pagerank(
    weights: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    rounds_per_checkpoint: int = 5,
) -> DataFrame:
    """PageRank of a weighted directed graph given as ``(src, dst, w)``.

    Nodes are all pages in an edge. A node's rank flows to its successors
    in proportion to the edge weights; the rank of nodes without out-edges
    is spread evenly over all nodes. Output: ``page_id``, ``rank``
    (summing to 1).

    The spread of that dangling rank adds the same amount to every node,
    so it only rescales the solution: the iteration
    ``y = 1/N + damping * P^T y`` needs no global sum per round, and
    ``y / sum(y)`` is the PageRank vector. Each round is one join and one
    ``sum`` per destination page.

    The slowest error component of this iteration usually shrinks by
    exactly ``damping`` per round, so after every ``rounds_per_checkpoint``
    rounds it is removed by extrapolation, ``y + damping / (1 - damping) *
    (y - y_previous)`` (Aitken extrapolation, as used for PageRank by
    Kamvar et al., 2003). When a block shrinks the change no more than
    plain rounds would, the graph has a slow mode of another kind and plain
    rounds continue. Iteration
    stops when a round moves no rank by more than ``tolerance``
    (relative).
    """
    spark = weights.sparkSession
    ensure_checkpoint_dir(spark)
    edges = weights.where(F.col("w") > 0)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("total"))
    # Transition probabilities, kept for every round.
    flows = materialize(
        edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("total")).alias("p")), "pagerank"
    )
    nodes = materialize(
        edges.select(F.col("src").alias("page_id")).union(edges.select(F.col("dst").alias("page_id"))).distinct(),
        "pagerank",
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "page_id bigint, rank double")
    jump = 1.0 / n

    def step(ranks: DataFrame) -> DataFrame:
        inflow = (
            ranks.select(F.col("page_id").alias("src"), "y")
            .join(flows, "src")
            .groupBy(F.col("dst").alias("page_id"))
            .agg(F.sum(F.col("y") * F.col("p")).alias("inflow"))
        )
        return nodes.join(inflow, "page_id", "left").select(
            "page_id", (F.lit(jump) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("y")
        )

    ranks = nodes.select("page_id", F.lit(jump).alias("y"))
    extrapolate = True
    last_change = float("inf")
    gain = damping / (1.0 - damping)
    plain_factor = damping**rounds_per_checkpoint
    while True:
        for _ in range(rounds_per_checkpoint - 1):
            ranks = step(ranks)
        before = materialize(ranks, "pagerank")
        after = step(before)
        block = (
            after.join(before.withColumnRenamed("y", "y_before"), "page_id")
            .select(
                "page_id",
                F.col("y").alias("y_plain"),
                (F.col("y") + F.lit(gain) * (F.col("y") - F.col("y_before"))).alias("y_extrapolated"),
                (F.abs(F.col("y") - F.col("y_before")) / F.col("y")).alias("change"),
            )
        )
        block = materialize(block, "pagerank")
        change = block.agg(F.max("change")).first()[0]
        if change is None or change < tolerance:
            ranks = block.select("page_id", F.col("y_plain").alias("y"))
            break
        if extrapolate and not change < plain_factor * last_change:
            # A slow mode that does not shrink by `damping` (a cycle, for
            # instance): extrapolation does no better than plain rounds,
            # which contract from any start, so continue without it.
            extrapolate = False
        last_change = change
        column = "y_extrapolated" if extrapolate else "y_plain"
        ranks = block.select("page_id", F.col(column).alias("y"))
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select("page_id", (F.col("y") / F.lit(total)).alias("rank"))


def co_click_components(actions: DataFrame) -> DataFrame:
    """Connected components of products linked by a shared clicking session.

    Every product of a session is linked to the session's smallest product, so
    a session adds one edge per product, never one per pair. The label is the
    smallest product id of the component.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    clicks = actions.where(is_click() & has_id("click_product_id"))
    pairs = materialize(
        clicks.select("session_id", F.col("click_product_id").alias("product_id")).distinct(), "co_click"
    )
    smallest = pairs.groupBy("session_id").agg(F.min("product_id").alias("smallest"))
    edges = pairs.join(smallest, "session_id").select(F.col("product_id").alias("a"), F.col("smallest").alias("b"))
    return connected_components(edges.distinct()).withColumnRenamed("node", "product_id")
