"""Page conversion over an action stream that arrives out of time order.

A move joins two rows that are adjacent in their session's time order, so
a late row can split a move counted earlier. The stream keeps its session
state as files in the shared folder:

- ``rows/batch=<id>/day=<d>``: the rows each micro-batch brought
  (session, time, page), by the day of their action time;
- ``buckets/batch=<id>``: a summary of every (session, hour) bucket that
  micro-batch touched, recomputed from all stored rows of the bucket: its
  first and last row, its moves along the path's hops and its visits to
  the path's source pages.

A bucket's rows all sort before the next hour's, so the session's moves
are the moves inside each bucket plus one move from the last row of each
non-empty bucket to the first row of the next. A micro-batch reads only
the stored days it touched (partition pruning), and orders bucket rows
with the hour-by-hour operator, so neither a hot session nor the
length of the history lands in one task. The result is rebuilt from the
latest summary of every bucket, one row per bucket. A replayed micro-batch
rewrites its own folders with the same content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions.percent import RATE_PATTERN, percent_text
from clicklens.operators.conversion import DEFAULT_PATH, path_hops
from clicklens.operators.sequence import with_next

ROW_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType(), True),
        T.StructField("action_time", T.StringType(), True),
        T.StructField("page_id", T.LongType(), True),
        T.StructField("batch", T.LongType(), True),
        T.StructField("day", T.StringType(), True),
    ]
)
_SEP = "\u0001"


def _hour() -> F.Column:
    return F.substring("action_time", 1, 13)


def bucket_summaries(rows: DataFrame, path: Sequence[int]) -> DataFrame:
    """One summary per (session_id, hour) bucket of ``rows``.

    ``rows`` must hold every stored row of the buckets it touches.
    Output: ``session_id``, ``hour``, ``first`` and ``last`` (structs of
    action_time and page_id), ``moves`` (array of (from_page, to_page, n)
    along the path's hops) and ``visits`` (array of (page_id, n) on its
    source pages). Both arrays are bounded by the path length.
    """
    hops = path_hops(path)
    sources = sorted({a for a, _ in hops})
    keyed = rows.select(
        F.concat_ws(_SEP, "session_id", "hour").alias("bucket"), "session_id", "hour", "action_time", "page_id"
    )
    ends = keyed.groupBy("bucket", "session_id", "hour").agg(
        F.min(F.struct("action_time", "page_id")).alias("first"),
        F.max(F.struct("action_time", "page_id")).alias("last"),
    )
    hop_check = F.lit(False)
    for a, b in hops:
        hop_check = hop_check | ((F.col("page_id") == a) & (F.col("next_page_id") == b))
    inner = (
        with_next(keyed, "bucket", ["action_time"], "page_id")
        .where(hop_check)
        .groupBy("bucket", "page_id", "next_page_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(
            F.collect_list(
                F.struct(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page"), "n")
            ).alias("moves")
        )
    )
    visits = (
        keyed.where(F.col("page_id").isin(sources))
        .groupBy("bucket", "page_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket")
        .agg(F.collect_list(F.struct("page_id", "n")).alias("visits"))
    )
    return (
        ends.join(inner, "bucket", "left")
        .join(visits, "bucket", "left")
        .select(
            "session_id",
            "hour",
            "first",
            "last",
            F.coalesce("moves", F.array().cast("array<struct<from_page:bigint,to_page:bigint,n:bigint>>")).alias(
                "moves"
            ),
            F.coalesce("visits", F.array().cast("array<struct<page_id:bigint,n:bigint>>")).alias("visits"),
        )
    )


def conversion_from_summaries(summaries: DataFrame, path: Sequence[int]) -> DataFrame:
    """Page conversion from bucket summaries (the latest per bucket wins).

    Output as :func:`clicklens.operators.conversion.page_conversion`.
    """
    hops = path_hops(path)
    latest = summaries.groupBy("session_id", "hour").agg(
        F.max_by(F.struct("first", "last", "moves", "visits"), "batch").alias("s")
    ).select("session_id", "hour", "s.*")
    inside = latest.select(F.explode("moves").alias("m")).select("m.from_page", "m.to_page", "m.n")
    # Consecutive non-empty buckets of a session: at most one row per hour.
    order = Window.partitionBy("session_id").orderBy("hour")
    across = latest.select(
        F.col("last.page_id").alias("from_page"),
        F.lead(F.col("first.page_id")).over(order).alias("to_page"),
    ).where(F.col("to_page").isNotNull())
    hop_check = F.lit(False)
    for a, b in hops:
        hop_check = hop_check | ((F.col("from_page") == a) & (F.col("to_page") == b))
    across = across.where(hop_check).select("from_page", "to_page", F.lit(1).cast("bigint").alias("n"))
    hop_counts = inside.unionByName(across).groupBy("from_page", "to_page").agg(F.sum("n").alias("hop_count"))
    visits = (
        latest.select(F.explode("visits").alias("v"))
        .groupBy(F.col("v.page_id").alias("from_page"))
        .agg(F.sum("v.n").alias("visit_count"))
    )
    rated = hop_counts.join(visits, "from_page").withColumn(
        "rate", F.col("hop_count").cast("double") / F.col("visit_count").cast("double")
    )
    return rated.select(
        F.concat_ws("->", F.col("from_page").cast("string"), F.col("to_page").cast("string")).alias("hop"),
        "from_page",
        "to_page",
        "hop_count",
        "visit_count",
        "rate",
        percent_text("rate", RATE_PATTERN).alias("rate_text"),
    )


def read_summaries(spark: SparkSession, state_folder: str, upto: int | None = None) -> DataFrame:
    """All stored bucket summaries with the batch that wrote them."""
    df = spark.read.parquet(f"{state_folder}/buckets")
    return df if upto is None else df.where(F.col("batch") <= upto)


def process_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_folder: str, path: Sequence[int]
) -> None:
    """Store a micro-batch's rows and re-summarize the buckets it touched."""
    rows = batch.select("session_id", "action_time", "page_id", F.substring("action_time", 1, 10).alias("day"))
    rows.write.mode("overwrite").partitionBy("day").parquet(f"{state_folder}/rows/batch={batch_id}")
    # The days one micro-batch covers: bounded by the time span it brings.
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    stored = (
        spark.read.schema(ROW_SCHEMA)
        .parquet(f"{state_folder}/rows")
        .where(F.col("day").isin(days) & (F.col("batch") <= batch_id))
        .withColumn("hour", _hour())
    )
    touched = batch.select("session_id", _hour().alias("hour")).distinct()
    affected = stored.join(touched, ["session_id", "hour"], "left_semi")
    bucket_summaries(affected, path).write.mode("overwrite").parquet(
        f"{state_folder}/buckets/batch={batch_id}"
    )


def page_conversion_stream(
    actions: DataFrame,
    state_folder: str,
    result_folder: str,
    checkpoint: str,
    path: Sequence[int] = DEFAULT_PATH,
    once: bool = True,
) -> StreamingQuery:
    """Keep ``result_folder`` equal to page conversion over all rows so far.

    Every micro-batch updates the bucket summaries it touched and rewrites the
    result from the summaries.
    """
    spark = actions.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, state_folder, path)
        refresh(spark, state_folder, result_folder, path, upto=batch_id)

    writer = actions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def refresh(
    spark: SparkSession,
    state_folder: str,
    result_folder: str,
    path: Sequence[int] = DEFAULT_PATH,
    upto: int | None = None,
) -> None:
    """Rewrite the result from the stored bucket summaries."""
    summaries = read_summaries(spark, state_folder, upto)
    conversion_from_summaries(summaries, path).write.mode("overwrite").parquet(result_folder)
