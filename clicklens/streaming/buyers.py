"""Buyers worth a reminder, and clicks that led to a payment, while actions arrive.

Rows arrive in any order and none is dropped for being late, so a session listed too
early is corrected and a click is matched whichever side comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicklens.functions import ACTION_CLICK, ACTION_ORDER, ACTION_PAY, action_kind, has_id, id_list
from clicklens.operators.asof import with_nearest
from clicklens.operators.timeline import epoch_seconds, valid_time

# Kept of every click and payment.
EVENT_SCHEMA = (
    "user_id bigint, session_id string, time string, product_id string, pays boolean, batch bigint, day string"
)


def session_orders(actions: DataFrame) -> DataFrame:
    """Per session: its latest order with the user, whether it paid, and its last time.

    Works on a stream as on a table. All are maxima, so repeated rows change nothing and
    a session's state is one row however long it is. Of several users at the latest order
    the smallest counts.
    """
    kind, time = action_kind(), F.col("action_time")
    # ~x falls as x rises, without overflow.
    order = F.when(kind == ACTION_ORDER, F.struct(time.alias("time"), F.bitwise_not("user_id").alias("user")))
    return actions.where(valid_time().isNotNull()).groupBy("session_id").agg(
        F.max(order).alias("order"), F.max(kind == ACTION_PAY).alias("paid"), F.max(time).alias("last_time")
    )


def abandoned(sessions: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessions that ordered, never paid and have been quiet for ``idle_minutes``.

    The clock is the latest time of all sessions. Output: ``session_id``, ``user_id``,
    ``order_time``, ``last_time``.
    """
    latest = sessions.agg(F.max(epoch_seconds("last_time"))).scalar()
    open_orders = sessions.where(F.col("order").isNotNull() & ~F.col("paid"))
    idle = open_orders.where(latest - epoch_seconds("last_time") >= 60 * idle_minutes)
    return idle.select(
        "session_id", F.bitwise_not("order.user").alias("user_id"), F.col("order.time").alias("order_time"), "last_time"
    )


def click_and_pay_events(actions: DataFrame) -> DataFrame:
    """Clicks and payments, one row per product, with the day they happened on."""
    kind = action_kind()
    clicked = F.when(has_id("click_product_id"), F.array(F.col("click_product_id").cast("string")))
    products = F.when(kind == ACTION_CLICK, clicked).when(kind == ACTION_PAY, F.array_distinct(id_list("pay_product_ids")))
    return actions.where(valid_time().isNotNull()).select(
        "user_id",
        "session_id",
        F.col("action_time").alias("time"),
        F.explode(products).alias("product_id"),
        (kind == ACTION_PAY).alias("pays"),
        F.substring("action_time", 1, 10).alias("day"),
    )


def paid_clicks(events: DataFrame, hours: int = 24) -> DataFrame:
    """Clicks whose user pays for the product up to ``hours`` later, with the first such time.

    Output: ``user_id``, ``session_id``, ``click_time``, ``product_id``, ``pay_time``; one
    row per click, repeated ones included.
    """
    clicks = events.where(~F.col("pays")).select("user_id", "session_id", "time", "product_id")
    payments = events.where("pays").select("user_id", "time", "product_id")
    found = with_nearest(clicks, payments, ["user_id", "product_id"], "time", [], later=True, name="payment")
    soon = epoch_seconds("payment.time") - epoch_seconds("time") <= 3600 * hours
    return found.where(soon).select(
        "user_id", "session_id", F.col("time").alias("click_time"), "product_id", F.col("payment.time").alias("pay_time")
    )


def _reach(spark: SparkSession, days: list[str], back: int, ahead: int) -> list[str]:
    """The given days with so many days before and after each."""
    dates = spark.createDataFrame([(d,) for d in days], "day string").select(
        F.explode(F.sequence(F.date_sub("day", back), F.date_add("day", ahead)).cast("array<string>")).alias("day")
    )
    return [r["day"] for r in dates.distinct().collect()]


def paid_clicks_stream(
    actions: DataFrame, state_folder: str, result_folder: str, checkpoint: str, hours: int = 24, once: bool = True
) -> StreamingQuery:
    """Keep ``result_folder`` equal to :func:`paid_clicks` of all rows so far.

    Each micro-batch stores its clicks and payments by day. Only clicks on its days, and
    on days from which its payments can be reached, are matched again; their part of the
    result is written as ``batch=<id>`` with the days it stands for. A replayed
    micro-batch writes the same again. Read the result with :func:`read_paid_clicks`.
    """
    spark = actions.sparkSession
    span = -(-hours // 24)

    def process(batch: DataFrame, batch_id: int) -> None:
        events = click_and_pay_events(batch)
        events.write.mode("overwrite").partitionBy("day").parquet(f"{state_folder}/batch={batch_id}")
        stored = spark.read.schema(EVENT_SCHEMA).option("basePath", state_folder).parquet(state_folder)
        # Days that a micro-batch touches: bounded by the time it covers.
        days = [r["day"] for r in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        again = _reach(spark, days, span, 0) if days else []
        needed = stored.where(F.col("day").isin(_reach(spark, again, 0, span) if again else []) & (F.col("batch") <= batch_id))
        clicks = paid_clicks(needed.where(F.col("pays") | F.col("day").isin(again)), hours)
        touched = spark.createDataFrame([(d,) for d in again], "day string")
        clicks.withColumn("day", F.substring("click_time", 1, 10)).write.mode("overwrite").parquet(f"{result_folder}/clicks/batch={batch_id}")
        touched.coalesce(1).write.mode("overwrite").parquet(f"{result_folder}/days/batch={batch_id}")

    writer = actions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


def read_paid_clicks(spark: SparkSession, result_folder: str) -> DataFrame:
    """The current result: for each day, what the last micro-batch that touched it found."""
    latest = spark.read.schema("day string, batch bigint").parquet(f"{result_folder}/days").groupBy("day").agg(F.max("batch").alias("batch"))
    schema = "user_id bigint, session_id string, click_time string, product_id string, pay_time string, day string, batch bigint"
    clicks = spark.read.schema(schema).parquet(f"{result_folder}/clicks")
    return clicks.join(latest, ["day", "batch"]).select("user_id", "session_id", "click_time", "product_id", "pay_time")


# DuckDB SQL: sessions that ordered, never paid and went quiet.
ABANDONED_SESSIONS_SQL = r"""
WITH a AS (
  SELECT *, coalesce(click_category_id, -1) <> -1 AS c, coalesce(order_category_ids, 'null') <> 'null' AS o,
    coalesce(pay_category_ids, 'null') <> 'null' AS p
  FROM user_visit_action
  WHERE regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
), s AS (
  SELECT session_id, max(action_time) FILTER (WHERE NOT c AND o) AS order_time, max(action_time) AS last_time,
    bool_or(NOT c AND NOT o AND p) AS paid
  FROM a GROUP BY session_id
)
SELECT s.session_id, min(a.user_id) AS user_id, order_time, last_time
FROM s JOIN a ON a.session_id = s.session_id AND a.action_time = s.order_time AND NOT a.c AND a.o
WHERE NOT paid AND epoch((SELECT max(action_time) FROM a)::TIMESTAMP) - epoch(last_time::TIMESTAMP) >= 1800
GROUP BY ALL
"""

# DuckDB SQL: clicks followed by a payment for the same product within a day.
CLICK_PAYMENT_SQL = r"""
WITH a AS (
  SELECT row_number() OVER () AS id, *, coalesce(click_category_id, -1) <> -1 AS c,
    coalesce(order_category_ids, 'null') <> 'null' AS o, coalesce(pay_category_ids, 'null') <> 'null' AS p
  FROM user_visit_action
  WHERE regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
), k AS (
  SELECT id, user_id, session_id, action_time AS click_time, CAST(click_product_id AS VARCHAR) AS product_id
  FROM a WHERE c AND coalesce(click_product_id, -1) <> -1
), y AS (
  SELECT user_id, action_time AS pay_time, unnest(string_split(pay_product_ids, ',')) AS product_id
  FROM a WHERE NOT c AND NOT o AND p AND coalesce(pay_product_ids, 'null') <> 'null'
), m AS (
  SELECT k.*, min(pay_time) AS pay_time FROM k JOIN y USING (user_id, product_id)
  WHERE pay_time >= click_time AND epoch(pay_time::TIMESTAMP) - epoch(click_time::TIMESTAMP) <= 86400 GROUP BY ALL
)
SELECT user_id, session_id, click_time, product_id, pay_time FROM m
"""
