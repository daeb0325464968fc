"""Reports along the clock: open sessions per minute, time until users pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import ACTION_PAY, action_kind


def valid_time(time: str | Column = "action_time") -> Column:
    """A text ``yyyy-MM-dd HH:mm:ss`` as a timestamp without zone, NULL for any other text."""
    time = F.col(time) if isinstance(time, str) else time
    return F.when(time.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), time.try_cast("timestamp_ntz"))


def epoch_seconds(time: str | Column = "action_time") -> Column:
    """Seconds since 1970 of a valid time text, every day having 24 hours."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), valid_time(time))


def concurrent_sessions(actions: DataFrame) -> DataFrame:
    """How many sessions are open in each ``minute`` that has an action.

    A session is open from the minute of its first action to that of its last. Sums run
    within each day; the sessions still open from the days before come from one row per
    day.
    """
    minute, day = F.substring("action_time", 1, 16).alias("minute"), F.substring("minute", 1, 10).alias("day")
    spans = actions.groupBy("session_id").agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
    ends = spans.select(
        F.explode(
            F.array(
                F.struct(F.col("first").alias("minute"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
                F.struct(F.col("last").alias("minute"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
            )
        ).alias("end")
    ).select("end.*")
    quiet = actions.select(minute, F.lit(0).alias("opened"), F.lit(0).alias("closed")).distinct()
    minutes = ends.unionByName(quiet).groupBy("minute").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")).select("*", day)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = minutes.groupBy("day").agg(F.sum(F.col("opened") - F.col("closed")).alias("left")).select(
        "day", F.coalesce(F.sum("left").over(before), F.lit(0)).alias("still_open")
    )
    today = Window.partitionBy("day").orderBy("minute")
    open_now = F.sum(F.col("opened") - F.col("closed")).over(today) + F.col("closed")
    return minutes.select("day", "minute", open_now.alias("open")).join(days, "day").select(
        "minute", (F.col("open") + F.col("still_open")).alias("sessions")
    )


def time_to_payment(actions: DataFrame) -> DataFrame:
    """Which share of users has paid within so many hours of their first action.

    Users who have not paid by the end of the data are counted for as long as they were
    seen (the Kaplan-Meier estimate). Output: ``hours``, users ``at_risk`` (not paid
    before, and followed so long), ``paid`` (after exactly so many whole hours) and
    ``paid_share``, the estimate up to then. Rows without a valid time are left out.
    """
    seconds = epoch_seconds()
    users = actions.select("user_id", seconds.alias("at"), (action_kind() == ACTION_PAY).alias("pays")).where("at is not null").groupBy(
        "user_id"
    ).agg(F.min("at").alias("first"), F.min(F.when(F.col("pays"), F.col("at"))).alias("paid"))
    end = actions.agg(F.max(seconds)).scalar()
    hours = F.floor((F.coalesce("paid", end) - F.col("first")) / 3600).alias("hours")
    # One row per hour of the data from here on.
    by_hours = users.groupBy(hours).agg(F.count(F.lit(1)).alias("users"), F.count("paid").alias("paid"))
    at_risk = F.sum("users").over(Window.orderBy("hours").rowsBetween(0, Window.unboundedFollowing))
    rated = by_hours.select("hours", at_risk.alias("at_risk"), "paid").where("paid > 0")
    unpaid = F.product(1 - F.col("paid") / F.col("at_risk")).over(Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0))
    return rated.select("hours", "at_risk", "paid", (1 - unpaid).alias("paid_share"))


# DuckDB SQL: sessions open in each minute with an action.
CONCURRENT_SESSIONS_SQL = """
WITH s AS (
  SELECT min(substr(action_time, 1, 16)) AS first, max(substr(action_time, 1, 16)) AS last FROM user_visit_action GROUP BY session_id
), m AS (SELECT DISTINCT substr(action_time, 1, 16) AS minute FROM user_visit_action)
SELECT minute, count(*) AS sessions FROM m JOIN s ON minute BETWEEN first AND last GROUP BY minute
"""

# DuckDB SQL: the share of users who have paid within so many hours.
TIME_TO_PAYMENT_SQL = r"""
WITH a AS (
  SELECT user_id, epoch(TRY_CAST(action_time AS TIMESTAMP)) AS moment,
    coalesce(click_category_id, -1) = -1 AND coalesce(order_category_ids, 'null') = 'null'
      AND coalesce(pay_category_ids, 'null') <> 'null' AS pays
  FROM user_visit_action
  WHERE regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
), u AS (SELECT user_id, min(moment) AS first, min(moment) FILTER (WHERE pays) AS paid FROM a GROUP BY user_id),
d AS (
  SELECT CAST(floor((coalesce(paid, (SELECT max(moment) FROM a)) - first) / 3600) AS BIGINT) AS hours, paid IS NOT NULL AS pays FROM u
), r AS (
  SELECT e.hours, (SELECT count(*) FROM d WHERE d.hours >= e.hours) AS at_risk, count(*) AS paid
  FROM d AS e WHERE pays GROUP BY e.hours
)
SELECT hours, at_risk, paid, 1 - product(1 - paid / at_risk) OVER (ORDER BY hours) AS paid_share FROM r
"""
