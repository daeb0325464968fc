"""Learned reports: payment propensity, product recommendations, forecasts.

Features come from aggregates over the action table; models are Spark ML
estimators that train with distributed gradient steps (logistic
regression, alternating least squares), or closed-form least squares
computed from aggregate sums. No step gathers a table on the driver.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions import (
    ACTION_CLICK,
    ACTION_PAY,
    action_kind,
    has_id,
    id_or_null,
    is_click,
    is_search,
)
from clicklens.sources.shared import materialize

# Products a user is scored against, as a multiple of those recommended.
CANDIDATES = 5

# Behaviour features of a session used to predict a payment.
SESSION_FEATURES = [
    "n_actions",
    "n_clicks",
    "n_searches",
    "n_pages",
    "n_categories",
    "n_products",
    "duration_s",
    "start_hour",
]


def session_features(actions: DataFrame) -> DataFrame:
    """One row per session: behaviour features and ``paid`` (0 or 1).

    Features see only the session's click and search rows: ``paid`` is the label,
    and orders announce it. A session without such rows has zeros.
    """
    seen = is_click() | is_search()
    paid = action_kind() == ACTION_PAY

    def shown(value: Column, where: Column = F.lit(True)) -> Column:
        return F.when(seen & where, value)

    time = shown(F.col("action_time"))
    seconds = F.unix_timestamp(time, "yyyy-MM-dd HH:mm:ss")
    per_session = actions.groupBy("session_id").agg(
        F.count(time).alias("n_actions"),
        F.count_if(seen & is_click()).alias("n_clicks"),
        F.count_if(seen & is_search()).alias("n_searches"),
        F.approx_count_distinct(shown(F.col("page_id"))).alias("n_pages"),
        F.approx_count_distinct(shown(F.col("click_category_id"), is_click())).alias("n_categories"),
        F.approx_count_distinct(shown(id_or_null("click_product_id"), is_click())).alias("n_products"),
        (F.max(seconds) - F.min(seconds)).alias("duration_s"),
        F.substring(F.min(time), 12, 2).alias("start_hour"),
        F.max(paid.cast("int")).alias("paid"),
    )
    return per_session.select(
        "session_id",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SESSION_FEATURES],
        F.col("paid").cast("double").alias("paid"),
    )


def propensity_pipeline(reg: float = 0.01) -> Pipeline:
    """Assemble and scale the features, then a logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=SESSION_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="paid", regParam=reg, maxIter=50),
        ]
    )


def session_payment_propensity(actions: DataFrame, reg: float = 0.01) -> DataFrame:
    """Every session with its features, whether it paid, and its propensity.

    The model learns from all sessions and scores all of them; see
    :func:`propensity_pipeline` to fit on one part and score another.
    """
    features = materialize(session_features(actions), "propensity")
    model = propensity_pipeline(reg).fit(features)
    scored = model.transform(features)
    return scored.select(
        "session_id",
        *SESSION_FEATURES,
        F.col("paid").cast("bigint").alias("paid"),
        vector_to_array("probability").getItem(1).alias("propensity"),
    )


def user_product_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (user, product) over click rows with a product."""
    clicks = actions.where(is_click() & has_id("click_product_id"))
    return clicks.groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(
        F.count(F.lit(1)).cast("float").alias("clicks")
    )


def _numbered(ids: DataFrame, name: str) -> DataFrame:
    """Each distinct 64-bit ``id`` with a dense number that fits the factor model."""
    rows = ids.distinct().rdd.zipWithIndex().map(lambda r: (r[0][0], r[1]))
    return materialize(ids.sparkSession.createDataFrame(rows, f"{ids.columns[0]} bigint, {name} int"), "recommendations")


def product_co_click_recommendations(
    actions: DataFrame, products: DataFrame, k: int = 10, rank: int = 16, seed: int = 7
) -> DataFrame:
    """For each user, the ``k`` best catalog products they have not clicked yet.

    Implicit-feedback ALS learns user and product factors from all users'
    clicks; the score is their dot product plus the logarithm of the product's
    clicks. Products are clustered by their
    factors, about as many clusters as products in each. A user looks at the
    best clusters first, as many as hold ``k`` products beyond those already
    clicked, so nobody is scored against the whole catalog and any product can
    be found. Products that nobody clicked come last. Users without clicks get
    the most clicked products. Output: ``user_id``, ``product_id``,
    ``product_name``, ``score``, ``rank`` (1 = best).
    """
    spark = actions.sparkSession
    catalog = products.groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    clicks = materialize(
        user_product_clicks(actions).join(catalog.select("product_id"), "product_id", "left_semi"), "recommendations"
    )
    popular = clicks.groupBy("product_id").agg(F.sum("clicks").cast("double").alias("score"))
    everyone = actions.select("user_id").distinct()
    order = [F.desc("score"), F.asc("product_id")]
    top = catalog.select("product_id").join(popular, "product_id", "left").fillna(0.0, ["score"]).orderBy(*order).limit(k)
    new = everyone.join(clicks, "user_id", "left_anti").crossJoin(F.broadcast(top))
    if clicks.isEmpty():
        found = new
    else:
        users = _numbered(clicks.select("user_id"), "u")
        items = _numbered(clicks.select("product_id"), "i")
        als = ALS(
            userCol="u", itemCol="i", ratingCol="clicks", implicitPrefs=True, rank=rank, maxIter=10,
            regParam=1.0, alpha=1.0, seed=seed,
        )
        model = als.fit(clicks.join(users, "user_id").join(items, "product_id"))
        # One more factor, 1 for every user, holds how much a product is clicked at all.
        known = model.itemFactors.join(items, F.col("id") == F.col("i")).join(popular, "product_id")
        factors = known.select("product_id", F.concat("features", F.array(F.log("score").cast("float"))).alias("pf"))
        factors = factors.withColumn("features", array_to_vector("pf"))
        count = items.count()
        means = KMeans(k=max(2, round(count**0.5)), seed=seed, maxIter=10).fit(factors)
        placed = means.transform(factors).select("product_id", "pf", F.col("prediction").alias("cluster"))
        unclicked = catalog.select("product_id").join(items, "product_id", "left_anti").select(
            "product_id", F.concat(F.array_repeat(F.lit(0.0).cast("float"), rank), F.array(F.lit(-1.0).cast("float"))).alias("pf"), F.lit(-1).alias("cluster")
        )
        placed = materialize(placed.unionByName(unclicked), "recommendations")
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(means.clusterCenters())]
        sizes = placed.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
        # One row per cluster: about the square root of the catalog.
        clusters = spark.createDataFrame(centres, "cluster int, centre array<double>").join(sizes, "cluster", "right")
        seen = clicks.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
        tastes = model.userFactors.join(users, F.col("id") == F.col("u")).join(seen, "user_id").select(
            "user_id", F.concat("features", F.array(F.lit(1.0).cast("float"))).alias("uf"), "seen"
        )
        near = Window.partitionBy("user_id").orderBy(F.col("closeness").desc_nulls_last(), "cluster")
        looked_at = (
            tastes.crossJoin(F.broadcast(clusters))
            .withColumn("closeness", _dot("uf", "centre"))
            .withColumn("before", F.sum("size").over(near) - F.col("size"))
            .where(F.col("before") < F.col("seen") + CANDIDATES * k)
            .select("user_id", "uf", "cluster")
        )
        scored = looked_at.join(placed, "cluster").join(clicks, ["user_id", "product_id"], "left_anti")
        found = scored.select("user_id", "product_id", _dot("uf", "pf").alias("score")).unionByName(new)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("bigint")
    ranked = found.withColumn("rank", place).where(F.col("rank") <= k)
    return ranked.join(catalog, "product_id").select("user_id", "product_id", "product_name", "score", "rank")


def _dot(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x * y).cast("double")), F.lit(0.0), lambda s, x: s + x)


def daily_category_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (click category, event day)."""
    return (
        actions.where(is_click())
        .groupBy(
            F.col("click_category_id").cast("string").alias("category_id"),
            F.to_date(F.substring("action_time", 1, 10)).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def category_click_forecast(actions: DataFrame, horizon: int = 7) -> DataFrame:
    """Daily clicks of every category for the ``horizon`` days after the data.

    A category has too few clicks a day for a trend or a week of its own. Its
    forecast is its mean, over every day of the observed range, times the
    weekday's share of all categories' clicks; the shares are drawn towards an
    even week by as many days as one week has. Output: ``category_id``, ``day``
    (date), ``weekday`` (Monday = 0), ``forecast`` (clicks).
    """
    daily = materialize(daily_category_clicks(actions), "forecast")
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum("clicks").alias("n")).first()
    if bounds["first"] is None:
        return actions.sparkSession.createDataFrame(
            [], "category_id string, day date, weekday int, forecast double"
        )
    first, last = bounds["first"], bounds["last"]
    days = (last - first).days + 1
    weekday = (F.dayofweek("day") + 5) % 7
    observed = Counter((first.weekday() + i) % 7 for i in range(days))
    clicks = {r["weekday"]: r["n"] for r in daily.groupBy(weekday.alias("weekday")).agg(F.sum("clicks").alias("n")).collect()}
    usual = bounds["n"] / days
    share = [(clicks.get(w, 0) / usual + 7) / (observed[w] + 7) for w in range(7)]
    ahead = daily.groupBy("category_id").agg((F.sum("clicks") / F.lit(float(days))).alias("mean")).select(
        "category_id", "mean", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x")
    )
    ahead = ahead.withColumn("day", F.date_add(F.lit(last), F.col("x"))).withColumn("weekday", weekday.cast("int"))
    factor = F.get(F.array(*[F.lit(s) for s in share]), F.col("weekday"))
    return ahead.select("category_id", "day", "weekday", (F.col("mean") * factor).alias("forecast"))
