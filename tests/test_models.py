"""Graph, approximate and learned reports against brute force or held-out data."""

from __future__ import annotations

import numpy as np
import pytest
from compare import data_dir
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from clicklens.operators import approx, graph, models
from clicklens.operators.components import connected_components
from clicklens.sources import tables


@pytest.fixture(scope="module")
def actions(spark):
    return tables.read_actions(spark, data_dir("odd"))


def exact_pagerank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = {}
    for s, _, w in edges:
        out[s] = out.get(s, 0) + w
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[index[d], index[s]] += w / out[s]
    dangling = np.array([0.0 if p in out else 1.0 for p in nodes])
    google = damping * (m + np.outer(np.ones(n), dangling) / n) + (1 - damping) / n
    rank = np.linalg.solve(np.eye(n) - google + np.ones((n, n)) / n, np.ones(n) / n)
    return dict(zip(nodes, rank / rank.sum()))


def test_pagerank_small_graph_with_dangling_pages(spark):
    # Made-up graph: a cycle, a self-loop and two pages without out-edges.
    edges = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 4, 1), (4, 4, 5), (2, 5, 1), (1, 6, 2)]
    weights = spark.createDataFrame(edges, "src bigint, dst bigint, w bigint")
    got = {r["page_id"]: r["rank"] for r in graph.pagerank(weights).collect()}
    want = exact_pagerank(edges)
    assert set(got) == set(want)
    for page, rank in want.items():
        assert abs(got[page] - rank) <= 1e-6 * rank


def test_pagerank_of_page_moves(spark, actions):
    weights = graph.page_move_weights(actions)
    edges = [(r["src"], r["dst"], r["w"]) for r in weights.collect()]
    got = {r["page_id"]: r["rank"] for r in graph.pagerank(weights).collect()}
    want = exact_pagerank(edges)
    assert max(abs(got[p] - want[p]) / want[p] for p in want) <= 1e-6


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).selectExpr("id as a", "id + 1 as b")
    lonely = spark.createDataFrame([(5000, 5000), (None, 7)], "a bigint, b bigint")
    got = connected_components(edges.union(lonely)).collect()
    assert len(got) == 1002
    assert {r["component"] for r in got if r["node"] <= 1000} == {0}
    assert {r["component"] for r in got if r["node"] == 5000} == {5000}


def test_components_match_union_find(spark, actions):
    clicks = actions.where((F.col("click_category_id") != -1) & (F.col("click_product_id") != -1))
    links = [(r[0], r[1]) for r in clicks.select("session_id", "click_product_id").distinct().collect()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = {}
    for session, product in links:
        find(("p", product))
        if session in by_session:
            a, b = find(by_session[session]), find(("p", product))
            parent[a] = b
        else:
            by_session[session] = ("p", product)
    members = {}
    for session, product in links:
        members.setdefault(find(("p", product)), set()).add(product)
    want = {p: min(group) for group in members.values() for p in group}
    got = {r["product_id"]: r["component"] for r in graph.co_click_components(actions).collect()}
    assert got == want


def test_distinct_estimates_within_five_percent(spark, actions):
    exact = (
        actions.where(F.col("click_category_id") != -1)
        .groupBy(F.col("click_category_id").cast("string").alias("category_id"))
        .agg(F.countDistinct("session_id").alias("exact"))
    )
    joined = approx.approx_distinct_sessions_per_category(actions).join(exact, "category_id", "full")
    assert joined.where(F.col("exact").isNull() | F.col("sessions_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("sessions_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0

    users = actions.groupBy(F.substring("action_time", 1, 10).alias("day"), "page_id").agg(
        F.countDistinct("user_id").alias("exact")
    )
    joined = approx.approx_distinct_users_per_page_day(actions).join(users, ["day", "page_id"], "full")
    assert joined.where(F.abs(F.col("users_estimate") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_session_length_quantiles_are_close_in_rank(spark, actions):
    lengths = sorted(r[0] for r in actions.groupBy("session_id").count().select("count").collect())
    s = len(lengths)
    for row in approx.approx_session_length_quantiles(actions).collect():
        low = lengths.index(row["n_actions"]) + 1
        high = s - lengths[::-1].index(row["n_actions"])
        target = row["q"] * s
        assert low - 0.01 * s <= target <= high + 0.01 * s


def test_top_clicked_products_bounds(spark, actions):
    clicks = actions.where((F.col("click_category_id") != -1) & (F.col("click_product_id") != -1))
    counts = {r[0]: r[1] for r in clicks.groupBy("click_product_id").count().collect()}
    total = sum(counts.values())
    c20 = sorted(counts.values(), reverse=True)[19]
    got = {r["product_id"]: r["clicks_estimate"] for r in approx.approx_top_clicked_products(actions).collect()}
    assert len(got) == 20
    for product, estimate in got.items():
        assert abs(estimate - counts[product]) <= 0.001 * total
        assert counts[product] >= c20 - 0.002 * total
    for product, c in counts.items():
        if c > c20 + 0.002 * total:
            assert product in got


def test_propensity_beats_chance_on_held_out_sessions(spark, actions):
    features = models.session_features(actions)
    train, test = features.randomSplit([0.7, 0.3], seed=1)
    model = models.propensity_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="paid", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    assert auc > 0.65
    scored = models.session_payment_propensity(actions)
    assert scored.count() == actions.select("session_id").distinct().count()
    assert scored.where((F.col("propensity") < 0) | (F.col("propensity") > 1)).count() == 0


def test_features_ignore_orders_and_payments(spark, actions):
    columns = ["session_id", *models.SESSION_FEATURES]
    unpaid = actions.where("order_category_ids = 'null' and pay_category_ids = 'null'")
    last = unpaid.groupBy("session_id").agg(F.max("action_time").alias("t"))
    # Made-up payments, one after the last row of every session.
    later = unpaid.dropDuplicates(["session_id"]).join(last, "session_id").withColumns(
        {
            "action_time": F.concat("t", F.lit("~")), "search_keyword": F.lit("null"), "click_category_id": F.lit(-1),
            "click_product_id": F.lit(-1), "pay_category_ids": F.lit("1"), "pay_product_ids": F.lit("1"),
        }
    ).select(*unpaid.columns)
    before = models.session_features(unpaid).select(*columns)
    after = models.session_features(unpaid.unionByName(later)).select(*columns)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_every_user_gets_new_catalog_products(spark, actions):
    products = tables.read_products(spark, data_dir("odd"))
    large = 3_000_000_000
    actions = actions.withColumn("user_id", F.col("user_id") + large)
    recs = models.product_co_click_recommendations(actions, products, k=5).cache()
    catalog = products.select("product_id").distinct()
    clicked = models.user_product_clicks(actions).select("user_id", "product_id")
    assert recs.join(catalog, "product_id", "left_anti").isEmpty()
    assert recs.join(clicked, ["user_id", "product_id"], "left_semi").isEmpty()
    left = clicked.join(catalog, "product_id").groupBy("user_id").agg(F.count("*").alias("n"))
    want = actions.select("user_id").distinct().join(left, "user_id", "left").select(
        "user_id", F.least(F.lit(5), F.lit(catalog.count()) - F.coalesce("n", F.lit(0))).alias("k")
    ).where("k > 0")
    got = recs.groupBy("user_id").agg(F.count("*").alias("k"))
    assert {(r[0], r[1]) for r in want.collect()} == {(r[0], r[1]) for r in got.collect()}


def test_forecast_covers_the_next_week(spark, actions):
    forecast = models.category_click_forecast(actions)
    last = actions.agg(F.max(F.to_date(F.substring("action_time", 1, 10)))).first()[0]
    days = sorted({r["day"] for r in forecast.select("day").distinct().collect()})
    assert len(days) == 7 and (days[0] - last).days == 1
    assert forecast.where(F.col("forecast") < 0).count() == 0
    categories = actions.where(F.col("click_category_id") != -1).select("click_category_id").distinct().count()
    assert forecast.count() == 7 * categories


def test_forecast_beats_zero_on_a_held_out_week(spark, actions):
    day = F.to_date(F.substring("action_time", 1, 10))
    last = actions.agg(F.max(day)).first()[0]
    cutoff = F.date_sub(F.lit(last), 6)
    history = actions.where(day < cutoff)
    forecast = models.category_click_forecast(history)
    actual = models.daily_category_clicks(actions.where(day >= cutoff))
    joined = forecast.join(actual, ["category_id", "day"], "left").fillna(0, ["clicks"])
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast") - F.col("clicks"))).alias("model"), F.avg("clicks").alias("zero")
    ).first()
    assert errors["model"] < errors["zero"]
