"""Mined patterns, payment effects, keyword matches and crawlers against plain Python."""

from __future__ import annotations

import collections
import itertools
import math
import random

import pytest
from compare import data_dir, spark_rows
from pyspark.sql import functions as F

from clicklens.operators import attribution, crawlers, keywords, patterns
from clicklens.sources import tables


@pytest.fixture(scope="module")
def actions(spark):
    return tables.read_actions(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd(spark):
    return tables.read_actions(spark, data_dir("odd"))


def absent(value) -> bool:
    return value in (None, -1, "null")


def by_session(rows) -> dict[str, list]:
    found = collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.action_time, r.page_id)):
        found[row.session_id].append(row)
    return found


def pays(row) -> bool:
    return absent(row.click_category_id) and absent(row.order_category_ids) and not absent(row.pay_category_ids)


def test_product_sets_equal_counting_all_subsets(odd):
    counts = collections.Counter()
    for row in odd.collect():
        if absent(row.click_category_id) and not absent(row.order_category_ids) and not absent(row.order_product_ids):
            items = sorted({x for x in row.order_product_ids.split(",") if x})
            for size in range(3, len(items) + 1):
                counts.update(itertools.combinations(items, size))
    for least in (2, 3):
        got = {tuple(r.products): r.orders for r in patterns.order_product_sets(odd, least).collect()}
        assert got == {items: n for items, n in counts.items() if n >= least}
    assert patterns.order_product_sets(odd, 10**9).count() == patterns.order_product_sets(odd.limit(0)).count() == 0


def test_product_sets_are_counted_without_a_tree_in_memory(spark, monkeypatch):
    # Made-up orders. FPGrowth keeps a tree of all orders of a product in one task.
    monkeypatch.setattr("pyspark.ml.fpm.FPGrowth.fit", None)
    lists = ["1,2,3,4", "4,3,2,1", "2,3,4,10", "10,2,3", "1,2,2,,3", "1,2", "null"]
    rows = spark.createDataFrame([(-1, "7", products) for products in lists], "click_category_id long, order_category_ids string, order_product_ids string")
    got = {tuple(r.products): r.orders for r in patterns.order_product_sets(rows, 2).collect()}
    assert got == {("1", "2", "3"): 3, ("1", "2", "4"): 2, ("1", "3", "4"): 2, ("2", "3", "4"): 3, ("10", "2", "3"): 2, ("1", "2", "3", "4"): 2}


def plain_patterns(lists: list[list[int]], needed: int) -> dict[tuple, int]:
    found, grown = {}, [()]
    while grown:
        longer = []
        for pattern in grown:
            for page in {p for pages in lists for p in pages}:
                longer.append((*pattern, page))
        grown = []
        for pattern in longer:
            times = sum(all(page in rest for page in pattern) for rest in map(iter, lists))
            if times >= needed:
                found[pattern] = times
                grown.append(pattern)
    return {p: n for p, n in found.items() if len(p) > 1}


@pytest.mark.parametrize("long_session", [10**6, 100, 20])
def test_page_patterns_equal_a_plain_search(spark, long_session):
    """The long session visits every page each day; at 20, other sessions are long as well."""
    pick = random.Random(2)
    rows = [(f"s{i}", f"2025-09-01 10:{j:02}:00", pick.randint(1, 6)) for i in range(40) for j in range(pick.choice([1, 4, 9, 25]))]
    rows += [("all", f"2025-09-{day + 1:02} 11:00:{j % 60:02}", 1 + j % 6) for day in range(20) for j in range(18)]
    pick.shuffle(rows)
    df = spark.createDataFrame(rows, "session_id string, action_time string, page_id long")
    lists = collections.defaultdict(list)
    for session, _, page in sorted(rows):
        lists[session].append(page)
    got = {tuple(r.pages): (r.sessions, r.share) for r in patterns.page_patterns(df, 0.3, long_session).collect()}
    want = plain_patterns(list(lists.values()), math.ceil(0.3 * 41))
    assert want and got == {p: (n, n / 41) for p, n in want.items()}


def test_no_actions_no_patterns(actions):
    assert patterns.page_patterns(actions.limit(0)).count() == 0


def test_removal_effects_of_a_solved_chain():
    # Half of all paths go 1 -> 2 -> paid, a quarter 1 -> left, a quarter 3 -> paid.
    moves = [("start", "1", 3), ("start", "3", 1), ("1", "2", 2), ("1", "left", 1), ("2", "paid", 2), ("3", "paid", 1)]
    effects = attribution.removal_effects(moves)
    assert effects == pytest.approx({"1": 2 / 3, "2": 2 / 3, "3": 1 / 3})
    assert attribution.removal_effects([("start", "1", 1), ("1", "left", 1)]) == {}


def test_payment_attribution_equals_walking_the_chain(odd):
    moves = collections.Counter()
    sessions = by_session(odd.collect())
    paid_sessions = 0
    for rows in sessions.values():
        paid = min((r.action_time for r in rows if pays(r)), default=None)
        path = [r.page_id for r in rows if not pays(r) and (paid is None or r.action_time <= paid)]
        paid_sessions += paid is not None
        moves.update(itertools.pairwise(["start", *path, "left" if paid is None else "paid"]))
    out = collections.Counter()
    for (src, _), n in moves.items():
        out[src] += n

    def chance(removed=None) -> float:
        """The chance to end at ``paid``, by following all moves until little is left."""
        at, reached = {"start": 1.0}, 0.0
        while sum(at.values()) > 1e-13:
            new = collections.Counter()
            for (src, dst), n in moves.items():
                if src in at and dst != removed:
                    new[dst] += at[src] * n / out[src]
            reached += new.pop("paid", 0.0)
            new.pop("left", None)
            at = new
        return reached

    got = {r.page_id: r for r in attribution.payment_attribution(odd).collect()}
    assert got.keys() == out.keys() - {"start"} and sum(r.share for r in got.values()) == pytest.approx(1)
    total = chance()
    assert total == pytest.approx(paid_sessions / len(sessions))
    for page in sorted(got)[:12]:
        assert got[page].removal_effect == pytest.approx(1 - chance(page) / total, abs=1e-9)


def test_keyword_products_equal_scoring_every_pair(spark, odd):
    products = tables.read_products(spark, data_dir("odd"))
    extra = spark.createDataFrame([(1, "Ｔｅａ Cup Ⅳ"), (2, "tea-cup"), (3, "İce tea tea"), (4, "!!")], "product_id long, product_name string")
    searches = spark.createDataFrame([(" TEA  cup",), ("tea tea",), ("ⅳ",), ("?",), ("null",), (None,)], "search_keyword string")
    products, actions = products.unionByName(extra), odd.select("search_keyword").unionByName(searches)
    names = {r.product_name: keywords.words_of(r.product_name) for r in products.collect() if r.product_name is not None}
    held = collections.Counter(w for words in names.values() for w in set(words))
    average = sum(map(len, names.values())) / len(names)
    want = {}
    for keyword in {r.search_keyword for r in actions.collect()} - {None, "null"}:
        scores = []
        for name, words in names.items():
            both = set(keywords.words_of(keyword)) & set(words)
            if both:
                score = sum(
                    math.log(1 + (len(names) - held[w] + 0.5) / (held[w] + 0.5))
                    * 2.2 * words.count(w) / (words.count(w) + 0.3 + 0.9 * len(words) / average)
                    for w in both
                )
                scores.append((-round(score, 6), name))
        want |= {(keyword, i): name for i, (_, name) in enumerate(sorted(scores)[:10], start=1)}
    got = {(r.keyword, r.position): r.product_name for r in keywords.keyword_products(actions, products).collect()}
    assert got == want and (" TEA  cup", 1) in got
    assert keywords.keyword_products(actions, products.limit(0)).count() == 0


def test_the_crawler_is_found_and_people_are_not(odd, actions):
    biggest = odd.groupBy("session_id").count().orderBy(F.desc("count")).first()[0]
    found = crawlers.crawler_sessions(odd)
    assert [r.session_id for r in found.collect()] == [biggest]
    assert spark_rows(crawlers.crawler_sessions(odd.repartition(7, "page_id"))) == spark_rows(found)
    assert crawlers.crawler_sessions(odd.where(F.col("session_id") != biggest)).count() == 0
    assert crawlers.crawler_sessions(actions.limit(0)).count() == 0
