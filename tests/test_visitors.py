import os
import random

import pytest
from pyspark.sql import functions as F

from eventflow.plans import visitors as vs
from tests.compare import assert_same

CASES = [
    (vs.hourly_visitors, vs.HOURLY_VISITORS_SQL),
    (vs.purchase_funnel, vs.PURCHASE_FUNNEL_SQL),
    (vs.also_viewed_items, vs.ALSO_VIEWED_ITEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_an_active_user_is_split_without_losing_pairs(spark, monkeypatch):
    rows = [(u, i, t) for u, n in ((1, 60), (2, 7)) for i, t in ((k * 7 % 40, k * 397) for k in range(n))]
    views = spark.createDataFrame(rows, "user_id long, item_id long, ts long")
    expected = {}
    for u, i, t in rows:
        for v, j, s in rows:
            if u == v and i < j and abs(t - s) <= 3600:
                expected.setdefault((i, j), set()).add(u)
    for size in (500, 2):
        monkeypatch.setattr(vs, "SPLIT_ITEMS", size)
        found = {(r.low, r.high): r.users for r in vs.viewed_together(views).collect()}
        assert found == {pair: len(users) for pair, users in expected.items()}


def test_ranks_with_very_active_users_are_exact(spark, monkeypatch, scratch):
    draw = random.Random(3)
    rows = [(u, draw.randrange(60), draw.randrange(3 * 3600)) for u, n in ((1, 150), (2, 120), (3, 9), (4, 9), (5, 4)) for _ in range(n)]
    views = spark.createDataFrame(rows, "user_id long, item_id long, ts long")
    expected = {}
    for u, i, t in rows:
        for v, j, s in rows:
            if u == v and i != j and abs(t - s) <= 600:
                expected.setdefault(i, {}).setdefault(j, set()).add(u)
    first = {i: sorted((-len(users), j) for j, users in others.items())[:5] for i, others in expected.items()}
    for size, users in ((10**6, None), (500, None), (500, [1, 3, 4, 5])):
        monkeypatch.setattr(vs, "BUSY_PAIRS", size)
        if users:  # one very active user alone
            first = {}
            for i, others in expected.items():
                left = sorted((-len(who & set(users)), j) for j, who in others.items() if who & set(users))
                first |= {i: left[:5]} if left else {}
            views = views.where(F.col("user_id").isin(users))
        found = {}
        for r in vs.ranked_links(views, f"{scratch}/{size}-{users is None}", within=600).collect():
            found.setdefault(r.item_id, []).append((-r.users, r.other_item))
        assert {i: sorted(others)[:5] for i, others in found.items()} == first


def test_few_pairs_are_listed_for_a_very_active_user(spark, monkeypatch, scratch):
    monkeypatch.setattr(vs, "BUSY_PAIRS", 1000)
    views = spark.range(2000).selectExpr("1L AS user_id", "id * 7919 % 2000 AS item_id", "id AS ts")
    assert vs.ranked_links(views, scratch).count() <= 2 * 5 * 2000  # of four million


def test_items_are_counted_only_for_users_who_may_be_very_active(spark, monkeypatch, scratch):
    counted, spans = [], vs.item_spans
    monkeypatch.setattr(vs, "item_spans", lambda views, *more: counted.append(views) or spans(views, *more))
    monkeypatch.setattr(vs, "BUSY_PAIRS", 100)
    rows = [(1, k, k) for k in range(11)] + [(2, k % 2, k) for k in range(30)] + [(3, k, k) for k in range(10)] + [(None, k, k) for k in range(30)]
    links = vs.ranked_links(spark.createDataFrame(rows, "user_id long, item_id long, ts long"), scratch)
    assert {r.user_id for r in counted[0].select("user_id").distinct().collect()} == {1, 2}
    assert [r.user_id for r in spark.read.parquet(scratch + "/busy-users").collect()] == [1]
    assert {(r.item_id, r.other_item): r.users for r in links.collect()}[0, 1] == 3


def test_each_step_of_the_funnel_counts_only_after_the_one_before(spark):
    viewed = spark.createDataFrame([(1, None, 10), (2, 5, 10)], "user_id long, category_id int, ts long")
    carts = spark.createDataFrame([(1, None, 9), (1, None, 10), (1, None, 30), (2, 5, 9), (2, None, 20)], viewed.schema)
    assert [tuple(r) for r in vs.first_after(viewed, carts, ["user_id", "category_id"], "ts").collect()] == [(1, None, 10)]
