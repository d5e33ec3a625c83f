import os

import pytest

from eventflow.plans import countries, relational, visits
from tests.compare import assert_same

CASES = [
    (visits.web_visit_counts, visits.WEB_VISIT_COUNTS_SQL),
    (visits.web_visit_changelog, visits.WEB_VISIT_CHANGELOG_SQL),
    (countries.country_lookup, countries.COUNTRY_LOOKUP_SQL),
    (countries.country_lookup_keyed, countries.COUNTRY_LOOKUP_KEYED_SQL),
    (relational.customer_order_join, relational.CUSTOMER_ORDER_JOIN_SQL),
    (relational.project_columns, relational.PROJECT_COLUMNS_SQL),
    (relational.countdown_iterate, relational.COUNTDOWN_ITERATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_changelog_fixture(spark):
    from eventflow.operators.running import retract_changelog
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "Chrome", "/a"), (2, "IE", "/b"), (3, "Chrome", "/c")], "seq long, browser string, page_url string")
    got = sorted(tuple(r) for r in retract_changelog(df, "browser", F.col("page_url").isNotNull(), ["seq"]).collect())
    assert got == sorted([(True, "Chrome", 1), (True, "IE", 1), (False, "Chrome", 1), (True, "Chrome", 2)])


def test_as_of_fixture(spark):
    import datetime as dt

    from eventflow.operators.joins import as_of_lookup

    t = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    facts = spark.createDataFrame([(1, "CN", t(1)), (3, "CN", t(3)), (5, "CN", t(5))], "seq long, code string, arrival timestamp")
    updates = spark.createDataFrame([(2, "CN", "China", t(2)), (4, "CN", "PRC", t(4))], "seq long, code string, name string, arrival timestamp")
    got = sorted((r.seq, r.name) for r in as_of_lookup(facts, updates, "code", "code", "arrival", ["arrival", "seq"], "name").collect())
    assert got == [(3, "China"), (5, "PRC")]


def test_as_of_lookup_matches_model(spark):
    import random

    from eventflow.operators.joins import as_of_lookup

    rng = random.Random(4)
    pick = lambda values, p=0.1: None if rng.random() < p else rng.choice(values)
    # one key has most rows; times tie, also between facts and updates
    facts = [(i, pick("aaaab"), pick(range(40))) for i in range(300)]
    updates = [(i, pick("aaaac"), pick("xyz"), pick(range(40))) for i in range(120)]
    want = []
    for i, code, t in facts:
        before = [(ut, u, name) for u, key, name, ut in updates if None not in (code, t, ut) and key == code and ut < t]
        if before:
            want.append((i, max(before, key=lambda x: x[:2])[2]))
    got = as_of_lookup(
        spark.createDataFrame(facts, "id int, code string, t int"), spark.createDataFrame(updates, "seq int, code string, name string, at int"),
        "code", "code", "t", ["at", "seq"], "name",
    )
    assert got.columns == ["id", "code", "t", "name"]
    assert sorted((r.id, r.name) for r in got.collect()) == want
