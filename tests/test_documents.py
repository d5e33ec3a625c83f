import os
import uuid

import pytest
from pyspark.sql import functions as F

from eventflow.operators.documents import document_versions
from eventflow.plans import documents as dc
from eventflow.session import job_folder
from tests.compare import assert_same

CASES = [
    (dc.match_search, dc.MATCH_SEARCH_SQL),
    (dc.document_search_bm25, dc.DOCUMENT_SEARCH_BM25_SQL),
    (dc.match_all_search, dc.MATCH_ALL_SEARCH_SQL),
    (dc.phrase_search, dc.PHRASE_SEARCH_SQL),
    (dc.bool_search, dc.BOOL_SEARCH_SQL),
    (dc.optional_clause_search, dc.OPTIONAL_CLAUSE_SEARCH_SQL),
    (dc.document_history, dc.DOCUMENT_HISTORY_SQL),
    (dc.search_page_query, dc.SEARCH_PAGE_SQL),
    (dc.terms_agg, dc.TERMS_AGG_SQL),
    (dc.terms_avg_agg, dc.TERMS_AVG_AGG_SQL),
    (dc.document_upsert, dc.DOCUMENT_UPSERT_SQL),
    (dc.document_patch, dc.DOCUMENT_PATCH_SQL),
    (dc.document_delete, dc.DOCUMENT_DELETE_SQL),
    (dc.document_get, dc.DOCUMENT_GET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def apply_model(base_rows, change_rows):
    """Row-by-row model of the change log: dicts keyed by doc_id."""
    fields = ["name", "age", "salary", "team", "address", "hobbies"]
    docs = {r["doc_id"]: {f: r[f] for f in fields} for r in base_rows}
    seen = set()
    for c in sorted(change_rows, key=lambda r: r["change_seq"]):
        if c["change_seq"] in seen:
            continue
        seen.add(c["change_seq"])
        d = c["doc_id"]
        if c["op"] == "index":
            docs[d] = {f: c[f] for f in fields}
        elif c["op"] == "update" and d in docs:
            for f in fields:
                if c[f] is not None:
                    docs[d][f] = c[f]
        elif c["op"] == "delete":
            docs.pop(d, None)
    return sorted((d, *[v[f] for f in fields]) for d, v in docs.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_matches_row_model(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = apply_model(
        [r.asDict() for r in dc.people(spark, base).collect()], [r.asDict() for r in dc.changes(spark, base).collect()]
    )
    got = sorted(tuple(r) for r in dc.document_apply_changes(spark, base).collect())
    assert got == expected


def test_standing_versions_are_the_new_snapshot(spark, sf001):
    run = uuid.uuid4().hex
    history = dc.document_history(spark, sf001, run)
    snapshot = spark.read.parquet(job_folder(spark, "document_history", run) + "/snapshot")
    standing = history.where("to_seq IS NULL").select(*dc.DOC_COLUMNS)
    applied = sorted(map(str, dc.document_apply_changes(spark, sf001).collect()))
    assert sorted(map(str, snapshot.collect())) == sorted(map(str, standing.collect())) == applied


def test_fields_are_carried_forward_and_reset(spark):
    base = spark.createDataFrame([("a", "Ann", 1)], "id string, name string, age int")
    log = [(1, "a", "update", None, 2), (2, "a", "delete", None, None), (3, "a", "update", "Bo", 9), (4, "a", "index", "Cy", None),
           (5, "a", "update", None, 7), (5, "a", "update", None, 7), (6, "b", "delete", None, None), (7, "b", "update", "Di", 3), (8, "a", "noop", "x", 0)]
    changes = spark.createDataFrame(log, "seq long, id string, op string, name string, age int")
    found = sorted(tuple(r)[1:] for r in document_versions(base, changes, "id", "seq").na.fill(0, ["from_seq"]).collect())
    assert found == [(0, 1, "Ann", 1), (1, 2, "Ann", 2), (4, 5, "Cy", None), (5, None, "Cy", 7)]


def test_fixture_aggregations(spark):
    rows = [("1", "Jack", 38, 21000, "a"), ("2", "Smith", 36, 18000, "a"), ("3", "Kon", 29, 17000, "a"),
            ("4", "Mark", 42, 30000, "b"), ("5", "Lin", 37, 28000, "b"), ("6", "Whon", 29, 15000, "b")]
    df = spark.createDataFrame(rows, "doc_id string, name string, age int, salary int, team string")
    from eventflow.operators.search import terms_buckets

    ages = [(r.age, r.doc_count) for r in terms_buckets(df, "age").orderBy("rank").collect()]
    assert ages[0] == (29, 2) and len(ages) == 5
    teams = terms_buckets(df.where(F.col("age") >= 35), "team", metrics={"avg_salary": F.avg("salary")})
    assert sorted((r.team, r.doc_count, r.avg_salary) for r in teams.collect()) == [("a", 2, 19500.0), ("b", 2, 29000.0)]


def test_highlight_keeps_case(spark):
    df = spark.createDataFrame([("RUNNING,Running and runnings running",)], "h string")
    from eventflow.functions.text import highlight_terms

    out = df.select(highlight_terms("h", "running")).first()[0]
    assert out == "<em>RUNNING</em>,<em>Running</em> and runnings <em>running</em>"
