"""Document jobs: searches over the people index and the shared document collection, and index updates.

``person_docs`` is the index (one document per ``doc_id``); ``person_changes``
is its change log of ``index``, ``update`` and ``delete`` requests ordered by
``change_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import highlight_terms
from eventflow.operators import documents as idx
from eventflow.operators.search import (
    bm25_match,
    bool_filter,
    has_term,
    match_all,
    phrase_match,
    search_page,
    should_score,
    terms_buckets,
)
from eventflow.session import job_folder
from eventflow.sinks.files import published
from eventflow.sources.tables import read_table

DOC_COLUMNS = ["doc_id", "name", "age", "salary", "team", "address", "hobbies"]


def people(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "person_docs")


def changes(spark: SparkSession, base: str, op: str | None = None) -> DataFrame:
    c = read_table(spark, base, "person_changes")
    return c if op is None else c.where(F.col("op") == op)


_TERMS = r"regexp_extract_all(lower({f}), '[\p{{L}}\p{{Nd}}]+')"


def _bm25_sql(table: str, key: str, field: str, term: str, extra: str = "") -> str:
    terms = _TERMS.format(f=field)
    return f"""
WITH d AS (SELECT {key}{extra}, {terms} AS t, len({terms}) AS dl FROM {table} WHERE {field} IS NOT NULL),
s AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl, count(*) FILTER (WHERE list_contains(t, '{term}')) AS n FROM d),
f AS (SELECT *, len(list_filter(t, lambda x: x = '{term}')) AS tf FROM d)
SELECT {key}{extra}, ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
FROM f, s WHERE tf > 0
"""


def match_search(spark: SparkSession, base: str, query: str = "Smith") -> DataFrame:
    """People whose name holds any query term, scored by BM25."""
    p = people(spark, base)
    scores = bm25_match(p, "doc_id", "name", query)
    return scores.join(p.select("doc_id", "name"), "doc_id").select("doc_id", "name", "score")


MATCH_SEARCH_SQL = _bm25_sql("person_docs", "doc_id", "name", "smith", extra=", name")


def document_search_bm25(spark: SparkSession, base: str, query: str = "license") -> DataFrame:
    """Documents of the shared collection matching the query, scored by BM25."""
    return bm25_match(read_table(spark, base, "documents"), "doc_id", "text", query).select("doc_id", "score")


DOCUMENT_SEARCH_BM25_SQL = _bm25_sql("documents", "doc_id", "text", "license")


def match_all_search(spark: SparkSession, base: str) -> DataFrame:
    """Every document with score 1.0."""
    return match_all(people(spark, base)).select(*DOC_COLUMNS, "score")


MATCH_ALL_SEARCH_SQL = "SELECT *, 1.0::DOUBLE AS score FROM person_docs"


def phrase_search(spark: SparkSession, base: str, phrase: str = "hiking basketball") -> DataFrame:
    """People whose hobbies hold the phrase's terms adjacent and in order."""
    p = people(spark, base)
    return p.where(phrase_match("hobbies", phrase)).select("doc_id", "hobbies")


PHRASE_SEARCH_SQL = f"""
SELECT doc_id, hobbies FROM person_docs
WHERE contains(' ' || array_to_string({_TERMS.format(f='hobbies')}, ' ') || ' ', ' hiking basketball ')
"""


def bool_search(spark: SparkSession, base: str) -> DataFrame:
    """Address holds 'beijing', hobbies do not hold 'swimming', and 19 < age <= 20."""
    p = people(spark, base)
    pred = bool_filter(
        must=[has_term("address", "beijing")],
        must_not=[has_term("hobbies", "swimming")],
        filters=[(F.col("age") > 19) & (F.col("age") <= 20)],
    )
    return p.where(pred).select("doc_id", "name", "age", "address", "hobbies")


BOOL_SEARCH_SQL = f"""
SELECT doc_id, name, age, address, hobbies FROM person_docs
WHERE coalesce(list_contains({_TERMS.format(f='address')}, 'beijing'), false)
  AND NOT coalesce(list_contains({_TERMS.format(f='hobbies')}, 'swimming'), false)
  AND age > 19 AND age <= 20
"""


def optional_clause_search(spark: SparkSession, base: str, city: str = "beijing", ages: tuple[int, ...] = (18, 19, 20)) -> DataFrame:
    """People of a city who do not swim, by relevance of their address; each optional age clause met adds 1.

    The optional clauses exclude nobody.  Relevance is taken over all addresses, not only those found.
    """
    p = people(spark, base)
    pred = bool_filter(must=[has_term("address", city)], must_not=[has_term("hobbies", "swimming")])
    scores = bm25_match(p, "doc_id", "address", city).withColumnRenamed("score", "relevance")
    found = p.where(pred).join(scores, "doc_id")
    score = F.col("relevance") + should_score([F.col("age") == age for age in ages])
    return found.select("doc_id", "name", "age", "address", score.alias("score"))


OPTIONAL_CLAUSE_SEARCH_SQL = f"""
SELECT p.doc_id, p.name, p.age, p.address, s.score + CASE WHEN p.age IN (18, 19, 20) THEN 1.0 ELSE 0.0 END AS score
FROM ({_bm25_sql("person_docs", "doc_id", "address", "beijing")}) s JOIN person_docs p ON p.doc_id = s.doc_id
WHERE NOT coalesce(list_contains({_TERMS.format(f='hobbies')}, 'swimming'), false)
"""


def search_page_query(spark: SparkSession, base: str, term: str = "running", offset: int = 0, size: int = 2) -> DataFrame:
    """First page of people whose hobbies hold ``term``, oldest first, with the term highlighted."""
    p = people(spark, base)
    page = search_page(p, has_term("hobbies", term), [F.desc_nulls_last("age"), F.asc("doc_id")], offset, size)
    return page.select("rank", "doc_id", "age", "name", "address", highlight_terms("hobbies", term).alias("highlight"))


SEARCH_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST, doc_id) AS INTEGER) AS rank, doc_id, age, name, address,
       regexp_replace(hobbies, '(^|[^\\p{{L}}\\p{{Nd}}])([Rr][Uu][Nn][Nn][Ii][Nn][Gg])([^\\p{{L}}\\p{{Nd}}]|$)', '\\1<em>\\2</em>\\3', 'g') AS highlight
FROM person_docs WHERE list_contains({_TERMS.format(f='hobbies')}, 'running')
ORDER BY age DESC NULLS LAST, doc_id LIMIT 2
"""


def terms_agg(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """Document count per age: the ten largest buckets."""
    return terms_buckets(people(spark, base), "age", size).select("rank", "age", "doc_count")


TERMS_AGG_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, age) AS INTEGER) AS rank, age, count(*) AS doc_count
FROM person_docs WHERE age IS NOT NULL GROUP BY age ORDER BY rank LIMIT 10
"""


def terms_avg_agg(spark: SparkSession, base: str, size: int = 10) -> DataFrame:
    """For age >= 35, document count and average salary per team: the ten largest teams."""
    adults = people(spark, base).where(F.col("age") >= 35)
    top = terms_buckets(adults, "team", size, {"avg_salary": F.avg("salary")})
    return top.select("team", "doc_count", "avg_salary")


TERMS_AVG_AGG_SQL = """
SELECT team, count(*) AS doc_count, avg(salary) AS avg_salary
FROM person_docs WHERE age >= 35 AND team IS NOT NULL GROUP BY team ORDER BY doc_count DESC, team LIMIT 10
"""


def document_upsert(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The index after its ``index`` requests (inserts and full replacements), published as a new snapshot."""
    merged = idx.upsert_documents(people(spark, base), changes(spark, base, "index"), "doc_id", "change_seq")
    return published(merged.select(*DOC_COLUMNS), job_folder(spark, "document_upsert", run_id) + "/snapshot")


DOCUMENT_UPSERT_SQL = """
WITH l AS (SELECT * FROM person_changes WHERE op = 'index' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY change_seq DESC) = 1)
SELECT doc_id, name, age, salary, team, address, hobbies FROM person_docs WHERE doc_id NOT IN (SELECT doc_id FROM l)
UNION ALL SELECT doc_id, name, age, salary, team, address, hobbies FROM l
"""


def document_patch(spark: SparkSession, base: str) -> DataFrame:
    """The index after its ``update`` requests: only non-NULL fields change."""
    return idx.patch_documents(people(spark, base), changes(spark, base, "update"), "doc_id", "change_seq").select(*DOC_COLUMNS)


DOCUMENT_PATCH_SQL = """
WITH u AS (SELECT * FROM person_changes WHERE op = 'update'),
p AS (SELECT doc_id,
        arg_max(name, change_seq) FILTER (WHERE name IS NOT NULL) AS name,
        arg_max(age, change_seq) FILTER (WHERE age IS NOT NULL) AS age,
        arg_max(salary, change_seq) FILTER (WHERE salary IS NOT NULL) AS salary,
        arg_max(team, change_seq) FILTER (WHERE team IS NOT NULL) AS team,
        arg_max(address, change_seq) FILTER (WHERE address IS NOT NULL) AS address,
        arg_max(hobbies, change_seq) FILTER (WHERE hobbies IS NOT NULL) AS hobbies
      FROM u GROUP BY doc_id)
SELECT b.doc_id, coalesce(p.name, b.name) AS name, coalesce(p.age, b.age) AS age, coalesce(p.salary, b.salary) AS salary,
       coalesce(p.team, b.team) AS team, coalesce(p.address, b.address) AS address, coalesce(p.hobbies, b.hobbies) AS hobbies
FROM person_docs b LEFT JOIN p ON p.doc_id = b.doc_id
"""


def document_delete(spark: SparkSession, base: str) -> DataFrame:
    """The index without the documents named by ``delete`` requests."""
    return idx.delete_documents(people(spark, base), changes(spark, base, "delete"), "doc_id").select(*DOC_COLUMNS)


DOCUMENT_DELETE_SQL = """
SELECT * FROM person_docs WHERE doc_id NOT IN (SELECT doc_id FROM person_changes WHERE op = 'delete')
"""


def document_get(spark: SparkSession, base: str) -> DataFrame:
    """Every id named in the change log, looked up in the index as stored."""
    return idx.get_documents(people(spark, base), changes(spark, base), "doc_id").select(
        "doc_id", "found", "name", "age", "salary", "team", "address", "hobbies"
    )


DOCUMENT_GET_SQL = """
SELECT r.doc_id, p.doc_id IS NOT NULL AS found, p.name, p.age, p.salary, p.team, p.address, p.hobbies
FROM (SELECT DISTINCT doc_id FROM person_changes) r LEFT JOIN person_docs p ON p.doc_id = r.doc_id
"""


def document_apply_changes(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The index after the whole change log, applied in order and published as a new snapshot."""
    merged = idx.apply_changes(people(spark, base), changes(spark, base), "doc_id", "change_seq")
    return published(merged.select(*DOC_COLUMNS), job_folder(spark, "document_apply_changes", run_id) + "/snapshot")


def document_history(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Every version of every document with the changes that opened and ended it.

    The history is written as a table, and its standing versions are published as the new index snapshot.
    """
    folder = job_folder(spark, "document_history", run_id)
    versions = idx.document_versions(people(spark, base), changes(spark, base), "doc_id", "change_seq")
    history = published(versions.select("doc_id", "from_seq", "to_seq", *DOC_COLUMNS[1:]), folder + "/history")
    published(history.where(F.col("to_seq").isNull()).select(*DOC_COLUMNS), folder + "/snapshot")
    return history


def _carried(field: str) -> str:
    """A field during a version: as set by its last reset, or by the last update after it that gives it."""
    return f"last_value(CASE WHEN op = 'index' OR {field} IS NOT NULL THEN {{'v': {field}}} END IGNORE NULLS) OVER w AS {field}"


DOCUMENT_HISTORY_SQL = f"""
WITH c AS (SELECT DISTINCT change_seq, doc_id, op, {", ".join(DOC_COLUMNS[1:])} FROM person_changes WHERE op IN ('index', 'update', 'delete')),
e AS (SELECT doc_id, NULL::BIGINT AS s, 'index' AS op, {", ".join(DOC_COLUMNS[1:])} FROM person_docs
      UNION ALL SELECT doc_id, change_seq, op, {", ".join(DOC_COLUMNS[1:])} FROM c),
v AS (SELECT doc_id, s, op, lead(s) OVER (PARTITION BY doc_id ORDER BY s NULLS FIRST) AS to_seq,
             last_value(CASE WHEN op <> 'update' THEN op END IGNORE NULLS) OVER w AS reset,
             {", ".join(_carried(f) for f in DOC_COLUMNS[1:])}
      FROM e WINDOW w AS (PARTITION BY doc_id ORDER BY s NULLS FIRST))
SELECT doc_id, s AS from_seq, to_seq, {", ".join(f"{f}.v AS {f}" for f in DOC_COLUMNS[1:])}
FROM v WHERE op <> 'delete' AND reset = 'index'
"""
