"""Full-text search over a keyed table: match with BM25, phrase, boolean, paging and term buckets.

Terms of a text are its lower-cased runs of Unicode letters and digits.  BM25
follows Robertson and Zaragoza (2009) with ``k1 = 1.2`` and ``b = 0.75``:

    score(d) = sum over query terms t in d of
               idf(t) * f * (k1 + 1) / (f + k1 * (1 - b + b * dl / avgdl))
    idf(t)   = ln(1 + (N - n(t) + 0.5) / (n(t) + 0.5))

with ``N`` the documents that have the field, ``n(t)`` those holding ``t``,
``f`` the count of ``t`` in the document and ``dl`` its term count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.text import search_terms


def bm25_match(df: DataFrame, key: str, field: str, query: str, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Documents whose ``field`` holds any query term, with their BM25 score: ``(key, score)``.

    The text is tokenized once into a small per-document table (key, term
    count, count of each query term), which is checkpointed so the collection
    statistics and the scores are both computed from it instead of from the
    text.  ``N`` and ``avgdl`` are scalar subqueries; the document frequency
    of each query term is a table with one row per query term, broadcast to
    the scoring step.
    """
    query_terms = search_terms(F.lit(query))
    terms = search_terms(field)
    per_doc = (
        df.where(F.col(field).isNotNull())
        .select(
            F.col(key),
            F.size(terms).alias("_dl"),
            F.transform(query_terms, lambda t: F.size(F.filter(terms, lambda x: x == t))).alias("_f"),
        )
        .checkpoint()
    )
    n_docs = per_doc.select(F.count(F.lit(1))).scalar()
    avgdl = per_doc.select(F.avg("_dl")).scalar()
    hits = per_doc.select(key, "_dl", F.posexplode("_f").alias("_qi", "_tf")).where(F.col("_tf") > 0)
    df_t = hits.groupBy("_qi").agg(F.count(F.lit(1)).alias("_with_term"))
    scored = hits.join(F.broadcast(df_t), "_qi")
    idf = F.log(F.lit(1.0) + (n_docs - F.col("_with_term") + F.lit(0.5)) / (F.col("_with_term") + F.lit(0.5)))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / avgdl)
    part = idf * F.col("_tf") * F.lit(k1 + 1.0) / (F.col("_tf") + norm)
    return scored.groupBy(key).agg(F.sum(part).alias("score"))


def match_all(df: DataFrame) -> DataFrame:
    """Every document, each with score 1.0."""
    return df.withColumn("score", F.lit(1.0))


def has_term(field: str | Column, term: str) -> Column:
    """True when the text holds ``term`` (NULL text gives false)."""
    return F.coalesce(F.array_contains(search_terms(field), term), F.lit(False))


def phrase_match(field: str | Column, phrase: str) -> Column:
    """True when the text's terms hold the phrase's terms adjacent and in order."""
    padded = F.concat(F.lit(" "), F.array_join(search_terms(field), " "), F.lit(" "))
    wanted = F.concat(F.lit(" "), F.array_join(search_terms(F.lit(phrase)), " "), F.lit(" "))
    return F.coalesce(F.contains(padded, wanted), F.lit(False))


def bool_filter(must: list[Column] = (), must_not: list[Column] = (), filters: list[Column] = ()) -> Column:
    """Boolean query as one predicate; an unknown clause fails ``must``/``filter`` and passes ``must_not``."""
    cond = F.lit(True)
    for c in list(must) + list(filters):
        cond = cond & F.coalesce(c, F.lit(False))
    for c in must_not:
        cond = cond & ~F.coalesce(c, F.lit(False))
    return cond


def should_score(clauses: list[Column], weight: float = 1.0) -> Column:
    """What optional clauses add to a score: ``weight`` for each one met; an unknown clause adds nothing."""
    total = F.lit(0.0)
    for c in clauses:
        total = total + F.when(c, F.lit(weight)).otherwise(F.lit(0.0))
    return total


def search_page(df: DataFrame, predicate: Column, order: list[Column], offset: int, size: int) -> DataFrame:
    """One page of the matching rows in ``order`` (a top-k, not a full sort), numbered from ``offset + 1``."""
    page = df.where(predicate).orderBy(*order).limit(offset + size)
    ranked = page.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.where(F.col("rank") > offset)


def terms_buckets(df: DataFrame, field: str, size: int = 10, metrics: dict[str, Column] | None = None) -> DataFrame:
    """Document count per non-NULL value of ``field``: the ``size`` largest buckets, ties by value.

    ``metrics`` adds aggregates per bucket.  Only ``size`` rows reach the
    final ranking step.
    """
    aggs = [F.count(F.lit(1)).alias("doc_count")] + [c.alias(n) for n, c in (metrics or {}).items()]
    buckets = df.where(F.col(field).isNotNull()).groupBy(field).agg(*aggs)
    order = [F.desc("doc_count"), F.asc(field)]
    top = buckets.orderBy(*order).limit(size)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
