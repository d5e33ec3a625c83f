"""Keyed document index operations as set operations on snapshots.

Each operation takes the current snapshot and a batch of requests and
returns the next snapshot.  Requests are ordered by a sequence column;
exact re-deliveries (same sequence number) apply once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import keyed_scan


def _fields(base: DataFrame, key: str) -> list[str]:
    return [c for c in base.columns if c != key]


def upsert_documents(base: DataFrame, requests: DataFrame, key: str, order: str) -> DataFrame:
    """Insert or fully replace documents: the latest request per key wins, NULL fields included."""
    fields = _fields(base, key)
    latest = requests.groupBy(key).agg(F.max_by(F.struct(*fields), F.col(order)).alias("_doc")).select(key, "_doc.*")
    kept = base.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(key, *fields))


def _last_non_null(fields: list[str], order: str) -> list:
    return [F.max(F.when(F.col(f).isNotNull(), F.struct(F.col(order).alias("o"), F.col(f).alias("v")))).alias(f) for f in fields]


def patch_documents(base: DataFrame, patches: DataFrame, key: str, order: str) -> DataFrame:
    """Apply partial updates in order: each non-NULL patch field overwrites; unknown keys are ignored."""
    fields = _fields(base, key)
    latest = patches.groupBy(key).agg(*_last_non_null(fields, order))
    joined = base.join(latest.select(key, *[F.col(f).alias("_p_" + f) for f in fields]), key, "left")
    return joined.select(key, *[F.coalesce(F.col("_p_" + f + ".v"), F.col(f)).alias(f) for f in fields])


def delete_documents(base: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Remove the documents whose key is listed in ``ids``."""
    return base.join(ids.select(key), key, "left_anti")


def get_documents(base: DataFrame, ids: DataFrame, key: str, found: str = "found") -> DataFrame:
    """Bulk fetch: one row per distinct requested key, with ``found`` and the fields (NULL if missing)."""
    fields = _fields(base, key)
    wanted = ids.select(key).distinct()
    hit = base.select(key, F.lit(True).alias("_hit"), *fields)
    joined = wanted.join(hit, key, "left")
    return joined.select(key, F.coalesce(F.col("_hit"), F.lit(False)).alias(found), *fields)


def apply_changes(base: DataFrame, changes: DataFrame, key: str, order: str, op: str = "op") -> DataFrame:
    """Apply a change log of ``index``, ``update`` and ``delete`` requests in order.

    Per key, the last ``index`` or ``delete`` is a reset: after an index the
    document is the request's fields, after a delete it is absent.  Updates
    after the reset (or all updates, without one) overwrite the non-NULL
    fields of a present document and do nothing to an absent one.  Every step
    is a grouped aggregate or a join on the key.
    """
    fields = _fields(base, key)
    resets = (
        changes.where(F.col(op).isin("index", "delete"))
        .groupBy(key)
        .agg(F.max_by(F.struct(F.col(order).alias("_ro"), F.col(op).alias("_rop"), *fields), F.col(order)).alias("_r"))
        .select(key, "_r._ro", "_r._rop", *[F.col("_r." + f).alias("_i_" + f) for f in fields])
    )
    updates = changes.where(F.col(op) == "update").join(resets.select(key, "_ro"), key, "left")
    after = updates.where(F.col("_ro").isNull() | (F.col(order) > F.col("_ro")))
    patches = after.groupBy(key).agg(*_last_non_null(fields, order)).select(
        key, *[F.col(f).alias("_p_" + f) for f in fields]
    )
    state = base.select(key, F.lit(True).alias("_in_base"), *[F.col(f).alias("_b_" + f) for f in fields])
    merged = state.join(resets, key, "full").join(patches, key, "left")
    present = F.when(F.col("_rop") == "index", True).when(F.col("_rop") == "delete", False).otherwise(
        F.coalesce(F.col("_in_base"), F.lit(False))
    )
    start = {f: F.when(F.col("_rop") == "index", F.col("_i_" + f)).otherwise(F.col("_b_" + f)) for f in fields}
    return merged.where(present).select(key, *[F.coalesce(F.col("_p_" + f + ".v"), start[f]).alias(f) for f in fields])


def document_versions(base: DataFrame, changes: DataFrame, key: str, order: str, op: str = "op") -> DataFrame:
    """Every version of every document: ``key``, ``from_seq``, ``to_seq`` and the fields during it.

    An ``index`` request opens a version with its own fields, and so does an ``update`` of a present
    document, with the fields it leaves out carried forward.  The next request for the document ends it.
    A row of ``base`` is its document's first version, with a NULL ``from_seq``; a version that still
    stands has a NULL ``to_seq``.  Each field is the latest value set so far: a running maximum by
    order, so a document with very many changes is spread over tasks like any other.
    """
    fields = _fields(base, key)
    log = changes.where(F.col(op).isin("index", "update", "delete")).dropDuplicates([order])
    log = log.select(key, F.col(order).alias("_at"), F.col(op).alias("_op"), *fields)
    # a stored document stands before all requests
    rows = base.select(key, F.lit(-(2**63)).cast("bigint").alias("_at"), F.lit("index").alias("_op"), *fields).unionByName(log)
    is_set = {f: (F.col("_op") == "index") | ((F.col("_op") == "update") & F.col(f).isNotNull()) for f in fields}
    latest = {"_set_" + f: F.when(is_set[f], F.struct("_at", F.col(f).alias("value"))) for f in fields}
    latest["_reset"] = F.when(F.col("_op") != "update", F.struct("_at", "_op"))
    seen = keyed_scan(rows.withColumn("_back", -(F.col("_at") + 1)), [key], ["_at"], maxes=latest)
    seen = keyed_scan(seen.select(key, "_at", "_back", "_op", *latest), [key], ["_back"], previous={"to_seq": F.col("_at")})
    opened = (F.col("_op") != "delete") & (F.col("_reset._op") == "index")
    start = F.when(F.col("_at") > -(2**63), F.col("_at")).alias("from_seq")
    return seen.where(opened).select(key, start, "to_seq", *[F.col(f"_set_{f}.value").alias(f) for f in fields])
