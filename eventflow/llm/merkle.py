"""Merkle manifest of a table: one digest that vouches for every row, and a short proof for each.

Rows are leaves of one tree per group.  In a tree 16 consecutive nodes at a time are hashed
into one until a single node, the group's subroot, remains; the subroots give the root
in the same way.  Each level is a pivot: conditional aggregates spread the children of a
parent into one column per slot.  All columns joined give the parent's digest, and
without a child's own slot they are its siblings.  Proofs are then handed down from the
root, parent by parent, so no step handles more than 16 nodes at once, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import stored

FANOUT = 16
SLOTS = [f"slot{k}" for k in range(FANOUT)]
PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length before it, so that no two rows read alike."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Number the nodes of each tree from 0 as ``at``, and add ``size``, how many there are.

    The nodes are sorted over all tasks and then counted by task, so a large tree is spread out.
    """
    by = ["tree", *order]
    nodes = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("line", F.monotonically_increasing_id()), "merkle-order")
    part = F.shiftright("line", 33)
    parts = nodes.groupBy("tree", part.alias("part")).agg(F.min("line").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    found = nodes.withColumn("part", part).join(parts, ["tree", "part"])
    return found.withColumn("at", F.col("line") + F.col("shift")).drop("line", "part", "shift")


def _grown(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level from the leaves up, and the last node of each tree with the level it stands on."""
    levels, tops = [], []
    now = nodes.select("tree", "at", "size", "digest")
    most = now.agg(F.max("size")).first()[0] or 0
    while True:
        tops.append(now.filter("size = 1").select("tree", "digest", F.lit(len(levels)).alias("level")))
        if most <= 1:
            break
        slots = [F.max(F.when(F.col("at") % FANOUT == k, F.col("digest"))).alias(slot) for k, slot in enumerate(SLOTS)]
        runs = now.filter("size > 1").groupBy("tree", F.floor(F.col("at") / FANOUT).alias("run"))
        runs = runs.agg(F.ceil(F.max("size") / FANOUT).alias("size"), *slots)
        levels.append(stored(runs.withColumn("digest", F.sha2(F.concat_ws("", *SLOTS), 256)), "merkle-level"))
        now, most = levels[-1].withColumnRenamed("run", "at"), -(-most // FANOUT)
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return levels, found


def _proved(nodes: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Hand ``proof`` and ``crown`` down from the ``tops`` (tree, level, proof, crown) to the nodes at the bottom."""
    above = None
    for level in range(len(levels), -1, -1):
        # nodes of this level find their parent's run here, or the top of their tree if they are it
        none = [F.lit(None).cast("string").alias(slot) for slot in SLOTS]
        parents = tops.filter(F.col("level") == level).select("tree", F.lit(0).cast("long").alias("up"), "proof", "crown", F.lit(True).alias("top"), *none)
        if above is not None:
            parents = parents.unionByName(above.select("tree", F.col("run").alias("up"), "proof", "crown", F.lit(False).alias("top"), *SLOTS))
        children = nodes if level == 0 else levels[level - 1].withColumnRenamed("run", "at").withColumnsRenamed({s: "own_" + s for s in SLOTS})
        own = F.col("at") % FANOUT
        before = F.concat_ws("", *[F.when(own > k, F.col(slot)) for k, slot in enumerate(SLOTS)])
        after = F.concat_ws("", *[F.when(own < k, F.col(slot)) for k, slot in enumerate(SLOTS)])
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        found = children.withColumn("up", F.floor(F.col("at") / FANOUT)).join(parents, ["tree", "up"])
        found = found.withColumn("proof", F.when(F.col("top"), F.col("proof")).otherwise(F.concat(step, "proof")))
        above = found.drop("up", "top", *SLOTS).withColumnsRenamed({"at": "run"} | {"own_" + s: s for s in SLOTS})
    return above


def with_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Build the manifest of ``rows`` and add to each its ``subroot``, the ``root`` and its ``proof``.

    ``digest`` names the column with a row's own digest.  A tree's rows are ordered by ``order``,
    null first, and rows equal in it by their digest; groups are ordered by their text, null
    first.  A proof lists for each level the digests before and after the row's own node,
    joined; a row alone in the table has an empty one.  Repeated rows are leaves of their own.
    Columns that already have one of the three names are replaced.  An empty table gives an empty one.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("key"), F.col(digest).alias("digest")), ["key", "digest"])
    levels, subroots = _grown(leaves)
    forest = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("level").alias("height"), "digest")
    forest = _placed(forest, ["group"])
    upper, root = _grown(forest)
    root = root.select("tree", "level", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("crown"))
    crown = F.struct(F.col("digest").alias("subroot"), F.col("crown").alias("root"))
    tops = _proved(forest, upper, root).select(F.col("group").alias("tree"), F.col("height").alias("level"), "proof", crown.alias("crown"))
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    return _proved(leaves, levels, stored(tops, "merkle-tops")).select(*kept, "crown.subroot", "crown.root", "proof")


def proof_text(proof: str = "proof") -> Column:
    """All siblings of a proof, joined level by level."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")


def folded(digest: Column, proof: str = "proof") -> Column:
    """The root that follows from a row's digest and its proof: the manifest's own one only if the row is unchanged."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))
