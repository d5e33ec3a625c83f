"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the copies the mix should take of it.  Among all rates that
give each source its target of words, the operator picks those of highest entropy that
favour longer documents slightly: ``most / (1 + exp(-(tilt + slope * x)))``, where x is
the document's size class relative to its source's mean and the tilt is the source's one
unknown in the convex dual.  The dual needs only the words per source and size class, so
Newton steps run on these small rows, all sources at once.  Rates then become whole
copies: in small groups, longest documents first, each document takes the copies that keep
the group's words closest to what its rates ask for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import NOT_SPACE, read_corpus, stored

GROUP_ROWS = 20_000  # documents whose copies are chosen together
SLOPE = 0.1  # how much more often a document of the next size class is taken


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add target words to a table of source and source_size.

    ``share`` of all words is dealt by weight; sources in the order of their code points,
    null last, take ``weights`` in turn.  None gets over ``most`` times its own size: the
    excess is dealt again among the others until all fit (if all are full, it is left over).
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)  # a row per source
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)
    table = stored(sizes.withColumn("weight", weight), "mixing-sources")
    cap = F.col("source_size") * float(most)
    level = -1.0  # words for a unit of weight
    while True:  # each pass fills one more source at least, or is the last
        full = cap <= F.col("weight") * level
        r = table.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("open"),
        ).first()
        if not r["open"] or (found := (r["all"] * share - r["held"]) / r["open"]) <= level:
            break
        level = found
    return table.withColumn("target", F.least(cap, F.col("weight") * max(level, 0.0))).drop("weight")


def size_class(size: Column, mean: Column) -> Column:
    """0 to 31, one more for about every 19 percent of size, 16 at the mean."""
    return F.greatest(F.lit(0), F.least(F.lit(31), F.floor(16 + 4 * F.log2(F.greatest(size, F.lit(1)) / F.greatest(mean, F.lit(1.0)))))).cast("int")


def newton(words: np.ndarray, target: np.ndarray, most: float, steps: int = 60) -> np.ndarray:
    """The tilt of each row of ``words`` (per size class) at which its rates give ``target`` words."""
    x, tilt = SLOPE * (np.arange(words.shape[1]) - 16), np.zeros(len(words))
    for _ in range(steps):
        rate = most / (1 + np.exp(-(tilt[:, None] + x)))
        slope = (words * rate * (1 - rate / most)).sum(axis=1)
        change = (target - (words * rate).sum(axis=1)) / np.maximum(slope, 1e-9)
        tilt = np.clip(tilt + np.clip(change, -2, 2), -40, 40)  # a target at its ceiling has no finite tilt
    return tilt


def tilts(sized: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """Source, source_size, target, mean, groups and tilt; one row per source."""
    classes = (
        sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .groupBy("source", size_class(F.col("size"), F.col("mean")).alias("class"))
        .agg(F.sum("size").cast("double").alias("words"))
        .groupBy("source").agg(F.map_from_entries(F.collect_list(F.struct("class", "words"))).alias("words"))  # 32 at most
    )
    rows = classes.join(targets, classes["source"].eqNullSafe(targets["source"])).drop(classes["source"])
    rows = rows.withColumn("words", F.transform(F.sequence(F.lit(0), F.lit(31)), lambda c: F.coalesce(F.col("words")[c], F.lit(0.0))))

    def solve(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                part["tilt"] = newton(np.stack(part["words"].to_numpy()), part["target"].to_numpy(), most)
                yield part.drop(columns="words")

    return rows.select("source", "source_size", "target", "mean", "groups", "words").mapInPandas(
        solve, "source string, source_size long, target double, mean double, groups int, tilt double"
    )


def mixed(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, rate and copies.

    ``docs`` has doc_id, text and source; other columns are ignored.  A null text has no
    words and is taken once, which adds nothing; null is a source of its own; repeated rows
    count, and are taken, each for itself.  No document is taken over ``most`` times.  Equal
    input gives equal copies.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(NOT_SPACE + "+")).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "mixing-sizes")
    sources = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.avg("size").alias("mean"), F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias("groups")
    )
    solved = stored(tilts(sized, source_targets(sources, weights, share, most), most), "mixing-tilts")
    x = size_class(F.col("size"), F.col("mean")) - 16
    rated = (
        sized.join(solved, sized["source"].eqNullSafe(solved["source"])).drop(solved["source"])
        .withColumn("rate", F.lit(float(most)) / (1 + F.exp(-(F.col("tilt") + SLOPE * x))))
        .withColumn("group", F.pmod(F.xxhash64("doc_id", "size"), "groups"))
    )
    columns = ["doc_id", "source", "size", "source_size", "target", "rate"]

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable")
        missing, copies = 0.0, []
        for size, rate in zip(group["size"].tolist(), group["rate"].tolist(), strict=True):
            missing += size * rate
            n = min(most, max(0, round(missing / size))) if size else 1
            missing -= n * size
            copies.append(n)
        return group[columns].assign(copies=copies)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rated.select(columns).schema)
    return rated.groupBy("source", "group").applyInPandas(choose, f"{kinds}, copies int")


def repeated_by_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with all columns.

    Rows with the same doc_id are all taken as often as the one taken most.
    """
    copies = mixed(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")).filter("_copies > 0")
    rows = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The words that the mix takes from each document of the corpus."""
    found = mixed(read_corpus(spark, base, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")
