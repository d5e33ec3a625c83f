"""Near-duplicate documents by Order MinHash.

A text is its sequence of five-word shingles, each labelled with how often it occurred
before.  Each sketch samples the labelled shingles with the smallest values under a
hash function of its own and keeps them in the order of the text, so that sketches agree
for texts that differ by few edits, not merely for texts with the same words.  Texts that
share a sketch are compared by a banded alignment of their shingles, first with the text that
meets most others, and what is similar enough is joined into classes.  Equal texts are merged
first and take no part in any of this beyond their first copy.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.arrays import mix, shingles, slices, texts, words
from eventflow.llm.buckets import alike_classes, marks
from eventflow.llm.tables import read_corpus, stored

SHINGLE, SKETCHES = 5, 16
SIMILARITY = 0.8  # shingles in common, in order, of all shingles of either text
MARK = 16  # 64-bit values; enough to tell apart texts of up to some 2000 words
GROUP_TEXTS = 500  # texts compared with a leader in one task at most

_LAST = np.uint64(2**64 - 1)


def labelled(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Make the repeated shingles of a text distinct: the n-th copy of one gets a value of its own."""
    keys = hashes ^ mix(doc.astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    repeated = np.flatnonzero(np.isin(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    if not len(repeated):
        return hashes
    order = repeated[np.argsort(keys[repeated], kind="stable")]
    new = np.r_[True, keys[order][1:] != keys[order][:-1]]
    place = np.arange(len(order))
    earlier = place - np.maximum.accumulate(np.where(new, place, 0))
    out = hashes.copy()
    out[order] = np.where(earlier > 0, mix(hashes[order] + earlier.astype(np.uint64)), hashes[order])
    return out


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of all texts, where each text's start, and the texts' numbers of words."""
    hashes, at = words(*texts(column))
    found, starts = shingles(hashes, at, SHINGLE)
    return labelled(found, np.repeat(np.arange(len(column)), np.diff(starts))), starts, np.diff(at)


def sketch(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of sketches for each text; every text has one shingle at least.

    Each holds the two smallest shingles in the order of the text, or the only one.
    """
    counts, out = np.diff(at), np.empty((len(at) - 1, SKETCHES), dtype=np.uint64)
    doc = np.repeat(np.arange(len(counts)), counts)
    for k in range(SKETCHES):
        seed = mix(np.array([2 * k + 1, 2 * k + 2], dtype=np.uint64))
        values, places = (hashes ^ seed[0]) * (seed[1] | np.uint64(1)), []
        for _ in range(2):
            least = np.minimum.reduceat(values, at[:-1])
            found = np.flatnonzero(values == np.repeat(least, counts))[::-1]
            place = np.zeros(len(counts), dtype=np.int64)
            place[doc[found]] = found  # the first of equal values
            places.append(place)
            values[place] = _LAST
        first, second = np.minimum(*places), np.maximum(*places)
        out[:, k] = mix(hashes[first] * np.uint64(3) + mix(hashes[second] + np.uint64(k)))
    return out


def aligned(a: np.ndarray, b: np.ndarray) -> float:
    """Shingles that two texts share in the same order, as a part of all their shingles.

    Only pairs within the band that similar texts can't leave are looked at.
    """
    order = np.argsort(a)
    at = np.minimum(np.searchsorted(a, b, sorter=order), len(a) - 1)
    there = order[at]
    band = (1 - SIMILARITY) * (len(a) + len(b)) / (1 + SIMILARITY) + 1
    chain = there[(a[there] == b) & (np.abs(there - np.arange(len(b))) <= band)]
    common = len(chain)
    if common / (len(a) + len(b) - common) >= SIMILARITY and (np.diff(chain) <= 0).any():
        tails: list[int] = []  # the longest rising part, by the smallest end of each length
        for x in chain.tolist():
            k = bisect_left(tails, x)
            tails[k : k + 1] = [x]
        common = len(tails)
    return common / (len(a) + len(b) - common)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; equal for equal texts, null and empty alike."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def sketched(distinct: DataFrame) -> DataFrame:
    """Key, number of words, sketches and mark of each text that has a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, at, n_words = text_shingles(batch.column("text"))
            own = np.flatnonzero(n_words)
            if len(own):
                found = sketch(hashes, np.r_[at[:-1][own], at[-1]]).view(np.int64)
                mark = marks(mix(hashes), np.repeat(np.arange(len(own)), np.diff(at)[own]), len(own), MARK)
                lists = (pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * n), pa.array(x)) for n, x in ((SKETCHES, found.reshape(-1)), (MARK, mark)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(pa.array(own)), pa.array(n_words[own]), *lists],
                    ["key", "n_words", "sketches", "mark"],
                )

    return distinct.select("key", "text").mapInArrow(run, "key binary, n_words long, sketches array<long>, mark array<long>")


def meetings(sketches: DataFrame) -> DataFrame:
    """Different texts that share a sketch and may be similar by length: (bucket, node, leader, entered).

    The leader of a bucket is the text that meets most others in all of its buckets.  Of an original and
    its edited copies that is the original, which the copies are more like than one another.
    """
    size = F.floor(F.log("n_words") / math.log(1 / SIMILARITY))  # similar texts are at most one class apart
    buckets = sketches.select("key", size.alias("size"), F.posexplode("sketches").alias("k", "sketch"))
    buckets = buckets.select("key", F.explode(F.array(*(F.xxhash64("k", "sketch", F.col("size") + d) for d in (0, 1)))).alias("bucket"))
    shared = stored(buckets.join(buckets.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1"), "bucket"), "near-duplicate-buckets")
    meets = shared.groupBy("key").agg(F.sum("n").alias("meets"))
    leaders = shared.join(meets, "key").groupBy("bucket").agg(F.max(F.struct("meets", "key")).alias("x")).select("bucket", F.col("x.key").alias("leader"))
    return shared.join(leaders, "bucket").filter("key <> leader").select("bucket", F.col("key").alias("node"), "leader", F.lit(True).alias("entered"))


def most_different(a: Column, b: Column) -> Column:
    """How many shingles at most are in one only of two similar texts of ``a`` and ``b`` words."""
    return (F.greatest(a - SHINGLE + 1, F.lit(1)) + F.greatest(b - SHINGLE + 1, F.lit(1))) * ((1 - SIMILARITY) / (1 + SIMILARITY)) + 1e-6


def verified(pairs: DataFrame, keyed: DataFrame, first: DataFrame) -> DataFrame:
    """Those pairs (key, leader) whose texts align, as a and b.

    ``keyed`` has the texts by key and doc_id, ``first`` the one row of each key to take them from.

    A text is sent once for each of its leaders.  The texts of a popular leader are dealt out
    to several tasks, each with a copy of the leader's own.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / GROUP_TEXTS).cast("int").alias("parts"))
    members = pairs.join(parts, "leader").select("key", "leader", F.pmod(F.xxhash64("key"), "parts").cast("int").alias("part"), F.lit(False).alias("leads"))
    heads = parts.select(F.col("leader").alias("key"), "leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("leads"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, head = None, None
        for batch in slices(batches, "text"):
            hashes, at, _ = text_shingles(batch.column("text"))
            found = []
            for k, (leader, part, leads) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("leader", "part", "leads")), strict=True)):
                own = hashes[at[k] : at[k + 1]]
                if leads:
                    group, head = (leader, part), own.copy()
                elif (leader, part) == group and aligned(head, own) >= SIMILARITY:
                    found.append(k)
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(found, pa.int64())) for c in ("key", "leader")], ["a", "b"])

    wanted = members.unionByName(heads).join(first, "key").withColumnRenamed("key", "_key")
    rows = keyed.join(wanted, (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
    rows = rows.select("key", "text", "leader", "part", "leads")
    ordered = rows.repartition("leader", "part").sortWithinPartitions("leader", "part", F.desc("leads"))
    return ordered.mapInArrow(run, "a binary, b binary")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every row: doc_id, class_id (the smallest doc_id of the class) and n_texts, its different texts.

    ``docs`` has doc_id and text; other columns are ignored.  Equal texts are one class, null
    counting as empty; texts without words are like no others.  Repeated rows appear as often
    as they occur.  A class whose doc_ids are all null has a null class_id.
    """
    keyed = docs.select("doc_id", text_key(F.col("text")).alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    copies = stored(keyed.select("doc_id", "key"), "near-duplicate-keys")
    first = stored(copies.groupBy("key").agg(F.min("doc_id").alias("first_id")), "near-duplicate-texts")
    sketches = stored(sketched(keyed).dropDuplicates(["key"]), "near-duplicate-sketches")
    met = stored(meetings(sketches), "near-duplicate-meetings")
    meeting = first.join(met.select(F.col("node").alias("key")).union(met.select("leader")).distinct(), "key").select(F.col("key").alias("_key"), "first_id")
    own = keyed.join(meeting, (F.col("key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))).select(*keyed.columns)
    compared = stored(own, "near-duplicate-compared")  # so that all texts are sent only once
    marked = sketches.select(F.col("key").alias("node"), F.col("n_words").alias("n"), "mark")
    roots = alike_classes(met, marked, MARK, most_different, lambda pairs: verified(pairs.withColumnRenamed("node", "key"), compared, first))
    named = first.join(roots, first["key"] == roots["node"], "left").select("key", "first_id", F.coalesce("root", "key").alias("root"))
    classes = named.groupBy("root").agg(F.min("first_id").alias("class_id"), F.count("*").alias("n_texts"))
    return copies.join(named.join(classes, "root").select("key", "class_id", "n_texts"), "key").select("doc_id", "class_id", "n_texts")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id names their class, with all columns.

    Of rows equal in doc_id and text one stays.  Texts without any doc_id are merged only if equal.
    """
    heads = near_duplicate_classes(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("_id")).distinct()
    kept = docs.join(heads, docs["doc_id"].eqNullSafe(heads["_id"]), "left_semi")
    return kept.withColumn("_key", text_key(F.col("text"))).dropDuplicates(["doc_id", "_key"]).drop("_key")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus."""
    return near_duplicate_classes(read_corpus(spark, base, "documents"))
