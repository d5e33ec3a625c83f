"""Document fingerprints by one-permutation MinHash.

All word shingles of a text are hashed once.  The top bits of a hash choose a bin and
each bin keeps its smallest value.  Empty bins borrow from a filled one: each tries the
bins in an order of its own until it meets one with a value, so two texts borrow alike
exactly as often as they are alike.  Only the low bits of each bin are kept, packed; the
share of equal bins is corrected for bits that agree by chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from eventflow.llm.arrays import mix, shingles, slices, texts, words
from eventflow.llm.tables import read_corpus
from eventflow.session import shuffle_partitions

BINS, BITS, SHINGLE = 256, 8, 5
_EMPTY = np.uint64(2**64 - 1)


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill empty bins of each row from filled ones; rows without any value stay empty."""
    filled = bins != _EMPTY
    row, at = np.nonzero(~filled & filled.any(axis=1)[:, None])
    out, attempt = bins.copy(), 0
    while len(row):
        attempt += 1
        source = (mix(at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(attempt)) % np.uint64(bins.shape[1])).astype(np.int64)
        found = filled[row, source]
        out[row[found], at[found]] = bins[row[found], source[found]]
        row, at = row[~found], at[~found]
    return out


def fingerprints(column: pa.Array) -> np.ndarray:
    """A row of one-byte bins per text; texts without words have zeros, as no other text has but by chance."""
    data, at = texts(column)
    hashes, at = shingles(*words(data, at), SHINGLE)
    bins = np.full((len(column), BINS), _EMPTY)
    doc = np.repeat(np.arange(len(column)), np.diff(at))
    shift = np.uint64(64 - BINS.bit_length() + 1)
    np.minimum.at(bins.reshape(-1), doc * BINS + (hashes >> shift).astype(np.int64), hashes & ((np.uint64(1) << shift) - np.uint64(1)))
    empty = np.diff(at) == 0
    packed = (mix(densify(bins)) & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed[empty] = 0
    return packed


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles behind two rows of fingerprints, from 0 to 1."""
    chance = 0.5**BITS
    same = (a == b).mean(axis=1)
    return np.where(a.any(axis=1) == b.any(axis=1), np.clip((same - chance) / (1 - chance), 0, 1), 0.0)


def with_next_rows(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal rows into ranges of doc_id so that each range also holds the row that follows its last one.

    The order is by descending doc_id, null last, and the first row follows the last.  Adds
    ``_range`` and ``_extra``, true for rows of the next range that are there only to be looked
    at.  Each text is sent once, but for these few.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    lower = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts)))).cast("array<bigint>"), lambda c: c < F.col("doc_id")))
    placed = docs.withColumn("_range", F.when(F.col("doc_id").isNull(), -1).otherwise(lower))
    tops = sorted((r["_range"], r["top"]) for r in placed.groupBy("_range").agg(F.max("doc_id").alias("top")).collect())  # a row per range
    follows = [(r, top, tops[(k + 1) % len(tops)][0]) for k, (r, top) in enumerate(tops)]
    table = F.broadcast(docs.sparkSession.createDataFrame(follows, "_range int, _top long, _to int"))
    place = lambda r, extra: F.struct(F.col(r).alias("r"), F.lit(extra).alias("extra"))
    copies = F.when(F.col("doc_id").eqNullSafe(F.col("_top")), F.array(place("_range", False), place("_to", True)))
    placed = placed.join(table, "_range").withColumn("_copy", F.explode(copies.otherwise(F.array(place("_range", False)))))
    return placed.select(*docs.columns, F.col("_copy.r").alias("_range"), F.col("_copy.extra").alias("_extra"))


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by the start of another."""
    n = len(text) // 3
    return text[: len(text) - n] + following[:n]


def compared(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare it with that and with the next document.

    ``docs`` has doc_id (a long) and text; other columns are ignored.  Null texts count as empty; texts
    without words are like each other and unlike all others.  Rows with the same doc_id follow
    each other in the order of their texts.
    """
    schema = StructType([docs.schema["doc_id"]]).add("n_chars", LongType())
    for name in ("edited_sha256", "fingerprint", "edited_fingerprint"):
        schema = schema.add(name, StringType())
    schema = schema.add("near_edited", DoubleType()).add("near_next", DoubleType())
    arrow = to_arrow_schema(schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # a row waits for the one that follows it
        for batch in slices(batches, "text"):
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            last = batch.slice(batch.num_rows - 1)
            own = np.flatnonzero(~rows.column("_extra").to_numpy()[:-1])
            if not len(own):
                continue
            text = [x or "" for x in rows.column("text").to_pylist()]
            changed = [edited(text[k], text[k + 1]) for k in own]
            marks, others = fingerprints(rows.column("text")), fingerprints(pa.array(changed, pa.large_string()))
            columns = [
                rows.column("doc_id").take(pa.array(own)).combine_chunks(),
                [len(text[k]) for k in own],
                [hashlib.sha256(x.encode()).hexdigest() for x in changed],
                [marks[k].tobytes().hex() for k in own],
                [x.tobytes().hex() for x in others],
                likeness(marks[own], others),
                likeness(marks[own], marks[own + 1]),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    dealt = with_next_rows(docs.select("doc_id", "text"), 2 * shuffle_partitions(docs.sparkSession))
    ordered = dealt.repartition("_range").sortWithinPartitions("_range", "_extra", F.col("doc_id").desc_nulls_last(), "text")
    return ordered.mapInArrow(compare, schema)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents of the corpus, each compared with an edited text and with the next document."""
    return compared(read_corpus(spark, base, "documents"))
