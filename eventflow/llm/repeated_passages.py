"""Removing passages that the corpus has had before, found by recompression.

A text is a sequence of word symbols.  Two rounds name its pairs anew: whether two
neighbours form a pair depends on these two symbols alone, and a name on what it stands
for, so equal passages get equal names everywhere but at their very edges, in every task
and without a shared dictionary.  Equal neighbours never pair, so a run of one word keeps
its words; a name for the whole run would depend on where it ends outside the passage.  A passage of ``size`` words therefore has interior names
in common with each of its copies.  One phrase of neighbouring names is chosen for each
stretch by the smallest hash; Spark finds the phrases that occur twice.  Where a
stretch's phrase is unique no passage can repeat, which rules out most of a corpus; the
windows that remain are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.arrays import IS_SPACE, mix, slices, span_hashes, texts, windows, word_spans
from eventflow.llm.near_duplicates import text_key
from eventflow.llm.tables import read_corpus
from eventflow.session import shuffle_partitions

WINDOW = 20  # words
EDGE = 3  # words at either edge of a window that two rounds may name by what stands outside
PHRASE = 3  # names in a phrase
_NO_ID = 2**63 - 1


def name_pairs(symbols: np.ndarray, starts: np.ndarray, doc: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name each pair of a left and a right symbol; a hash that differs by round deals symbols to the sides."""
    left = (mix(symbols + np.uint64(turn)) & np.uint64(1)).astype(bool)
    pair = np.zeros(len(symbols), dtype=bool)
    pair[:-1] = left[:-1] & ~left[1:] & (doc[1:] == doc[:-1])
    out, at = symbols.copy(), np.flatnonzero(pair)
    out[at] = mix(symbols[at] * np.uint64(5) + mix(symbols[at + 1] + np.uint64(turn)))
    keep = np.ones(len(symbols), dtype=bool)
    keep[at + 1] = False
    return out[keep], starts[keep], doc[keep]


def phrases(hashes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words the phrase that stands for it.

    Returns the hashes of all phrases and, for the windows that start at each word, the index
    of their phrase: -1 if none fits, so that nothing can be ruled out.
    The last array has the word at which each phrase starts.
    """
    doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
    symbols, starts, of = hashes, np.arange(len(hashes)), doc
    for turn in (1, 2):
        symbols, starts, of = name_pairs(symbols, starts, of, turn)
    n = len(symbols) - PHRASE + 1
    chosen = np.full(len(hashes), -1)
    if n <= 0:
        return np.zeros(0, np.uint64), chosen, starts[:0]
    ends = np.r_[starts, len(hashes)][PHRASE : PHRASE + n]
    found = span_hashes(symbols, np.arange(n), np.arange(n) + PHRASE)
    found[of[:n] != of[PHRASE - 1 :]] = np.uint64(2**64 - 1)  # reaches into the next text
    # the names from the first boundary past the edge up to the other edge are the same in every copy
    room = size - 2 * EDGE - 3
    best = np.where(ends <= starts[:n] + room, np.arange(n), -1)
    for k in range(1, room):
        later = np.arange(k, n)
        fits = ends[k:] <= starts[: n - k] + room
        if not fits.any():
            break
        here = best[: n - k]
        better = fits & ((here < 0) | (found[later] < found[here]))
        best[: n - k] = np.where(better, later, here)
    boundary = np.searchsorted(starts, np.arange(len(hashes)) + EDGE)
    there = boundary < n
    chosen[there] = best[boundary[there]]
    return found, chosen, starts[:n]


def occurrences(rows: DataFrame, later_only: bool) -> DataFrame:
    """Of (hash, doc, at), the rows whose hash occurs at another place too; or only those after the first place.

    Rows meet sorted, and only neighbours are compared, so a hash may have any number of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, same_before = None, False  # the last row waits to see whether the next has its hash
        for batch in batches:
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks().to_batches()
            if not rows:
                continue
            h, doc, at = (rows[0].column(c).to_numpy() for c in ("hash", "doc", "at"))
            equal = h[1:] == h[:-1]
            place = (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
            # the first place of a hash may be held by several equal rows
            new = np.flatnonzero(np.r_[True, ~equal])
            moved = np.cumsum(np.r_[same_before, equal & place])
            before = moved - np.repeat(moved[new] - np.r_[same_before, np.zeros(len(new) - 1, dtype=bool)], np.diff(np.r_[new, len(h)])) > 0
            after = np.r_[equal & place, False]
            keep = before if later_only else before | after
            last, same_before = rows[0].slice(len(h) - 1), bool(before[-1])
            yield rows[0].select(["doc", "at"]).take(pa.array(np.flatnonzero(keep[:-1])))
        if last is not None and same_before:
            yield last.select(["doc", "at"])

    return rows.repartition("hash").sortWithinPartitions("hash", "doc", "at").mapInArrow(run, "doc long, at long")


def version(text: Column) -> Column:
    """Tells rows with the same doc_id apart; stands above the position in ``at``."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(0x7FFFFF), 40)


def positions(found: DataFrame, name: str) -> DataFrame:
    """All positions of a document in one array, no longer than its text."""
    mask = (1 << 40) - 1
    return found.groupBy("doc", F.col("at").bitwiseAND(F.lit(~mask)).alias("version")).agg(F.collect_set(F.col("at").bitwiseAND(F.lit(mask))).alias(name))


def emitted(rows: DataFrame, size: int, known: bool) -> DataFrame:
    """(hash, doc, at) of every chosen phrase; or, with ``known`` phrases given in ``live``, of every window that may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = texts(batch.column("text"))
            starts, ends, _ = word_spans(data, at)
            hashes, at = span_hashes(data, starts, ends), np.searchsorted(starts, at)
            found, chosen, begins = phrases(hashes, at, size)
            whole, first = windows(hashes, at, size)
            if known:
                lists = batch.column("live")
                live = np.zeros(len(hashes) + 1, dtype=bool)
                live[lists.flatten().to_numpy() + np.repeat(at[:-1], lists.value_lengths().fill_null(0).to_numpy())] = True
                pick = chosen[first]
                maybe = (pick < 0) | live[begins[pick]] if len(begins) else np.ones(len(first), dtype=bool)
                out, place = whole[maybe], first[maybe]
            else:
                used = np.unique(chosen[first])
                used = used[used >= 0]
                out, place = found[used], begins[used]
            of = np.searchsorted(at, place, side="right") - 1
            spot = place - at[of] + batch.column("version").to_numpy()[of]
            yield pa.RecordBatch.from_arrays([pa.array(out.view(np.int64)), pa.array(batch.column("doc").to_numpy()[of]), pa.array(spot)], ["hash", "doc", "at"])

    return rows.mapInArrow(run, "hash long, doc long, at long")


def without_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``size`` words that also starts earlier: doc_id, n_words, n_removed, kept.

    Earlier means in a document with a smaller doc_id, or before it in the same one.  ``docs`` has
    doc_id (a long) and text; other columns are ignored.  ``kept`` has the words that stay, joined by
    one space.  A null text has no words; a null doc_id comes last; a row repeated in full is one
    document and gives the same result each time.
    """
    spark = docs.sparkSession
    doc = F.coalesce("doc_id", F.lit(_NO_ID))
    # the texts are dealt out once, and all three steps use them from there
    placed = docs.select(doc.alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    placed = placed.withColumn("version", version(F.col("text"))).repartition(shuffle_partitions(spark), "doc", "version")
    keys = docs.select(doc.alias("doc"), text_key(F.col("text")).alias("key"), version(F.coalesce("text", F.lit(""))).alias("version"))
    firsts = keys.groupBy("key").agg(F.min("doc").alias("first"))
    copies = keys.join(firsts, "key").filter("doc <> first").select("doc", "version", F.lit(True).alias("copy")).distinct()
    own = placed.join(copies, ["doc", "version"], "left").filter("copy is null")
    live = positions(occurrences(emitted(own, size, known=False), later_only=False), "live")
    suspects = placed.join(live.join(copies, ["doc", "version"], "left_anti"), ["doc", "version"], "left")
    suspects = suspects.join(copies, ["doc", "version"], "left").filter("copy is null")
    repeated = positions(occurrences(emitted(suspects, size, known=True), later_only=True), "repeated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = texts(batch.column("text"))
            starts, ends, of = word_spans(data, at)
            words_at = np.searchsorted(starts, at)
            counts, lists = np.diff(words_at), batch.column("repeated")
            edges = np.zeros(len(starts) + size + 1, dtype=np.int64)
            first = lists.flatten().to_numpy() + np.repeat(words_at[:-1], lists.value_lengths().fill_null(0).to_numpy())
            edges[first] += 1
            edges[first + size] -= 1
            gone = np.cumsum(edges)[: len(starts)] > 0
            copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
            gone |= np.repeat(copy & (counts >= size), counts)
            removed = np.add.reduceat(np.r_[gone, False], words_at[:-1]) * (counts > 0) if len(counts) else counts
            # keep the bytes of kept words and one space after each
            keep = np.zeros(len(data) + 1, dtype=np.int64)
            keep[starts[~gone]] += 1
            np.add.at(keep, np.minimum(ends + 1, at[1:][of])[~gone], -1)
            bytes_kept = np.cumsum(keep)[:-1] > 0
            spaced = np.where(IS_SPACE[data], np.uint8(0x20), data)
            kept = []
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                kept.append(spaced[a:b][bytes_kept[a:b]].tobytes().rstrip(b" "))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(removed.astype(np.int64)), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    marked = placed.join(repeated, ["doc", "version"], "left").join(copies, ["doc", "version"], "left")
    return marked.select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "text", "repeated", "copy").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the corpus without the passages that came before, as a checksum of the words kept."""
    found = without_repeats(read_corpus(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
