"""Removing lines that the corpus has had before, up to a few edits.

Two lines within ``EDITS`` edits of each other must agree in one of ``EDITS + 1`` segments of the
shorter one, and that segment can have moved by as many bytes at most.  So each line is
entered under its segments and looked up under the few substrings that may match segments of
a line as long or slightly shorter.  Lines that meet are checked by a bit-parallel edit
distance; equal lines meet by their hash alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventflow.llm.arrays import IS_SPACE, mix, slices, span_hashes, texts
from eventflow.llm.buckets import alike_classes, marks
from eventflow.llm.tables import read_corpus, stored

EDITS = 2
SHORTEST = 40  # bytes; in shorter lines two edits can make another word, so only equal ones are alike
MARK = 2  # 64-bit values
_NO_ID = 2**63 - 1


def line_spans(data: np.ndarray, at: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, row and number within its row of every line of ``shortest`` bytes or more that has a word."""
    breaks = np.flatnonzero(data == 0x0A)
    starts, ends = np.sort(np.r_[at[:-1], breaks + 1]), np.sort(np.r_[breaks, at[1:]])
    counts = np.diff(np.searchsorted(breaks, at)) + 1
    row = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    filled = np.r_[0, np.cumsum(~IS_SPACE[data])]
    own = np.flatnonzero((ends - starts >= shortest) & (filled[ends] > filled[starts]))
    return starts[own], ends[own], row[own], number[own]


def segment_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line the hashes of its own segments and of substrings that may be segments of others.

    Returns the hash, the line and whether the line is entered under it (or only looked up).
    """
    size, parts = ends - starts, EDITS + 1
    found = []
    for shorter in range(EDITS + 1):
        other = size - shorter  # length of the line whose segment this may be
        for k in range(parts):
            begin, end = other * k // parts, other * (k + 1) // parts
            # a match this far to the side would need more edits before it, or after it, than are left
            for moved in range(max(-k, shorter - (EDITS - k)), min(k, shorter + EDITS - k) + 1):
                there = (begin + moved >= 0) & (end + moved <= size)
                own = np.flatnonzero(there)
                salt = mix((other[own] * parts + k).astype(np.uint64))
                found.append((starts[own] + begin[own] + moved, starts[own] + end[own] + moved, own, salt, np.full(len(own), not shorter and not moved)))
    begin, end, line, salt, entered = map(np.concatenate, zip(*found, strict=True))
    return span_hashes(data, begin, end) ^ salt, line, entered


def within(a: list[bytes], b: list[bytes], most: int) -> np.ndarray:
    """Which lines of ``a`` become those of ``b`` by ``most`` edits of single bytes or fewer.

    After i bytes of a line, bit d of ``reached[k]`` says that k edits lead to byte i + d - most of
    the other one: a band of 2 * most + 1 diagonals in one number, for all pairs at once.
    """
    n, m = np.array([*map(len, a)]), np.array([*map(len, b)])
    order, out = np.argsort(n, kind="stable"), np.zeros(len(a), dtype=bool)
    order = order[np.abs(n - m)[order] <= most]
    full = (1 << (2 * most + 1)) - 1
    while len(order):
        own = order[: max(1, 4_000_000 // int(n[order[min(len(order), 4096) - 1]] + 1))][:4096]
        order = order[len(own) :]
        long = int(n[own].max())
        left = np.full((long, len(own)), -1, dtype=np.int16)
        right = np.full((long + 3 * most + 1, len(own)), -2, dtype=np.int16)
        for k, pair in enumerate(own):
            left[: n[pair], k] = np.frombuffer(a[pair], np.uint8)
            right[most : most + m[pair], k] = np.frombuffer(b[pair], np.uint8)
        reached = [np.full(len(own), 1 << most)]
        for _ in range(most):
            reached.append((reached[-1] | reached[-1] << 1) & full)
        target = m[own] - n[own] + most
        done = np.where(n[own] == 0, reached[most] >> target & 1, 0)
        for i in range(long):
            same = sum((right[i + d] == left[i]).astype(np.int64) << d for d in range(2 * most + 1))
            now = [reached[0] & same]
            for k in range(1, most + 1):
                now.append((reached[k] & same | reached[k - 1] | reached[k - 1] >> 1 | now[k - 1] << 1) & full)
            reached = now
            done |= np.where(n[own] == i + 1, reached[most] >> target & 1, 0)
        out[own] = done > 0
    return out


def lines(docs: DataFrame, segments: bool) -> DataFrame:
    """(doc, number, line) of every line with a word, ``line`` being its hash; or (key, entered, line) of the segments of those long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = texts(batch.column("text"))
            starts, ends, row, number = line_spans(data, at, SHORTEST if segments else 1)
            if not len(starts):
                continue
            found = span_hashes(data, starts, ends).view(np.int64)
            if segments:
                _, first = np.unique(found, return_index=True)
                keys, of, entered = segment_keys(data, starts[first], ends[first])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(entered), pa.array(found[first][of])], ["key", "entered", "line"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row)), pa.array(number), pa.array(found)], ["doc", "number", "line"])

    return docs.select("doc", "text").mapInArrow(run, "key long, entered boolean, line long" if segments else "doc long, number long, line long")


def marked_lines(docs: DataFrame) -> DataFrame:
    """Node (the line's hash), length and mark, from pairs of neighbouring bytes, of every line long enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = texts(batch.column("text"))
            starts, ends, _, _ = line_spans(data, at, SHORTEST)
            if len(starts):
                found, first = np.unique(span_hashes(data, starts, ends).view(np.int64), return_index=True)
                size = (ends - starts)[first]
                row = np.repeat(np.arange(len(first)), size - 1)
                place = np.arange(len(row)) + np.repeat(starts[first] - np.r_[0, np.cumsum(size - 1)[:-1]], size - 1)
                mark = marks(mix(data[place].astype(np.uint64) << np.uint64(8) | data[place + 1]), row, len(first), MARK)
                offsets = pa.array(np.arange(len(first) + 1, dtype=np.int32) * MARK)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(size), pa.ListArray.from_arrays(offsets, pa.array(mark))], ["node", "n", "mark"])

    return docs.select("text").mapInArrow(run, "node long, n long, mark array<long>").dropDuplicates(["node"])


def most_different(a: Column, b: Column) -> Column:
    """In how many pairs of bytes lines of these lengths can differ: an edit takes away two and adds two at most."""
    return F.when(F.abs(a - b) <= EDITS, 4 * EDITS).otherwise(-1)


def meetings(segments: DataFrame) -> DataFrame:
    """Lines found under a segment, with the first line that is entered there: (bucket, node, leader, entered).

    Rows meet sorted by segment, so a segment may have any number of lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, leader = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, line = batch.column("key").to_numpy(), batch.column("line").to_numpy()
            entered = batch.column("entered").to_numpy(zero_copy_only=False)
            first = np.flatnonzero(np.r_[keys[0] != key, keys[1:] != keys[:-1]])
            heads, has = line[first], entered[first]
            if not len(first) or first[0]:
                first, heads, has = np.r_[0, first], np.r_[leader, heads], np.r_[leader != 0, has]
            counts = np.diff(np.r_[first, len(keys)])
            lead = np.repeat(np.where(has, heads, 0), counts)
            key, leader = keys[-1], lead[-1]
            copy = np.r_[False, (keys[1:] == keys[:-1]) & (line[1:] == line[:-1]) & (entered[1:] == entered[:-1])]
            own = (lead != 0) & (lead != line) & ~copy
            yield pa.RecordBatch.from_arrays([pa.array(x[own]) for x in (keys, line, lead, entered)], ["bucket", "node", "leader", "entered"])

    ordered = segments.repartition("key").sortWithinPartitions("key", F.desc("entered"), "line")
    return ordered.mapInArrow(run, "bucket long, node long, leader long, entered boolean")


def similar(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Those pairs whose texts, found in ``compared`` by line, are within ``EDITS`` edits, as a and b."""
    wanted = pairs.unionByName(pairs.select(F.col("leader").alias("line"), "leader").distinct())
    rows = compared.join(wanted, "line").select("leader", "line", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, head = None, b""
        for batch in slices(batches, "text"):
            heads, others, found = [], [], []
            line = batch.column("line").to_pylist()
            for k, (group, text) in enumerate(zip(batch.column("leader").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True)):
                if line[k] == group:
                    leader, head = group, text
                elif group == leader:
                    heads.append(head)
                    others.append(text)
                    found.append(k)
            kept = pa.array(np.array(found, dtype=np.int64)[within(heads, others, EDITS)] if found else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("line").take(kept), batch.column("leader").take(kept)], ["a", "b"])

    ordered = rows.repartition("leader").sortWithinPartitions("leader", F.col("line") != F.col("leader"))
    return ordered.mapInArrow(run, "a long, b long")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with every line taken out of ``text`` that is like an earlier one; adds n_lines and n_removed.

    Earlier means in a document with a smaller doc_id, or before it in the same one.  Lines are alike if
    they are equal, or linked by lines that differ by at most ``EDITS`` bytes each; those under
    ``SHORTEST`` bytes only if equal.  Lines without a word stay.  ``docs`` has doc_id (a long) and text; other columns pass through, and those named
    like the added ones are replaced.  A null text stays null and has no lines; a null doc_id comes last;
    rows with the same doc_id lose the lines that any of them repeats at the same place.
    """
    placed = docs.drop("n_lines", "n_removed").withColumn("_doc", F.coalesce("doc_id", F.lit(_NO_ID)))
    source = placed.select(F.col("_doc").alias("doc"), "text")
    found = stored(lines(source, segments=False), "repeated-lines")
    firsts = stored(found.groupBy("line").agg(F.min(F.struct("doc", "number")).alias("x")).select("line", "x.*"), "repeated-lines-first")
    met = stored(meetings(lines(source, segments=True)), "repeated-lines-meetings")
    meeting = firsts.join(met.select(F.col("node").alias("line")).union(met.select("leader")).distinct(), "line")
    own = source.join(meeting, "doc").select("line", F.get(F.split("text", "\n"), F.col("number").cast("int")).alias("text"))
    compared = stored(own, "repeated-lines-compared")  # so that all texts are sent only once
    roots = alike_classes(met, marked_lines(source), MARK, most_different, lambda pairs: similar(pairs.withColumnRenamed("node", "line"), compared))
    named = firsts.join(roots, firsts["line"] == roots["node"], "left").select("line", F.coalesce("root", "line").alias("root"), F.struct("doc", "number").alias("at"))
    first = named.groupBy("root").agg(F.min("at").alias("first"))
    repeated = found.join(named.join(first, "root").select("line", "first"), "line").filter(F.struct("doc", "number") != F.col("first"))
    gone = repeated.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("number").alias("_gone"))
    schema = StructType([f for f in placed.schema if f.name != "_doc"]).add("n_lines", LongType()).add("n_removed", LongType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, counts, removed = [], [], []
            for value, numbers in zip(batch.column("text").to_pylist(), batch.column("_gone").to_pylist(), strict=True):
                parts = value.split("\n") if value is not None else []
                out = set(numbers or ())
                kept = [x for k, x in enumerate(parts) if k not in out] if out else parts
                text.append("\n".join(kept) if value is not None else None)
                counts.append(len(parts))
                removed.append(len(parts) - len(kept))
            columns = [pa.array(text, batch.schema.field("text").type) if c == "text" else batch.column(c) for c in schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], schema.names)

    return placed.join(gone, "_doc", "left").drop("_doc").mapInArrow(cut, schema)


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document of the corpus with the lines that no earlier one has."""
    return without_repeated_lines(read_corpus(spark, base, "documents")).select("doc_id", "n_lines", "n_removed", "text")
