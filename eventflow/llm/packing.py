"""Packing tokenized documents into training sequences of a fixed size.

The lengths of all pieces form a histogram with at most one entry per length, so
choosing which lengths share a sequence is a problem whose size does not depend on
the corpus.  It is stated as the configuration linear program (a configuration is a
set of lengths that fits into one sequence; cover every length's count with as few
configurations as possible) and solved by multiplicative weights: a knapsack dynamic
program finds the configuration worth most at the current prices, and lengths that
get covered lose worth.  The fractional answer is rounded down, and what remains fills
one sequence after another as far as it can.  Where plain best fit needs fewer sequences,
its plan is taken.  Spark then gives every piece the next free place made for its length.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from eventflow.llm.arrays import slices
from eventflow.llm.tables import read_corpus, stored

#: How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

#: Strings that are one token wherever they stand in a text; the file of ranks doesn't list them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

Configuration = tuple[tuple[int, int], ...]  # (length, how many), longest first


def load_encoding(path: str):
    """A byte-pair encoding from a file of ranks: a token in base 64 and its id on each line."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def token_pieces(docs: DataFrame, ranks_path: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text counts
    as empty and gives one piece that holds ``end_id`` alone.  Only documents longer than
    ``size`` are cut; then all pieces but the first are full.  Repeated rows are packed
    as often as they occur, and a null ``doc_id`` stays null.

    Returns doc_id, piece, start, length and ids (little-endian unsigned 32-bit), and
    (block, rank): the piece is the rank-th of its length in its block of the table.
    """
    schema = (
        StructType([docs.schema["doc_id"]])
        .add("piece", IntegerType())
        .add("start", LongType())
        .add("length", LongType())
        .add("ids", BinaryType())
        .add("block", IntegerType())
        .add("rank", LongType())
    )
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, seen, block = load_encoding(ranks_path), Counter(), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4")
        for batch in slices(batches, "text"):
            rows: list[tuple] = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.concatenate([np.asarray(encoding.encode_to_numpy(text or "", allowed_special="all"), dtype="<u4"), end])
                start, piece = 0, 0
                while start < len(ids):
                    length = (len(ids) - start) % size or size
                    rows.append((doc, piece, start, length, ids[start : start + length].tobytes(), block, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), arrow.types, strict=True)],
                arrow.names,
            )

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def best_configuration(worth: np.ndarray, limit: np.ndarray, size: int) -> Configuration:
    """The lengths that fill a sequence with the highest total worth; ``worth[l]`` and ``limit[l]`` belong to length l."""
    usable = np.flatnonzero((limit[1:] > 0) & (worth[1:] > 0)) + 1
    value, choice = np.zeros(size + 1), np.zeros(size + 1, dtype=np.int64)
    own = worth[usable]
    upto = np.searchsorted(usable, np.arange(size + 1), side="right")
    for room in range(1, size + 1):
        n = upto[room]
        value[room] = value[room - 1]
        if n:
            total = own[:n] + value[room - usable[:n]]
            k = int(total.argmax())
            if total[k] > value[room]:
                value[room], choice[room] = total[k], usable[k]
    found, room = Counter(), size
    while room > 0:
        if choice[room]:
            found[int(choice[room])] += 1
            room -= int(choice[room])
        else:
            room -= 1
    return tuple(sorted(((n, min(k, int(limit[n]))) for n, k in found.items()), reverse=True))


def fullest(left: np.ndarray, size: int) -> Configuration:
    """The longest piece left, with those that fill the rest of its sequence as far as any can; long ones first."""
    longest = int(np.flatnonzero(left)[-1])
    room, reach, steps = size - longest, 1, []  # bit n of reach: some of the pieces seen so far have n tokens in all
    for length in np.flatnonzero(left[: room + 1]).tolist():
        for _ in range(min(int(left[length]) - (length == longest), room // length)):
            steps.append((length, reach))
            reach |= (reach << length) & ((2 << room) - 1)
    found, total = Counter({longest: 1}), reach.bit_length() - 1
    for length, before in reversed(steps):
        if total >= length and before >> (total - length) & 1:
            found[length] += 1
            total -= length
    return tuple(sorted(found.items(), reverse=True))


def best_fit(count: np.ndarray, size: int) -> Counter:
    """Longest first, each piece into the fullest sequence that has room for it; equal sequences are handled at once."""
    by_room: list[list[tuple[Configuration, int]]] = [[] for _ in range(size + 1)]
    for length in np.flatnonzero(count)[::-1].tolist():
        left = int(count[length])
        by_room[size] = [((), left)]  # as many new sequences as could be needed
        for room in range(length, size + 1):
            most = room // length
            while left and by_room[room]:
                found, n = by_room[room].pop()
                full, more = (min(n, left // most), most) if left >= most else (1, left)
                by_room[room - more * length].append(((*found, (length, more)), full))
                left -= full * more
                if n > full:
                    by_room[room].append((found, n - full))
    plan: Counter = Counter()
    for found, n in (x for group in by_room[:size] for x in group):
        plan[found] += n
    return plan


def plan_sequences(histogram: dict[int, int], size: int, rounds: int = 400, step: float = 0.25) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each, so that every piece has exactly one place.

    ``histogram`` holds the number of pieces of each length from 1 to ``size``.  Each round
    prices the lengths by how little of them is covered, takes the configuration worth
    most and uses it for the share ``step`` of its scarcest length.  Never more sequences than best fit.
    """
    count = np.zeros(size + 1, dtype=np.int64)
    for length, n in histogram.items():
        count[length] = n
    plan: Counter = Counter()
    if count[size]:  # nothing else fits beside these
        plan[((size, 1),)] = int(count[size])
        count[size] = 0
    lengths = np.arange(size + 1)
    covered, amount = np.zeros(size + 1), Counter()
    for _ in range(rounds if count.any() else 0):
        share = np.where(count > 0, covered / np.maximum(count, 1), np.inf)
        if share.min() >= 1:
            break
        # a long piece has fewer partners, so a token of it is worth slightly more
        worth = np.where(share < 1, lengths * (1 + 0.1 * lengths / size) * np.exp(-4 * np.minimum(share, 1)), 0)
        found = best_configuration(worth, count, size)
        used = max(step * min(count[n] / k for n, k in found), 1.0)
        amount[found] += used
        for n, k in found:
            covered[n] += k * used
    left, rounded = count.copy(), plan.copy()

    def take(found: Configuration, most: int) -> None:
        n = min([most, *(int(left[length]) // k for length, k in found)])
        if n > 0:
            rounded[found] += n
            for length, k in found:
                left[length] -= n * k

    for found in sorted(amount, key=lambda c: (-sum(n * k for n, k in c), c)):
        take(found, int(amount[found]))
    while left.any():
        take(fullest(left, size), int(left.max()))
    plain = plan + best_fit(count, size)
    return sorted(min(rounded, plain, key=lambda p: sum(p.values())).items())


def places(plan: list[tuple[Configuration, int]], size: int) -> dict[str, np.ndarray]:
    """For each length, runs of its pieces by rank: the first sequence of the run and the offset in all of them.

    Sorted by length and first rank; there are as many runs as the plan's configurations hold pieces.
    """
    runs, given, sequence = [], Counter(), 0
    for found, n in plan:
        offset = 0
        for length, k in found:
            for _ in range(k):
                runs.append((length, given[length], sequence, offset))
                given[length] += n
                offset += length
        sequence += n
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T.copy(), strict=True))


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Place pieces (as from ``token_pieces``, with any further columns) into sequences of ``size`` tokens.

    Adds sequence_id and offset; the pieces of a sequence follow each other without gaps from 0.
    An empty table stays empty.
    """
    pieces = stored(pieces, "packing-pieces")
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("length", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row per length
    runs = places(plan_sequences(histogram, size), size)
    starts = np.searchsorted(runs["length"], np.arange(size + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy() + batch.column("_first").to_numpy()
            run = np.zeros(len(length), dtype=np.int64)
            for n in np.unique(length):
                own = length == n
                lo, hi = starts[n], starts[n + 1]
                run[own] = lo + np.searchsorted(runs["rank"][lo:hi], rank[own], side="right") - 1
            sequence = runs["sequence"][run] + rank - runs["rank"][run]
            kept = [c for c in batch.schema.names if c not in ("block", "rank", "_first")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(runs["offset"][run])],
                [*kept, "sequence_id", "offset"],
            )

    placed = pieces.join(first, ["length", "block"])
    kept = placed.drop("block", "rank", "_first")
    schema = StructType(kept.schema.fields).add("sequence_id", LongType()).add("offset", LongType())
    return placed.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, ranks_path: str, size: int = 1024) -> DataFrame:
    """Tokenize and pack whole documents; one row per piece with a checksum of its token ids."""
    pieces = token_pieces(docs, ranks_path, size).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces, size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents of the corpus in sequences of at most 1024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_corpus(spark, base, "documents"), ranks)
