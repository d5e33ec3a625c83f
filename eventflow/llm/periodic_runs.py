"""Periodic runs of words in a text: stretches that repeat themselves with a fixed period.

A run is a stretch in which every word equals the one a period before it, that no
neighbouring word extends, and that holds two periods or more.  Short periods are found by
comparing the text with itself at each lag.  Longer ones are found by minimizers: of
the phrases that start in a window, the one with the least hash is marked.  Inside a run
the windows at a distance of one period are equal and so are their marks, so two equal marks
whose distance fits the scale of the window are the seed of a run, which is then extended both
ways.  Each scale doubles the one before, until half of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.arrays import mix, slices, texts, words

SHORTEST_RUN = 12
LAG_BITS = 3  # periods below 2**LAG_BITS are compared lag by lag
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def phrase_hashes(values: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``: hashes of the phrases of so many words, by their first word."""
    levels = [values]
    while 2 << (len(levels) - 1) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(mix(last[:-half] * _LEFT + last[half:] * _RIGHT))
    return levels


def lag_runs(values: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the stretches in which each value equals the one ``lag`` before it."""
    same = np.flatnonzero(values[lag:] == values[:-lag])
    breaks = np.flatnonzero(np.diff(same) > 1)
    first = same[np.r_[0, breaks + 1]] if len(same) else same
    last = same[np.r_[breaks, len(same) - 1]] if len(same) else same
    return first, last - first + 1 + lag


def minimizers(phrases: np.ndarray, window: int) -> np.ndarray:
    """Where the least phrase of each ``window`` (a power of two) neighbouring ones starts, the leftmost of equal ones."""
    place = np.uint64((1 << len(phrases).bit_length()) - 1)
    least = (phrases & ~place) | np.arange(len(phrases), dtype=np.uint64)
    step = 1
    while step < window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    found = (least & place).astype(np.int64)
    return found[np.r_[True, found[1:] != found[:-1]]] if len(found) else found


def seeds(phrases: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers of phrases of ``size`` words, from 2 to 4 sizes apart: the first one's place and the distance.

    Equal phrases that overlap by half or more lie in one run of a shorter period and form a
    chain.  Pairs within a chain tell nothing new, and of two chains only pairs with the first of
    one are needed, as they have all the distances between them.  So there are never many
    more pairs than words.
    """
    marked = minimizers(phrases, size)
    order = np.argsort(phrases[marked], kind="stable")
    at, key = marked[order], phrases[marked][order]
    new = np.r_[True, key[1:] != key[:-1]] if len(key) else np.zeros(0, bool)
    shared = ~(new & np.r_[new[1:], True])  # phrases marked more than once
    at, new = at[shared], new[shared]
    head = new | np.r_[True, np.diff(at) > size // 2][: len(at)]
    chain = np.cumsum(head)
    line = at + np.cumsum(new) * (len(phrases) + 4 * size)  # equal phrases stay near, others are out of reach
    heads = np.flatnonzero(head)
    found = []
    for low, high in ((2 * size, 4 * size), (1 - 4 * size, 1 - 2 * size)):
        begin, end = np.searchsorted(line, line[heads] + low), np.searchsorted(line, line[heads] + high)
        count = end - begin
        mine = np.repeat(heads, count)
        other = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - begin, count)
        apart = chain[mine] != chain[other]
        mine, other = at[mine[apart]], at[other[apart]]
        found.append((np.minimum(mine, other), np.abs(mine - other)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the longest stretch around each place that has the period."""
    start, end = at.copy(), at.copy()
    for size, level in zip([1 << k for k in range(len(levels))][::-1], levels[::-1], strict=True):
        top = len(level) - 1
        ahead = (end + period <= top) & (level[np.minimum(end, top)] == level[np.minimum(end + period, top)])
        end = end + size * ahead
        back = start - size
        behind = (back >= 0) & (level[np.clip(back, 0, top)] == level[np.clip(back + period, 0, top)])
        start = start - size * behind
    return start, end - start + period


def periodic_runs(values: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in ``values``, ordered by start, then period.

    No run is longer than ``longest``.
    """
    found = []
    for lag in range(1, min(1 << LAG_BITS, longest // 2 + 1)):
        start, length = lag_runs(values, lag)
        found.append((start, length, np.full(len(start), lag)))
    if 2 << LAG_BITS <= longest:
        levels = phrase_hashes(values, longest)
        for scale in range(LAG_BITS, longest.bit_length() - 1):
            at, period = seeds(levels[scale - 1], 1 << (scale - 1))
            found.append((*extended(levels, at, period), period))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, length, period = (np.concatenate(x) for x in zip(*found, strict=True))
    long = length >= np.maximum(SHORTEST_RUN, 2 * period)
    start, length, period = start[long], length[long], period[long]
    # one stretch may have several periods: the smallest is the run's
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][: len(start)]
    start, length, period = start[first], length[first], period[first]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def with_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text, and take out their repetitions.

    Returns doc_id; ``runs``, an array of (start, length, period) in words, by start, then period; and
    ``collapsed``, the words joined by one space without those that follow the first period of
    a run.  ``docs`` has doc_id (of any type) and text; other columns are ignored.  Null, empty and blank
    texts have no runs and an empty ``collapsed``.  Each row is judged alone, so null or repeated ids
    and repeated rows give one result each.  Memory grows with the longest text, not with the table.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = texts(batch.column("text"))
            hashes, first = words(data, at)
            counts = np.diff(first)
            # a value of its own after each text keeps runs within it
            ends = mix(np.arange(1, len(counts) + 1, dtype=np.uint64) * _RIGHT)
            start, length, period = periodic_runs(np.insert(hashes, first[1:], ends), int(counts.max()))
            begins = first[:-1] + np.arange(len(counts))
            of = np.searchsorted(begins, start, side="right") - 1
            edges = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(edges, start + period - of, 1)
            np.add.at(edges, start + length - of, -1)
            kept = np.cumsum(edges)[:-1] == 0
            whole = np.ones(len(counts), dtype=bool)
            whole[of] = False
            collapsed = []
            for k, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                found = data[a:b].tobytes().split()
                collapsed.append(b" ".join(found if whole[k] else compress(found, kept[first[k] : first[k + 1]].tolist())))
            fields = [pa.array(x.astype(np.int64)) for x in (start - begins[of], length, period)]
            runs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            offsets = pa.array(np.searchsorted(of, np.arange(len(counts) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(offsets, runs), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and checksums of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smallest period; without runs
    its four columns are null.  ``exponent_milli`` is how often its period fits into it, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = with_periodic_runs(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
