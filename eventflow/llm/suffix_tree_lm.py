"""Scoring texts with a probabilistic suffix tree over words, and with plain word counts beside it.

A word is predicted from the words just before it, back to where they have ``CONTEXT_LETTERS``
letters: one long word or several short ones.  Such a context is a state of the tree if what
follows it diverges enough from the words' overall shares; otherwise, and for what a state has
not seen, the root predicts the word.  The root knows how often each word occurs and deals what
it discounts by spelling, with a small suffix tree over letters, so that a word never seen
before gets as much as its spelling deserves.

Word and context counts grow with the corpus, so they stay spread over Spark's tasks.  Texts are
dealt into blocks.  Each block sends its distinct words and contexts, as sorted hashes with their
counts, to the tasks that keep them, and these answer with totals in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import arrays
from eventflow.llm.arrays import mix, span_hashes, texts, word_spans
from eventflow.llm.tables import read_corpus, stored

DEPTH = 6  # letters of context at most
SMALLEST_SHARE = 2e-5  # of all letters, that a context must precede; so there are at most DEPTH / SMALLEST_SHARE states
DIVERGENCE = 6.0  # nats that a state must save over its suffix, on the texts it is learned from
DISCOUNT = 0.75  # of an occurrence, taken from each word for the tree to deal out
CONTEXT_LETTERS = 10  # of the words that predict the next one
CONTEXT_DIVERGENCE = 4.0  # nats that a context must save over the words' overall shares
CONTEXT_DISCOUNT = 0.6  # of an occurrence, taken from each word after a context for the root to deal out
BLOCK_BYTES = 12_000_000  # of text that a task holds at once, with some twenty times as much beside it
COMMON = 16  # words with a share of 2**-COMMON or more are told apart by how common they are; there are 2**COMMON at most
SPELLED_WORDS = 50_000  # whose letters are held at once
HASHED_BYTES = 400_000  # of text whose words are hashed at once
SCORED_TOKENS = 200_000  # whose probabilities are held at once
END_OF_TEXT = 1  # stands for the end of a text among the hashes of words

LN10 = np.log(10)
_WORD_BITS = 18
_EDGE, _END = 0x20, 0x0A  # before and after a word; after the last one.  Neither occurs in words.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = HASHED_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose words are hashed at once."""
    return arrays.slices(batches, column, limit)


def spans(size: int, limit: int = SCORED_TOKENS) -> Iterator[slice]:
    """``size`` places, at most ``limit`` at a time."""
    return (slice(k, min(k + limit, size)) for k in range(0, size, limit))


def lowered_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A to Z in lower case, and start, end and text of each word."""
    data, at = texts(column)
    data = _LOWER[data]
    return data, *word_spans(data, at)


def grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every letter of the given words, and the edge after each, with up to ``DEPTH`` letters before it.

    A gram is a number: the context's bytes, the nearest lowest, above the byte that follows.
    Returns the grams and how many bytes of context each has.
    """
    sizes = ends - starts + 1
    first = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(first, sizes)  # of the letter in its word
    at = np.repeat(starts, sizes) + place
    padded = np.concatenate([data, np.zeros(1, np.uint8)])
    letters = np.where(place == np.repeat(sizes - 1, sizes), np.uint8(_EDGE), padded[at])
    out = letters.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        before = np.where(place > k - 1, padded[at - k], np.uint8(_EDGE)).astype(np.uint64)
        out |= np.where(place >= k - 1, before, np.uint64(0)) << np.uint64(8 * k)
    return out, np.minimum(place + 1, DEPTH)


@dataclass
class SuffixTree:
    """Per depth: the states' contexts with their totals and number of successors, and counts of their grams."""

    states: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    counts: list[tuple[np.ndarray, np.ndarray]]

    def logs(self, found: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last letter after its context."""
        p = np.full(len(found), 1 / 256)
        for k, ((contexts, totals, kinds), (keys, n)) in enumerate(zip(self.states, self.counts, strict=True)):
            if not len(contexts):
                continue
            key = found & np.uint64((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(contexts, key >> np.uint64(8)), len(contexts) - 1)
            state = (contexts[at] == key >> np.uint64(8)) & (depth >= k)
            here = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            seen = np.where(keys[here] == key, n[here], 0)
            p = np.where(state, (seen + kinds[at] * p) / (totals[at] + kinds[at]), p)
        return np.log10(p)


def grow(rows: list[tuple[int, int, int]]) -> SuffixTree:
    """Build the tree from (depth, gram, count) of all contexts that are frequent enough."""
    table = np.array(rows, dtype=np.int64).reshape(-1, 3)
    tree, shorter = SuffixTree([], []), None
    for k in range(DEPTH + 1):
        own = table[table[:, 0] == k]
        own = own[np.argsort(own[:, 1])]
        keys, n = own[:, 1].astype(np.uint64), own[:, 2].astype(float)
        contexts, at, kinds = np.unique(keys >> np.uint64(8), return_inverse=True, return_counts=True)
        totals = np.bincount(at, n, len(contexts))
        share = n / totals[at] if len(n) else n
        if shorter is not None and len(n):
            # what follows the context against what follows its suffix, which is as frequent at least
            before = shorter[1][np.searchsorted(shorter[0], keys & np.uint64((1 << 8 * k) - 1))]
            kept = np.bincount(at, n * np.log(share / before), len(contexts)) >= DIVERGENCE
        else:
            kept = np.ones(len(contexts), dtype=bool)
        tree.states.append((contexts[kept], totals[kept], kinds[kept].astype(float)))
        tree.counts.append((keys[kept[at]], n[kept[at]]) if len(n) else (keys, n))
        shorter = (keys, share)
    return tree


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    if not len(keys):
        return keys, n
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
    return keys[order][first], np.add.reduceat(n[order], first)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values in order, where one of each stands, and the place of every value among them."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(values), dtype=np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return ordered[new], order[new], place


def spelled_counts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams of the given words, each below the byte for its depth, and how often they occur; for some words at a time."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in spans(len(starts), SPELLED_WORDS):
        letters, depth = grams(data, starts[part], ends[part])
        letters |= depth.astype(np.uint64) << np.uint64(56)
        found.append(summed(letters, np.ones(len(letters), dtype=np.int64)))
    return summed(*map(np.concatenate, zip(*found, strict=True)))


def distinct_by_range(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ``bits`` bits in order, and the place of every value among them; sorts a range of values at a time."""
    ranges = (values >> np.uint64(bits - 4)).astype(np.uint8)
    place, found, before = np.empty(len(values), dtype=np.int32), [values[:0]], 0
    for k in range(16):
        at = np.flatnonzero(ranges == k)
        own, _, place_there = distinct(values[at])
        place[at] = place_there + np.int32(before)
        found.append(own)
        before += len(own)
    return np.concatenate(found), place


def learned_counts(training: DataFrame) -> DataFrame:
    """Counts of words (depth -1, by hash) and of letters after their longest contexts (by depth) over all training texts."""

    def out(pieces: list, rows: int) -> pa.RecordBatch:
        offsets = np.cumsum([0, *(len(p[0]) for p in pieces[:-1])])
        data, hashes, n = (np.concatenate([p[k] for p in pieces]) for k in (0, 3, 4))
        starts, ends = (np.concatenate([p[k] + at for p, at in zip(pieces, offsets, strict=True)]) for k in (1, 2))
        words, one, place = distinct(hashes)
        # each word once: the letters are for words that counts know little of
        letters, times = spelled_counts(data, starts[one], ends[one])
        letters, times = summed(np.r_[letters, np.uint64(_END | _EDGE << 8 | 1 << 56)], np.r_[times, 1])
        return pa.RecordBatch.from_arrays([
            pa.array(np.r_[np.full(len(words) + 1, -1), (letters >> np.uint64(56)).astype(np.int64)].astype(np.int32)),
            pa.array(np.r_[words, np.uint64(END_OF_TEXT), letters & np.uint64((1 << 56) - 1)].view(np.int64)),
            pa.array(np.r_[np.bincount(place, n, len(words)).astype(np.int64), rows, times]),
        ], ["depth", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, rows, size = [], 0, 0
        for batch in arrays.slices(batches, "text"):
            for part in slices([batch], "text"):
                data, starts, ends, _ = lowered_words(part.column("text"))
                _, one, place = distinct(hashes := span_hashes(data, starts, ends))
                pieces.append((data, starts[one], ends[one], hashes[one], np.bincount(place, minlength=len(one))))
                rows, size = rows + part.num_rows, size + len(data)
            if size > BLOCK_BYTES:
                yield out(pieces, rows)
                pieces, rows, size = [], 0, 0
        if pieces:
            yield out(pieces, rows)

    return training.select("text").mapInArrow(run, "depth int, key long, n long").groupBy("depth", "key").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, letters: int) -> list[tuple[int, int, int]]:
    """Grams, with contexts of every length, whose context precedes ``SMALLEST_SHARE`` of all letters at least."""
    each = counts.filter("depth >= 0").select(F.explode(F.sequence(F.lit(0), "depth")).alias("depth"), "key", "n")
    shorter = each.withColumn("key", F.expr("key & (shiftleft(1L, 8 * (depth + 1)) - 1)"))
    found = stored(shorter.groupBy("depth", "key").agg(F.sum("n").alias("n")), "language-model-letters").withColumn("context", F.shiftright("key", 8))
    totals = found.groupBy("depth", "context").agg(F.sum("n").alias("total")).filter(F.col("total") >= letters * SMALLEST_SHARE)
    rows = found.join(F.broadcast(totals), ["depth", "context"])  # at most DEPTH / SMALLEST_SHARE contexts
    return [tuple(r) for r in rows.select("depth", "key", "n").collect()]


@dataclass
class Tokens:
    """The tokens of a block of texts: distinct ones, where each stands, and the contexts that they follow."""

    keys: np.ndarray  # hashes of the distinct tokens, in order
    place: np.ndarray  # of every token among them
    row: np.ndarray  # text of every token
    spelled: tuple[np.ndarray, np.ndarray, np.ndarray]  # bytes, and start and end of each distinct word in them
    contexts: np.ndarray  # hash of the words before every token


def tokenized(block: pa.Table) -> Tokens:
    """Words of every text of a block, an end after each, and what comes before them.

    Each slice of the block is reduced to what is kept of it before the next one is read.
    """
    room = pc.sum(pc.binary_length(block.column("text"))).as_py() or 0
    most = (room + 3 * block.num_rows) // 2 + 1  # tokens: words have a letter and a space at least, the last one of a text may lack the latter
    letters_of, place, row_of, contexts = np.empty(room, np.uint8), np.empty(most, np.int32), np.empty(most, np.int32), np.empty(most, np.uint64)
    pieces, size, rows, kinds, tokens = [], 0, 0, 0, 0
    for part in slices(block.to_batches(), "text"):
        data, starts, ends, row = lowered_words(part.column("text"))
        at = np.searchsorted(row, np.arange(part.num_rows + 1))
        starts, ends = np.insert(starts, at[1:], 0), np.insert(ends, at[1:], 0)  # an end has no letters
        at += np.arange(part.num_rows + 1)
        last = at[1:] - 1
        hashes = span_hashes(data, starts, ends)
        hashes[last] = END_OF_TEXT
        sizes = ends - starts
        sizes[last] = 1
        letters = np.r_[0, np.cumsum(sizes)]
        row = np.repeat(np.arange(part.num_rows), np.diff(at))
        begin = np.searchsorted(letters, letters[:-1] - CONTEXT_LETTERS, side="right") - 1
        opening = begin < at[row]  # the context reaches the start of the text
        words, one, among = distinct(hashes)
        pieces.append((words, starts[one] + size, ends[one] + size))
        here = slice(tokens, tokens + len(hashes))
        contexts[here] = mix(span_hashes(hashes, np.where(opening, at[row], begin), np.arange(len(hashes))) ^ opening.astype(np.uint64))
        place[here], row_of[here], letters_of[size : size + len(data)] = among + np.int32(kinds), row + rows, data
        size, rows, kinds, tokens = size + len(data), rows + part.num_rows, kinds + len(words), here.stop
    words, starts, ends = map(np.concatenate, zip(*pieces, strict=True))
    keys, one, merged = distinct(words)
    word = one[keys != END_OF_TEXT]
    for part in spans(tokens):
        place[part] = merged[place[part]]
    return Tokens(keys, place[:tokens], row_of[:tokens], (letters_of, starts[word], ends[word]), contexts[:tokens])


def owners(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Which of ``parts`` keeps each key of ``bits`` bits; rises with the keys."""
    return ((keys >> np.uint64(bits - 30)) * np.uint64(parts) >> np.uint64(30)).astype(np.int64)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers with all lowest bytes first and all highest last, so that small ones compress well.

    Bytes that are zero in all of them are left out; how many are left comes first.
    """
    if not len(values):
        return b""
    values = values.astype(np.uint64)
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    return bytes([width]) + values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, : len(planes)] = planes.T
    return out.view(np.uint64).reshape(-1)


def squeezed(values: np.ndarray) -> bytes:
    """``packed`` numbers, compressed; how long they were comes first."""
    data = packed(values)
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True) if data else data


def unsqueezed(data: bytes) -> np.ndarray:
    return unpacked(pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True) if data else data)


def spellings(tree: SuffixTree, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """log10 of the probability of each word's letters and the edge after it, for some words at a time."""
    out = np.zeros(len(starts))
    for part in spans(len(starts), SPELLED_WORDS):
        after, depth = grams(data, starts[part], ends[part])
        after, _, where = distinct(after | depth.astype(np.uint64) << np.uint64(56))
        logs = tree.logs(after & np.uint64((1 << 56) - 1), (after >> np.uint64(56)).astype(np.int64))[where]
        lengths = ends[part] - starts[part] + 1
        out[part] = np.add.reduceat(logs, np.cumsum(lengths) - lengths)
    return out


def gathered(keys: pa.ChunkedArray, counts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys that blocks sent, their total counts, where each sent key is among them, and where each block's end."""
    sent = [np.cumsum(unsqueezed(x)) for x in keys.to_pylist()]
    merged, _, place = distinct(np.concatenate(sent))
    n = np.bincount(place, np.concatenate([unsqueezed(x) for x in counts.to_pylist()]), len(merged))
    return merged, n, place, np.cumsum([len(x) for x in sent])[:-1]


def states(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context and word: the word's own probability there, and the part of the root's that is added.

    A key is a context's hash above ``_WORD_BITS`` bits for the word, of which the lowest four say how common it is.
    """
    if not len(keys):
        return n, n
    new = np.r_[True, keys[1:] >> np.uint64(_WORD_BITS) != keys[:-1] >> np.uint64(_WORD_BITS)]
    at, first = np.cumsum(new) - 1, np.flatnonzero(new)
    total, kinds = np.add.reduceat(n, first), np.add.reduceat((n > 0).astype(float), first)
    share = n / np.maximum(total, 1)[at]
    saved = n * (np.log(np.maximum(share, 1e-300)) + np.log(2) * ((keys & np.uint64(15)).astype(float) + 1))
    state = (np.add.reduceat(saved, first) >= CONTEXT_DIVERGENCE) & (total > 0)
    own = np.where(state[at], np.maximum(n - CONTEXT_DISCOUNT, 0) / np.maximum(total, 1)[at], 0)
    return own, np.where(state, CONTEXT_DISCOUNT * kinds / np.maximum(total, 1), 1)[at]


def scored(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10).

    ``docs`` has doc_id and text; other columns are ignored.  Both models learn from the rows for
    which ``held_out`` is not true.  A token is a word, with A to Z in lower case, or the end
    of a text; ``base_score`` uses word counts plus one.  Null texts count as empty: they are
    an end alone.  Repeated rows count as often as they occur.
    Texts learned from are found in the counts themselves and score far higher than others, so
    compare scores only among held-out texts, or only among the rest.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(learned_counts(docs.filter("not held_out")), "language-model-counts")
    is_word = F.col("depth") == -1
    total, kinds, letters = (x or 0 for x in counts.agg(F.sum(F.when(is_word, F.col("n"))), F.count_if(is_word), F.sum(F.when(~is_word, F.col("n")))).first())
    tree = spark.sparkContext.broadcast(grow(frequent(counts, letters)))
    often = counts.filter(is_word & (F.col("n") >= total / 2**COMMON)).select("key", "n").collect()  # 2**COMMON rows at most
    table = np.array(sorted((r["key"] % 2**64, int(np.log2(total / r["n"]))) for r in often) or [(0, COMMON)], dtype=np.uint64)
    common = spark.sparkContext.broadcast(table)

    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    parts = 2 * blocks
    context_bits = 30 + int(parts).bit_length()
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int"))

    def context_keys(found: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of context and word of a block, and where every token's is among them; uses the contexts up."""
        words, classes = common.value[:, 0], common.value[:, 1]
        at = np.minimum(np.searchsorted(words, found.keys), len(words) - 1)
        rare = np.where(words[at] == found.keys, np.minimum(classes[at], np.uint64(15)), np.uint64(15))
        word = (found.keys >> np.uint64(20) & np.uint64((1 << _WORD_BITS - 4) - 1)) << np.uint64(4) | rare
        keys, found.contexts = found.contexts, found.contexts[:0]
        for part in spans(len(keys)):
            keys[part] = keys[part] >> np.uint64(64 - context_bits) << np.uint64(_WORD_BITS) | word[found.place[part]]
        return distinct_by_range(keys, context_bits + _WORD_BITS)

    def ask(block: pa.Table) -> pa.Table:
        """What a block has to know, a row for each part that keeps some of it, with what the block adds to the counts."""
        found = tokenized(block)
        learned = (~block.column("held_out").to_numpy())[found.row]
        pairs, pair = context_keys(found)
        columns = {}
        for name, keys, place, bits in (("words", found.keys, found.place, 64), ("pairs", pairs, pair, context_bits + _WORD_BITS)):
            n = np.zeros(len(keys), dtype=np.int32)
            for part in spans(len(place)):
                np.add.at(n, place[part][learned[part]], 1)
            bounds = np.searchsorted(owners(keys, bits, parts), np.arange(parts + 1))
            owned = list(zip(bounds[:-1], bounds[1:], strict=True))
            columns[name] = [squeezed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in owned]
            columns[f"{name}_n"] = [squeezed(n[a:b]) for a, b in owned]
        number = np.full(parts, block.column("block")[0].as_py(), np.int32)
        out = pa.table({"block": number, "part": np.arange(parts, dtype=np.int32)} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})
        return out.filter(pa.array([bool(a or b) for a, b in zip(columns["words"], columns["pairs"], strict=True)]))

    def answer(asked: pa.Table) -> pa.Table:
        """Totals over all blocks for the words, and the states' predictions for the pairs, in the order asked."""
        _, n, place, ends = gathered(asked.column("words"), asked.column("words_n"))
        columns = {"n": [squeezed(x) for x in np.split(n[place], ends)]}
        pairs, n, place, ends = gathered(asked.column("pairs"), asked.column("pairs_n"))
        for name, values in zip(("own", "rest"), states(pairs, n), strict=True):
            columns[name] = [squeezed(x) for x in np.split(values.astype(np.float32).view(np.uint32)[place], ends)]
        return pa.table({"block": asked.column("block"), "part": asked.column("part")} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})

    asked = dealt.groupBy("block").applyInArrow(ask, "block int, part int, words binary, words_n binary, pairs binary, pairs_n binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block int, part int, n binary, own binary, rest binary")

    def score(block: pa.Table, answered: pa.Table) -> pa.Table:
        found, answered = tokenized(block), answered.sort_by("part")
        pair = context_keys(found)[1]
        c = np.concatenate([unsqueezed(x) for x in answered.column("n").to_pylist()]).astype(float)
        own, rest = (np.concatenate([unsqueezed(x).astype(np.uint32) for x in answered.column(name).to_pylist()]).view(np.float32) for name in ("own", "rest"))

        spelled = np.full(len(c), tree.value.logs(np.array([_END | _EDGE << 8], dtype=np.uint64), np.array([1]))[0])
        spelled[found.keys != END_OF_TEXT] = spellings(tree.value, *found.spelled)
        spelled += np.log10(DISCOUNT * kinds / total) if total else 0.0
        root = np.where(c > 0, np.logaddexp(np.log(np.maximum(c - DISCOUNT, 1e-300) / max(total, 1)), spelled * LN10) / LN10, spelled)

        base = np.log10((c + 1) / (total + kinds + 1))
        n_known, base_score, score = np.zeros(block.num_rows, np.int64), np.zeros(block.num_rows), np.zeros(block.num_rows)
        for part in spans(len(pair)):
            row, place, here = found.row[part], found.place[part], own[pair[part]]
            result = root[place] + np.log10(rest[pair[part]], dtype=float)
            seen = np.flatnonzero(here)
            result[seen] = np.logaddexp(np.log(here[seen], dtype=float), result[seen] * LN10) / LN10
            np.add.at(n_known, row[c[place] > 0], 1)
            np.add.at(base_score, row, base[place])
            np.add.at(score, row, result)
        return pa.table({
            "doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
            "n_tokens": np.bincount(found.row, minlength=block.num_rows),
            "n_known": n_known,
            "train_tokens": np.full(block.num_rows, total),
            "base_score": base_score, "score": score,
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents of the corpus; one in seven is held out from learning."""
    return scored(read_corpus(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
