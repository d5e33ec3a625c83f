"""Periodic runs, shards and manifests against plain versions, on small made-up rows that include odd ones."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import merkle, periodic_runs, sharding
from eventflow.llm.arrays import mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, slot string, shard string, root string, runs string"


def rows() -> list[tuple]:
    """Made-up texts: null, empty, blank, very long, repetitive and repeated rows; clashing extra columns."""
    rng = random.Random(5)
    phrase = [f"w{rng.randrange(40)}" for _ in range(90)]
    texts = [
        None, "", " \t\n", "one", "spam " * 11, "spam " * 12, "ab cd\n" * 40 + "end", " ".join(phrase * 3), " ".join(phrase * 2)[3:],
        " ".join(phrase[:50] * 2 + phrase[:20]), " ".join((["x"] * 30 + ["y"]) * 4), " ".join(f"w{rng.randrange(3)}" for _ in range(3000)),
        "long " * 30_000, "é ü " * 9, "a b " * 14,
    ]
    made = [(k, t, [None, "s", "ß", "a"][k % 4], "x", "y", "z", "w") for k, t in enumerate(texts)]
    made += [(100 + k, f"text {k}", "hot", None, None, None, None) for k in range(300)]
    return [*made, made[7], made[7], (None, "no id " * 20, None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_runs(words: list) -> list[tuple]:
    """Every maximal stretch of each period, the smallest period of a stretch only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(12, 2 * period):
                found.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_words_equal_those_found_lag_by_lag():
    rng = random.Random(1)
    for trial in range(600):
        letters, words = rng.choice([1, 2, 2, 3, 5, 50]), []
        while len(words) < rng.randint(0, 300):
            words += [rng.randrange(letters) for _ in range(rng.randint(1, 60))] * rng.choice([1, 1, 2, 4])
        if trial % 5 == 0:  # Fibonacci words hold as many runs as a text can
            words, after = [0], [0, 1]
            while len(words) < 200:
                words, after = after, after + words
        found = periodic_runs.periodic_runs(mix(np.array([*words, 99], dtype=np.uint64) + np.uint64(7)), len(words))
        assert list(zip(*(x.tolist() for x in found), strict=True)) == plain_runs(words)


def test_runs_and_collapsed_texts(docs, empty):
    expected = Counter()
    for doc_id, text, *_ in rows():
        words = WORD.findall(text or "")
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        gone = set().union(*(range(s + p, s + n) for s, n, p in runs))
        expected[doc_id, tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = periodic_runs.with_periodic_runs(docs).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in found) == expected
    assert periodic_runs.with_periodic_runs(empty).count() == 0


def test_time_for_runs_grows_with_the_text_however_repetitive():
    values = np.append(np.zeros(1_000_000), 1).astype(np.uint64)
    phrases = periodic_runs.phrase_hashes(values, 1_000_000)
    for scale in range(3, 19):
        at, _ = periodic_runs.seeds(phrases[scale - 1], 1 << (scale - 1))
        assert len(at) <= 2 * len(values)


def test_shards_hold_every_row_once(docs, empty, scratch):
    found = sharding.write_shards(docs, scratch + "/shards", shards=8, seed=3, bucket_bytes=20_000)
    assert found.columns == ["doc_id", "text", "source", "root", "runs", "slot", "shard"]
    read = found.collect()
    assert Counter((r.doc_id, r.text, r.source) for r in read) == Counter(r[:3] for r in rows())
    slots = defaultdict(list)
    for r in read:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(s) for s in slots.values()]
    assert max(sizes) - min(sizes) <= 1
    again = sharding.write_shards(docs.repartition(2), scratch + "/again", shards=8, seed=3, bucket_bytes=20_000)
    place = lambda table: Counter((r.doc_id, r.text, r.shard, r.slot) for r in table)
    assert place(again.collect()) == place(read)
    other = sharding.write_shards(docs, scratch + "/other", shards=8, seed=4, bucket_bytes=20_000)
    assert place(other.collect()) != place(read)
    assert sharding.write_shards(empty, scratch + "/empty").count() == 0
    few = sharding.write_shards(docs.limit(3), scratch + "/few").collect()
    assert sorted(r.slot for r in few) == [0, 0, 0]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and for each leaf what stands before and after its node on each level."""
    paths, level = [[] for _ in nodes], nodes
    where = list(range(len(nodes)))
    while len(level) > 1:
        for path, (leaf, at) in zip(paths, enumerate(where), strict=True):
            low = at - at % 16
            path.append(("".join(level[low:at]), "".join(level[at + 1 : low + 16])))
            where[leaf] = at // 16
        level = [digest(*level[k : k + 16]) for k in range(0, len(level), 16)]
    return level[0], paths


def test_manifest_equals_trees_built_row_by_row(docs, empty):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees = defaultdict(list)
    for doc_id, text, source, *_ in rows():
        trees[source].append((doc_id is not None, doc_id or 0, digest(value(doc_id), value(text))))
    built = {s: (leaves := [leaf for *_, leaf in sorted(trees[s])], *plain_tree(leaves)) for s in sorted(trees, key=lambda s: (s is not None, (s or "").encode()))}
    root, tops = plain_tree([subroot for _, subroot, _ in built.values()])
    expected = Counter()
    for (source, (leaves, subroot, paths)), top in zip(built.items(), tops, strict=True):
        for leaf, path in zip(leaves, paths, strict=True):
            expected[source, leaf, subroot, root, tuple(path + top)] += 1
    named = docs.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("text")))
    found = merkle.with_proofs(named, "source", "doc_id", "leaf")
    assert Counter((r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()) == expected
    assert found.filter(merkle.folded(F.col("leaf")) != F.col("root")).count() == 0
    assert found.filter(merkle.folded(F.sha2("leaf", 256)) == F.col("root")).count() == 0
    assert merkle.with_proofs(empty, "source", "doc_id", "text").count() == 0
    lone = merkle.with_proofs(named.filter("doc_id = 3"), "source", "doc_id", "leaf").first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []


def test_values_that_read_alike_when_joined_have_different_digests(spark):
    pairs = spark.createDataFrame([("a", "1:b"), ("a1:b", ""), ("a", None), (None, "a"), ("-", "a")], "x string, y string")
    assert pairs.select(merkle.row_digest(F.col("x"), F.col("y"))).distinct().count() == 5
