"""Quality filtering by weak supervision: rules vote, and the data says how far to trust each rule.

Every rule looks at one measure of a text and votes good, bad or abstains.  No labels
are used: expectation-maximisation over the counts of vote patterns (at most three to
the number of rules, whatever the size of the corpus) estimates how often each rule
votes which way on good and on bad documents, and with that the probability that a
document with a given pattern is good.  All of it is DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import NOT_SPACE, SPACE_CLASS, read_corpus, stored

GOOD, ABSTAIN, BAD = 1, 0, -1

#: Characters that prose rarely holds.
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5  # words


def measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules look at; a null text has no words.

    n_words and word_chars (code points in words), n_symbols, n_lines and n_dup_lines
    (lines with a word; those equal to an earlier line), n_repeat_words (words in windows
    of five that occur twice or more in the text), n_distinct_words, n_upper, n_exclaims.
    Repeated words are found by sorting the hashes of a text's windows, so long texts cost
    little more per word than short ones.
    """
    text = F.coalesce("text", F.lit(""))
    count_of = lambda chars: F.regexp_count(text, F.lit(chars))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(NOT_SPACE))
    out = (
        docs.withColumn("_words", F.transform(F.array_remove(F.split(text, SPACE_CLASS), ""), lambda w: F.xxhash64(w)))
        .withColumn("_lines", F.transform(lines, lambda x: F.xxhash64(x)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(reduce(lambda t, c: F.replace(t, F.lit(c)), " \t\n\x0b\x0c\r", text)).cast("long"))
        .withColumn("n_symbols", count_of(SYMBOLS).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_distinct_words", F.size(F.array_distinct("_words")).cast("long"))
        .withColumn("n_upper", count_of("[A-Z]").cast("long"))
        .withColumn("n_exclaims", count_of("!").cast("long"))
    )
    window = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW)))
    starts = F.when(F.size("_words") >= WINDOW, F.sequence(F.lit(0), F.size("_words") - WINDOW)).otherwise(F.array().cast("array<int>"))
    out = out.withColumn("_windows", F.transform(starts, window))
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_ordered", F.when(repeats, ordered))
    same = lambda x, k: F.get("_ordered", k)["h"] == x["h"]
    twice = F.filter("_ordered", lambda x, k: F.coalesce(same(x, k - 1), F.lit(False)) | F.coalesce(same(x, k + 1), F.lit(False)))
    out = out.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x["i"])))
    fresh = lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_twice", k + 1) - x, F.lit(WINDOW)))
    covered = F.aggregate(F.transform("_twice", fresh), F.lit(0), lambda a, x: a + x)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_ordered", "_twice"
    )


def base_failed() -> Column:
    """Documents that no vote can save: under ten words, or over a fifth of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """One vote per rule, from the measures of a text.

    A rule that looks for one kind of junk abstains when it finds none: that a text has no
    symbols says nothing about its repetitions.
    """
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    against = lambda bad: F.when(bad, BAD).otherwise(ABSTAIN)
    size = share("word_chars", "n_words")
    variety = F.col("n_distinct_words") / F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    return {
        "symbols_per_word": against(share("n_symbols", "n_words") > 0.1),
        "symbols_per_char": against(share("n_symbols", "word_chars") > 0.02),
        "repeated_words": against(share("n_repeat_words", "n_words") > 0.2),
        "repeated_lines": against(share("n_dup_lines", "n_lines") > 0.5),
        "capitals": against(share("n_upper", "word_chars") > 0.4),
        "exclaims": against(share("n_exclaims", "n_words") > 0.25),
        "word_size": F.when((size < 2) | (size > 14), BAD).when((size > 3) & (size < 9), GOOD).otherwise(ABSTAIN),
        "variety": F.when(variety < 1.2, BAD).when(variety > 2.5, GOOD).otherwise(ABSTAIN),
    }


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log-odds of a good document, before any vote and for each rule's possible votes.

    ``patterns`` holds vote patterns and how many documents show each.  Each kind of junk is
    seen by few rules, so the first guess doubts every document with a vote against it; each
    round then re-estimates, for good and bad documents, how often each rule votes good,
    bad or abstains.
    """
    guess = [{0: 0.95, 1: 0.3}.get(votes.count(BAD), 0.05) for votes, _ in patterns]
    prior, weights = 0.0, []
    for _ in range(rounds):
        good = sum(p * n for p, (_, n) in zip(guess, patterns, strict=True))
        bad = sum(n for _, n in patterns) - good
        prior, weights = math.log((good + 1) / (bad + 1)), []
        for rule in range(len(patterns[0][0]) if patterns else 0):
            seen = {v: [1.0, 1.0] for v in (GOOD, ABSTAIN, BAD)}
            for p, (votes, n) in zip(guess, patterns, strict=True):
                seen[votes[rule]][0] += p * n
                seen[votes[rule]][1] += (1 - p) * n
            weights.append({v: math.log(g / (good + 3)) - math.log(b / (bad + 3)) for v, (g, b) in seen.items()})
        odds = (prior + sum(w[v] for w, v in zip(weights, votes, strict=True)) for votes, _ in patterns)
        guess = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    return prior, weights


def judged(measured: DataFrame) -> DataFrame:
    """Every row of ``measured`` (see ``measures``) with base_failed, quality (0 to 1) and kept.

    Further columns pass through unchanged, unless they carry the name of a result, which
    then replaces them.  Equal texts get equal verdicts.
    """
    votes = rules()
    names = [f"_vote_{c}" for c in votes]
    seen = measured.withColumns(dict(zip(names, votes.values(), strict=True))).withColumn("base_failed", base_failed())
    seen = stored(seen, "quality-votes")
    counted = seen.groupBy(*names).agg(F.count("*").alias("n")).collect()  # at most 3 ** len(votes) rows
    prior, weights = estimate([(tuple(r[:-1]), r[-1]) for r in counted])
    odds = F.lit(prior)
    for name, weight in zip(names, weights, strict=False):
        odds += F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    quality = 1 / (1 + F.exp(-odds))
    return seen.withColumn("quality", quality).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop(*names)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every document of the corpus."""
    found = judged(measures(read_corpus(spark, base, "documents").select("doc_id", "text")).drop("text"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
