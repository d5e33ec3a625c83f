"""Text-stream jobs: tokenizing, word counts, running folds, arrival windows and marker flushes.

Lines of ``word_lines`` arrive in ``(arrival, seq)`` order; tokens extend
that order with their position in the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import split_tokens
from eventflow.operators.scan import keyed_scan
from eventflow.operators.stateful import flush_on_marker as flush_on_marker_op
from eventflow.operators.watermark import range_buckets
from eventflow.operators.windows import sliding_count
from eventflow.sources.tables import read_table

TOKEN_ORDER = ["arrival", "seq", "pos"]


def tokens_of(lines: DataFrame, separators: str = " ,") -> DataFrame:
    """One row per token: the line's columns plus ``pos`` and ``token``."""
    return lines.select("*", F.posexplode(split_tokens("line", separators)).alias("pos", "token"))


def tokens(spark: SparkSession, base: str, separators: str = " ,") -> DataFrame:
    return tokens_of(read_table(spark, base, "word_lines"), separators)


def tokenize_lines(spark: SparkSession, base: str) -> DataFrame:
    """Each line split at spaces and commas, one row per word with its position."""
    return tokens(spark, base).select("seq", "pos", "token")


# Tokens of DuckDB's string_split keep trailing empties; the trailing separators are stripped first.
_TOKENS_SQL = r"""
WITH l AS (SELECT seq, arrival, line, regexp_replace(line, '[ ,]+$', '') AS s FROM word_lines),
tk AS (
  SELECT seq, arrival, CAST(u.pos - 1 AS INTEGER) AS pos, u.token
  FROM l, LATERAL (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                      ELSE regexp_split_to_array(s, '[ ,]') END) AS token,
                          generate_subscripts(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                      ELSE regexp_split_to_array(s, '[ ,]') END, 1) AS pos) u)
"""

TOKENIZE_LINES_SQL = _TOKENS_SQL + "SELECT seq, pos, token FROM tk"


def word_count_of(toks: DataFrame) -> DataFrame:
    return toks.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of every word (exact, case-sensitive)."""
    return word_count_of(tokens(spark, base))


WORD_COUNT_SQL = _TOKENS_SQL + "SELECT token AS word, count(*) AS count FROM tk GROUP BY token"


def running_counts(spark: SparkSession, base: str) -> DataFrame:
    toks = tokens(spark, base).withColumnRenamed("token", "word")
    return keyed_scan(toks, ["word"], TOKEN_ORDER, count="count")


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """For every token in arrival order, the running total of its word."""
    return running_counts(spark, base).select("seq", "pos", "word", F.col("count").cast("bigint"))


RUNNING_WORD_COUNT_SQL = _TOKENS_SQL + """
SELECT seq, pos, token AS word, row_number() OVER (PARTITION BY token ORDER BY arrival, seq, pos) AS count FROM tk
"""


def running_word_fold(spark: SparkSession, base: str, seed: int = 5) -> DataFrame:
    """A running fold per word: ``seed`` plus one per occurrence so far."""
    return running_counts(spark, base).select("seq", "pos", "word", (F.lit(seed) + F.col("count")).cast("bigint").alias("folded"))


RUNNING_WORD_FOLD_SQL = _TOKENS_SQL + """
SELECT seq, pos, token AS word, 5 + row_number() OVER (PARTITION BY token ORDER BY arrival, seq, pos) AS folded FROM tk
"""


def word_count_arrival_windows(spark: SparkSession, base: str, size_s: int = 10, slide_s: int = 5) -> DataFrame:
    """Word counts in 10 s arrival-time windows sliding by 5 s."""
    toks = tokens(spark, base).select(F.col("token").alias("word"), F.unix_micros("arrival").alias("_t"))
    size, slide = size_s * 1_000_000, slide_s * 1_000_000
    counts = sliding_count(toks, ["word"], "_t", size, slide, "count")
    return counts.select(
        "word",
        F.timestamp_micros(F.col("window_end") - size).alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        "count",
    )


WORD_COUNT_ARRIVAL_WINDOWS_SQL = _TOKENS_SQL + """
, x AS (SELECT token, epoch_us(arrival) // 5000000 * 5000000 - 5000000 * k AS ws FROM tk, range(0, 2) t(k))
SELECT token AS word, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, count(*) AS count
FROM x GROUP BY ALL
"""


def flush_on_marker_of(toks: DataFrame, marker: str = "END") -> DataFrame:
    """Marker flushes over the tokens of one stream, in token order."""
    return flush_on_marker_op(toks, "token", marker, TOKEN_ORDER)


def flush_on_marker(spark: SparkSession, base: str) -> DataFrame:
    """Words buffered until the marker word END, emitted as a count and a space-led text."""
    return flush_on_marker_of(tokens(spark, base))


FLUSH_ON_MARKER_SQL = _TOKENS_SQL + """
, m AS (SELECT *, sum(CASE WHEN token = 'END' THEN 1 ELSE 0 END) OVER (ORDER BY arrival, seq, pos ROWS UNBOUNDED PRECEDING) AS mc FROM tk),
b AS (SELECT mc AS seg, count(*) AS n, string_agg(' ' || token, '' ORDER BY arrival, seq, pos) AS text FROM m WHERE token <> 'END' GROUP BY mc)
SELECT m.seq AS marker_seq, m.pos AS marker_pos, CAST(b.n AS INTEGER) AS token_count, b.text
FROM m JOIN b ON b.seg = m.mc - 1 WHERE m.token = 'END'
"""


def co_map_streams(spark: SparkSession, base: str) -> DataFrame:
    """Two streams of different types mapped to text: offsets as decimals, lines with a suffix."""
    left = read_table(spark, base, "source_records").select(F.col("offset").cast("string").alias("value"))
    right = read_table(spark, base, "word_lines").select(F.concat("line", F.lit(" common on")).alias("value"))
    return left.unionByName(right)


CO_MAP_STREAMS_SQL = """
SELECT CAST("offset" AS VARCHAR) AS value FROM source_records
UNION ALL SELECT line || ' common on' FROM word_lines
"""


def co_flat_map_streams(spark: SparkSession, base: str) -> DataFrame:
    """Two streams flat-mapped to text: offsets as decimals, lines split into space-separated words."""
    left = read_table(spark, base, "source_records").select(F.col("offset").cast("string").alias("value"))
    right = tokens(spark, base, " ").select(F.col("token").alias("value"))
    return left.unionByName(right)


_SPACE_TOKENS_SQL = r"""
WITH l AS (SELECT seq, arrival, line, regexp_replace(line, ' +$', '') AS s FROM word_lines),
tk AS (
  SELECT seq, arrival, CAST(u.pos - 1 AS INTEGER) AS pos, u.token
  FROM l, LATERAL (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                      ELSE string_split(s, ' ') END) AS token,
                          generate_subscripts(CASE WHEN line = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                                      ELSE string_split(s, ' ') END, 1) AS pos) u)
"""

CO_FLAT_MAP_STREAMS_SQL = _SPACE_TOKENS_SQL + """
SELECT CAST("offset" AS VARCHAR) AS value FROM source_records UNION ALL SELECT token FROM tk
"""


def co_running_counter(
    spark: SparkSession, base: str, start: int = 1, left_step: int = 100, right_step: int = 2
) -> DataFrame:
    """A counter shared by a number stream and a word stream, reported after each event.

    Events of both streams are merged by time (numbers first at equal time);
    the step number and the counter are running sums over that one order,
    spread over order ranges.
    """
    left = read_table(spark, base, "source_records").select(
        F.col("emitted_at").alias("_t"),
        F.lit(0).alias("_side"),
        F.col("source").alias("_k1"),
        F.col("offset").alias("_k2"),
        F.col("attempt").cast("bigint").alias("_k3"),
        F.lit(left_step).alias("_w"),
    )
    right = tokens(spark, base, " ").select(
        F.col("arrival").alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast("string").alias("_k1"),
        F.col("seq").alias("_k2"),
        F.col("pos").cast("bigint").alias("_k3"),
        F.lit(right_step).alias("_w"),
    )
    merged = range_buckets(left.unionByName(right), "_t")
    order = ["_t", "_side", "_k1", "_k2", "_k3"]
    scanned = keyed_scan(merged, [], order, F.col("_range_bucket"), count="step", sums={"_total": F.col("_w")})
    return scanned.select(F.col("step").cast("bigint"), (F.lit(start) + F.col("_total")).cast("bigint").alias("counter"))


CO_RUNNING_COUNTER_SQL = _SPACE_TOKENS_SQL + """
, e AS (
  SELECT emitted_at AS t, 0 AS side, source AS k1, "offset" AS k2, CAST(attempt AS BIGINT) AS k3, 100 AS w FROM source_records
  UNION ALL SELECT arrival, 1, NULL, seq, pos, 2 FROM tk)
SELECT row_number() OVER o AS step, 1 + sum(w) OVER (o ROWS UNBOUNDED PRECEDING) AS counter
FROM e WINDOW o AS (ORDER BY t, side, k1, k2, k3)
"""
