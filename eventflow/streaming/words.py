"""Continuous text-stream jobs: an updatable word count, bucketed text files and per-line running counts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from eventflow.plans.words import tokens_of, word_count_of
from eventflow.session import job_folder
from eventflow.sinks.files import bucketed_parquet_sink, bucketed_text_sink
from eventflow.sources.tables import ARRIVAL_ORDER, read_table
from eventflow.streaming.replay import replay

SHANGHAI = "Asia/Shanghai"


def _replay_lines(spark: SparkSession, base: str, folder: str, chunks: int, consume) -> None:
    replay(read_table(spark, base, "word_lines"), ARRIVAL_ORDER["word_lines"], folder + "/input", chunks, consume)


def run_word_count(stream: DataFrame, folder: str) -> None:
    """Keep each word's total up to date: every micro-batch appends the totals that changed.

    The aggregation state lives in the query checkpoint; the update rows of a
    micro-batch go to their own folder, which a replay of that batch
    overwrites, so totals are neither lost nor counted twice after a restart.
    """
    counts = word_count_of(tokens_of(stream))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/updates/batch_id={batch_id}")

    (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", folder + "/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def current_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The result table: each word's latest total."""
    updates = spark.read.parquet(folder + "/updates")
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def word_count_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Word count as a continuous job over the text stream in arrival order; each word's latest total."""
    folder = job_folder(spark, "word_count_stream", run_id)
    _replay_lines(spark, base, folder, chunks, lambda stream: run_word_count(stream, folder))
    return current_word_counts(spark, folder)


def text_bucket_sink(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None,
                     max_records_per_file: int = 10_000) -> DataFrame:
    """Write the text stream unchanged into hourly folders of arrival time in Asia/Shanghai; read it back."""
    folder = job_folder(spark, "text_bucket_sink", run_id)

    def write(stream: DataFrame) -> None:
        bucketed_text_sink(stream, folder + "/text", "line", "arrival", SHANGHAI, folder + "/checkpoint",
                           max_records_per_file).awaitTermination()

    _replay_lines(spark, base, folder, chunks, write)
    back = spark.read.schema("value STRING, bucket STRING").option("lineSep", "\n").text(folder + "/text")
    return back.select("bucket", F.col("value").alias("line"))


RUNNING_SCHEMA = "word STRING, count BIGINT, arrival_us BIGINT"


def _running_count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per word: the running count of its rows in arrival order, carried across micro-batches.

    This is called once a word, and most words have a single row in a micro-batch, so only longer ones are sorted.
    """
    parts = list(batches)
    rows = parts[0] if len(parts) == 1 else pd.concat(parts)
    if len(rows) > 1:
        rows = rows.sort_values(["arrival_us", "seq"], kind="stable")
    seen = state.get[0] if state.exists else 0
    last = seen + len(rows)
    state.update((last,))
    yield pd.DataFrame({"word": [key[0]] * len(rows), "count": range(seen + 1, last + 1), "arrival_us": rows["arrival_us"].values})


def running_line_counts(stream: DataFrame) -> DataFrame:
    """For every line, taken whole as the word, the number of equal lines so far.

    Times go through pandas as whole microseconds, as it converts timestamps anew for every word.
    """
    lines = stream.select(F.col("line").alias("word"), F.unix_micros("arrival").alias("arrival_us"), "seq")
    counted = lines.groupBy("word").applyInPandasWithState(_running_count, RUNNING_SCHEMA, "seen BIGINT", "append", "NoTimeout")
    return counted.select("word", "count", F.timestamp_micros("arrival_us").alias("arrival"))


def _next_counts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How often a word had come before each of its rows, one Arrow batch at a time."""
    seen = state.get[0] if state.exists else 0
    for rows in batches:
        yield pd.DataFrame({"word": [key[0]] * len(rows), "before": range(seen, seen + len(rows))})
        seen += len(rows)
    state.update((seen,))


def running_word_counts(lines: DataFrame) -> DataFrame:
    """A row for every word of a stream of lines, with how often the word has come so far."""
    words = tokens_of(lines).select(F.col("token").alias("word"))
    seen = words.groupBy("word").applyInPandasWithState(_next_counts, "word STRING, before BIGINT", "seen BIGINT", "append", "NoTimeout")
    return seen.select("word", (F.col("before") + 1).alias("count"))


def word_count_parquet_sink(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Every running count update written to y/m/d/h Parquet folders (Asia/Shanghai arrival); read back."""
    folder = job_folder(spark, "word_count_parquet_sink", run_id)

    def write(stream: DataFrame) -> None:
        bucketed_parquet_sink(running_line_counts(stream), folder + "/parquet", "arrival", SHANGHAI,
                              folder + "/checkpoint", ["word", "count"]).awaitTermination()

    _replay_lines(spark, base, folder, chunks, write)
    schema = "word STRING, count BIGINT, y STRING, m STRING, d STRING, h STRING"
    return spark.read.schema(schema).parquet(folder + "/parquet")


WORD_COUNT_PARQUET_SINK_SQL = """
SELECT line AS word, row_number() OVER (PARTITION BY line ORDER BY arrival, seq) AS count,
       strftime(timezone('Asia/Shanghai', arrival), '%Y') AS y, strftime(timezone('Asia/Shanghai', arrival), '%m') AS m,
       strftime(timezone('Asia/Shanghai', arrival), '%d') AS d, strftime(timezone('Asia/Shanghai', arrival), '%H') AS h
FROM word_lines
"""

TEXT_BUCKET_SINK_SQL = """
SELECT strftime(timezone('Asia/Shanghai', arrival), '%Y-%m-%d-%H') AS bucket, line FROM word_lines
"""
