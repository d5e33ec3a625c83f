"""Continuous jobs whose state is a small table carried from micro-batch to micro-batch.

The output of a micro-batch goes under ``folder/out/batch_id=N``.  Its state is kept by
``CarriedState``, so a batch replayed after a restart starts from the same state and overwrites
its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.stateful import flush_on_marker
from eventflow.plans.words import TOKEN_ORDER, tokens_of
from eventflow.session import job_folder
from eventflow.sources.tables import ARRIVAL_ORDER, read_table
from eventflow.streaming.replay import replay
from eventflow.streaming.state import CarriedState


class CarriedStateJob:
    """Base of a micro-batch job that carries one table; subclasses name its columns and implement ``step``."""

    carried: str

    def __init__(self, spark: SparkSession, folder: str):
        self.folder, self.state = folder, CarriedState(spark, folder + "/state")

    def step(self, batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Output and new state of a micro-batch, from its rows and the state before (empty at first)."""
        raise NotImplementedError

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.state.table("carried", self.state.last(batch_id), self.carried)
        out, state = self.step(batch, before)
        out.write.mode("overwrite").parquet(f"{self.folder}/out/batch_id={batch_id}")
        self.state.save(batch_id, {"carried": state})

    def run(self, stream: DataFrame, trigger_once: bool = False) -> None:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.folder + "/checkpoint")
        writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
        writer.start().awaitTermination()

    def output(self) -> DataFrame:
        return self.state.spark.read.parquet(self.folder + "/out").drop("batch_id")


SPAN = 10_000  # counts listed by one task at a time


def every_count(spans: DataFrame) -> DataFrame:
    """List as ``cnt`` all numbers from ``low`` to ``high``; a long span is dealt out in pieces, so no row holds it whole."""
    pieces = spans.where(F.col("low") <= F.col("high")).withColumn("low", F.explode(F.sequence("low", "high", F.lit(SPAN).cast("bigint"))))
    pieces = pieces.repartition("browser", "is_add", "low")
    return pieces.withColumn("cnt", F.explode(F.sequence("low", F.least(F.col("low") + SPAN - 1, "high"))))


class VisitChangelogJob(CarriedStateJob):
    """The retract changelog of visits per browser; the state is each browser's count so far."""

    carried = "browser STRING, cnt BIGINT"

    def step(self, batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        per_batch = batch.groupBy("browser").agg(
            F.min_by(F.col("page_url").isNotNull().cast("bigint"), F.col("seq")).alias("_first"),
            F.sum(F.col("page_url").isNotNull().cast("bigint")).alias("_added"),
        )
        joined = per_batch.join(state.withColumnRenamed("browser", "_b"), per_batch["browser"].eqNullSafe(F.col("_b")), "left")
        known = F.col("cnt").isNotNull()
        # a new browser adds c0..c; a known one retracts and re-adds from its previous count
        low_add = F.when(known, F.col("cnt") + 1).otherwise(F.col("_first"))
        low_retract = F.when(known, F.col("cnt")).otherwise(F.col("_first"))
        new_count = F.coalesce(F.col("cnt"), F.lit(0)) + F.col("_added")
        ranged = joined.select("browser", low_add.alias("_la"), low_retract.alias("_lr"), new_count.alias("_c"))
        spans = F.explode(F.array(F.struct(F.lit(True).alias("is_add"), F.col("_la").alias("low"), F.col("_c").alias("high")),
                                  F.struct(F.lit(False).alias("is_add"), F.col("_lr").alias("low"), (F.col("_c") - 1).alias("high"))))
        changed = every_count(ranged.select("browser", spans.alias("_s")).select("browser", "_s.*"))
        updated = ranged.select("browser", F.col("_c").alias("cnt"))
        untouched = state.join(per_batch.select(F.col("browser").alias("_b")), state["browser"].eqNullSafe(F.col("_b")), "left_anti")
        return changed.select("is_add", "browser", "cnt"), untouched.unionByName(updated)


class MarkerFlushJob(CarriedStateJob):
    """Marker flushes over a token stream; the state is the buffer after the last marker."""

    carried = "arrival TIMESTAMP, seq BIGINT, pos INT, token STRING"

    def __init__(self, spark: SparkSession, folder: str, marker: str = "END"):
        super().__init__(spark, folder)
        self.marker = marker

    def step(self, batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
        toks = state.unionByName(tokens_of(batch).select(*TOKEN_ORDER, "token"))
        out = flush_on_marker(toks, "token", self.marker, TOKEN_ORDER)
        last = toks.where(F.col("token") == self.marker).select(F.max(F.struct(*TOKEN_ORDER))).scalar()
        rest = toks.where(last.isNull() | (F.struct(*TOKEN_ORDER) > last))
        return out, rest


def web_visit_changelog_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """The per-browser visit-count changelog emitted by a continuous job over visits in seq order."""
    folder = job_folder(spark, "web_visit_changelog", run_id)
    job = VisitChangelogJob(spark, folder)
    replay(read_table(spark, base, "web_visits"), ARRIVAL_ORDER["web_visits"], folder + "/input", chunks, job.run)
    return job.output().select("is_add", "browser", "cnt")


def flush_on_marker_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Marker flushes of the text stream as a continuous job whose buffer survives restarts."""
    folder = job_folder(spark, "flush_on_marker", run_id)
    job = MarkerFlushJob(spark, folder)
    replay(read_table(spark, base, "word_lines"), ARRIVAL_ORDER["word_lines"], folder + "/input", chunks, job.run)
    return job.output().select("marker_seq", "marker_pos", "token_count", "text")
