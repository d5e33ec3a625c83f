"""The broadcast code-to-name lookup as a continuous job.

Facts and updates arrive interleaved in one stream, tagged by side.  The
lookup state is the latest update of every code (one row per code).  In each micro-batch the facts
are matched against that state plus the batch's own updates with the as-of
rule (latest update strictly before the fact), and the state is advanced.  A
fact that finds no update is dropped and never revisited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import as_of_lookup
from eventflow.session import job_folder
from eventflow.sources.tables import read_table
from eventflow.streaming.replay import replay
from eventflow.streaming.state import CarriedState

ORDER = ["arrival", "seq"]
UPDATES = "seq BIGINT, code STRING, name STRING, arrival TIMESTAMP"


class LookupJob:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.state = CarriedState(spark, folder + "/state")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        known = self.state.table("updates", self.state.last(batch_id), UPDATES)
        updates = batch.where(F.col("side") == "update").select("seq", "code", "name", "arrival").unionByName(known)
        facts = batch.where(F.col("side") == "fact").select("seq", "code", "arrival")
        matched = as_of_lookup(facts, updates, "code", "code", "arrival", ORDER, "name")
        matched.select("seq", "code", "name").write.mode("overwrite").parquet(f"{self.folder}/out/batch_id={batch_id}")
        latest = (
            updates.where(F.col("code").isNotNull())
            .groupBy("code")
            .agg(F.max_by(F.struct("seq", "name", "arrival"), F.struct(*ORDER)).alias("_u"))
            .select("_u.seq", "code", "_u.name", "_u.arrival")
        )
        self.state.save(batch_id, {"updates": latest})

    def run(self, stream: DataFrame, trigger_once: bool = False) -> None:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.folder + "/checkpoint")
        writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
        writer.start().awaitTermination()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.folder + "/out").select("seq", "code", "name")


def interleaved(spark: SparkSession, base: str) -> DataFrame:
    """Facts and updates as one table tagged by side, in their shared arrival order."""
    facts = read_table(spark, base, "country_hits").select(
        F.lit("fact").alias("side"), "seq", "code", F.lit(None).cast("string").alias("name"), "arrival"
    )
    updates = read_table(spark, base, "country_config").select(F.lit("update").alias("side"), "seq", "code", "name", "arrival")
    return facts.unionByName(updates)


def country_lookup_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Facts enriched from the live update stream, both replayed interleaved by arrival."""
    folder = job_folder(spark, "country_lookup_stream", run_id)
    job = LookupJob(spark, folder)
    replay(interleaved(spark, base), ORDER, folder + "/input", chunks, job.run)
    return job.result()
