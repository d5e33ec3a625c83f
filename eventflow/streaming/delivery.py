"""Delivering the records of resumable sources exactly once, with one number of state per source.

A source counts its records, and after a failure it goes on from the last offset that it saved, so
some come again.  Whatever is not above the highest offset seen from a source so far, its high-water
mark, is such a repetition.  The records of a micro-batch are staged in a folder of their own
and become visible when the batch is saved, with the new marks; a batch that is committed again
overwrites its own records and adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.streaming.state import CarriedState

RECORD = "source STRING, offset BIGINT, key STRING"
MARKS = "source STRING, mark BIGINT"


class DeliveryJob:
    """Deliver (source, offset, key) records into ``folder``.

    Micro-batches must follow the order of emission, as they do from a topic or from the sources
    themselves; within one, order does not matter.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.state = CarriedState(spark, folder + "/state", "committed_at TIMESTAMP")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        marks = self.state.table("marks", self.state.last(batch_id), MARKS)
        new = batch.join(marks, "source", "left").where(F.col("mark").isNull() | (F.col("offset") > F.col("mark")))
        staged = f"{self.folder}/out/batch_id={batch_id}"
        new.dropDuplicates(["source", "offset"]).select("source", "offset", "key").write.mode("overwrite").parquet(staged)
        delivered = self.spark.read.schema(RECORD).parquet(staged).groupBy("source").agg(F.max("offset").alias("mark"))
        moved = marks.unionByName(delivered).groupBy("source").agg(F.max("mark").alias("mark"))
        self.state.save(batch_id, {"marks": moved}, committed_at=dt.datetime.now(dt.timezone.utc))

    def run(self, stream: DataFrame) -> None:
        """Consume what the stream holds now (resuming the checkpoint), then stop."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.folder + "/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()

    def delivered(self) -> DataFrame:
        """The records of all committed micro-batches."""
        last = self.state.last()
        if last is None:
            return self.spark.createDataFrame([], RECORD)
        out = self.spark.read.schema(RECORD + ", batch_id BIGINT").parquet(self.folder + "/out")
        return out.where(F.col("batch_id") <= last).drop("batch_id")
