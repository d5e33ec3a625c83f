"""The retract changelog of the hot-items ranking as views arrive.

The ranking is the SQL one: every view counts (late ones too), per 1 h
window sliding by 5 min, top 5 by count then item id.  After each
micro-batch, the windows the batch touched are ranked again; rows that left
a window's ranking are retracted (``is_add`` false) and rows that entered it
are added (``is_add`` true).  Applying the whole changelog in order leaves
the final ranking.

A micro-batch adds its own counts per item and five minutes to a table and
never rewrites those of others; the rankings before and after it are both
counted from there, for the windows that it touched.  So a replayed batch
writes the same counts and changes again in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.topn import top_n_per_group
from eventflow.operators.windows import explode_windows, floor_to, window_ends
from eventflow.session import job_folder
from eventflow.sinks.files import published
from eventflow.sources.tables import ARRIVAL_ORDER, read_table
from eventflow.streaming.replay import replay

HOUR = 3600
FIVE_MINUTES = 300
PANES = "item_id BIGINT, pane BIGINT, cnt BIGINT, batch_id BIGINT"


class ChangelogJob:
    def __init__(self, spark: SparkSession, folder: str, n: int = 5):
        self.spark, self.folder, self.n = spark, folder, n

    def ranked(self, counts: DataFrame, count: str) -> DataFrame:
        rows = counts.where(F.col(count) > 0).select("window_end", "item_id", F.col(count).alias("cnt"))
        return top_n_per_group(rows, ["window_end"], [F.desc("cnt"), F.asc("item_id")], self.n, "row_num").select(
            "window_end", "row_num", "item_id", "cnt"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        views = batch.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())
        fresh = views.groupBy("item_id", floor_to("ts", FIVE_MINUTES).alias("pane")).agg(F.count(F.lit(1)).alias("cnt"))
        fresh = published(fresh, f"{self.folder}/panes/batch_id={batch_id}")
        touched = fresh.select("pane").distinct().select(
            F.explode(window_ends("pane", HOUR, FIVE_MINUTES)).alias("window_end")
        ).distinct()
        low, high = fresh.agg(F.min("pane"), F.max("pane")).first()
        # no pane further than a window away from what is new can matter
        panes = self.spark.read.schema(PANES).parquet(self.folder + "/panes").where(
            (F.col("batch_id") <= batch_id) & F.col("pane").between(F.lit(low) - HOUR, F.lit(high) + HOUR)
        )
        panes = panes.groupBy("item_id", "pane").agg(
            F.sum("cnt").alias("after"), F.sum(F.when(F.col("batch_id") < batch_id, F.col("cnt")).otherwise(0)).alias("before")
        )
        windows = explode_windows(panes, "pane", HOUR, FIVE_MINUTES).join(touched, "window_end", "left_semi")
        counts = windows.groupBy("window_end", "item_id").agg(F.sum("after").alias("after"), F.sum("before").alias("before")).persist()
        before, after = self.ranked(counts, "before"), self.ranked(counts, "after")
        changes = before.exceptAll(after).withColumn("is_add", F.lit(False)).unionByName(
            after.exceptAll(before).withColumn("is_add", F.lit(True))
        )
        changes.withColumn("step", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{self.folder}/changes/batch_id={batch_id}"
        )
        counts.unpersist()

    def run(self, stream: DataFrame) -> None:
        (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.folder + "/checkpoint")
            .trigger(availableNow=True)
            .start()
            .awaitTermination()
        )

    def changelog(self) -> DataFrame:
        out = self.spark.read.parquet(self.folder + "/changes")
        return out.select(
            "step", "is_add", F.timestamp_seconds("window_end").alias("window_end"), "row_num", "item_id", "cnt"
        )


def hot_items_changelog(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Additions and retractions of ranked rows, per micro-batch of the click stream in arrival order."""
    folder = job_folder(spark, "hot_items_changelog", run_id)
    job = ChangelogJob(spark, folder)
    replay(read_table(spark, base, "user_behavior"), ARRIVAL_ORDER["user_behavior"], folder + "/input", chunks, job.run)
    return job.changelog()
