"""The late-data job as a continuous job: tumbling counts with disorder and lateness, plus a side output.

Each micro-batch classifies its rows against the watermark before each row
(the largest event time of all earlier rows, carried across batches, minus
the delay): on-time rows count toward the window's first firing, late rows
re-fire it, and rows too late even for the allowed lateness go to the side
output unchanged.  Window counts are kept per micro-batch id until the
watermark passes the window end plus the lateness, then written as final;
``finish`` writes the windows still open when the input ends.  Both outputs
of a micro-batch are overwritten if the batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.operators.watermark import lateness_status, running_max
from eventflow.operators.windows import floor_to
from eventflow.session import job_folder
from eventflow.sources.tables import ARRIVAL_ORDER, SCHEMAS, read_table
from eventflow.streaming.ranking import FINAL_EMIT
from eventflow.streaming.replay import replay
from eventflow.streaming.state import CarriedState


class LateDataJob:
    def __init__(self, spark: SparkSession, folder: str, key: str, time: str, order: list[str],
                 size: int, delay: int, lateness: int):
        self.spark, self.folder, self.key, self.time, self.order = spark, folder, key, time, order
        self.size, self.delay, self.lateness = size, delay, lateness
        self.state = CarriedState(spark, folder + "/state", "max_t BIGINT")
        self.counted = f"{key} STRING, _start BIGINT, on_time_count BIGINT, late_count BIGINT"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev_id = self.state.last(batch_id)
        max_prev = None if prev_id is None else self.state.values(prev_id)["max_t"]
        prev_counts = self.state.table("counts", prev_id, self.counted)
        rows = batch.persist()
        try:
            batch_max = rows.agg(F.max(self.time)).first()[0]
            known = [v for v in (max_prev, batch_max) if v is not None]
            max_new = max(known) if known else None
            marked = running_max(rows, self.time, self.order, "_mb", equal_width=True)
            before = F.greatest(F.col("_mb"), F.lit(max_prev).cast("bigint"))
            start = floor_to(self.time, self.size)
            classified = marked.withColumn("_start", start).withColumn(
                "_status", lateness_status(before, start + F.lit(self.size), self.delay, self.lateness)
            ).persist()
            classified.where(F.col("_status") == "dropped").select(*batch.columns).write.mode("overwrite").parquet(
                f"{self.folder}/dropped/batch_id={batch_id}"
            )
            fresh = classified.where(F.col("_status") != "dropped").groupBy(self.key, "_start").agg(
                F.count(F.when(F.col("_status") == "on_time", 1)).alias("on_time_count"),
                F.count(F.when(F.col("_status") == "late", 1)).alias("late_count"),
            )
            merged = fresh.unionByName(prev_counts).groupBy(self.key, "_start").agg(
                F.sum("on_time_count").alias("on_time_count"), F.sum("late_count").alias("late_count")
            ).persist()
            self._write_firings(classified, merged, prev_counts, max_prev, max_new, batch_id)
            still_open = merged
            if max_new is not None:
                expired = F.col("_start") + F.lit(self.size + self.lateness) <= F.lit(max_new - self.delay)
                merged.where(expired).write.mode("overwrite").parquet(f"{self.folder}/final/emit={batch_id}")
                still_open = merged.where(~expired)
            self.state.save(batch_id, {"counts": still_open}, max_t=max_new)
            merged.unpersist()
            classified.unpersist()
        finally:
            rows.unpersist()

    def _write_firings(self, classified, merged, prev_counts, max_prev, max_new, batch_id: int) -> None:
        """Firings of this micro-batch: each window whose end the watermark passed, then one per late row.

        A window's first firing reports its on-time count (complete once the
        watermark has passed its end); the k-th late row re-fires it with the
        on-time count plus k, or, if none of its rows was on time, fires it for the k-th time.
        """
        key = self.key
        end = F.col("_start") + F.lit(self.size)
        if max_new is None:
            return
        newly = end <= F.lit(max_new - self.delay)
        if max_prev is not None:
            newly = newly & (end > F.lit(max_prev - self.delay))
        first = self._first_firings(merged.where(newly))
        late = classified.where(F.col("_status") == "late").withColumn(
            "_k", F.row_number().over(Window.partitionBy(key, "_start").orderBy(*self.order))
        )
        base = merged.select(F.col(key).alias("_bk"), F.col("_start").alias("_bs"), "on_time_count")
        before = prev_counts.select(F.col(key).alias("_pk"), F.col("_start").alias("_ps"), F.col("late_count").alias("_prev_late"))
        base = base.join(before, base["_bk"].eqNullSafe(before["_pk"]) & (base["_bs"] == before["_ps"]), "left")
        joined = late.join(base, late[key].eqNullSafe(base["_bk"]) & (late["_start"] == base["_bs"]))
        prev_late = F.coalesce(F.col("_prev_late"), F.lit(0))
        again = joined.select(
            key, "_start", (prev_late + F.col("_k")).cast("bigint").alias("late_no"),
            (F.col("on_time_count") + prev_late + F.col("_k")).alias("count"),
            F.when(F.col("on_time_count") > 0, 1).otherwise(0).alias("_before_late"),
            F.col(self.order[-1]).alias("late_seq"),
        )
        first.unionByName(again).write.mode("overwrite").parquet(f"{self.folder}/firings/batch_id={batch_id}")

    def _first_firings(self, windows: DataFrame) -> DataFrame:
        """The first firing of windows that have rows on time."""
        return windows.where(F.col("on_time_count") > 0).select(
            self.key, "_start", F.lit(0).cast("bigint").alias("late_no"), F.col("on_time_count").alias("count"),
            F.lit(1).alias("_before_late"), F.lit(None).cast("bigint").alias("late_seq"),
        )

    def firings(self, to_time) -> DataFrame:
        """Every firing: its window, the firing's number from 1, the count reported, and the late row that caused it.

        ``late_no`` numbers the firings that late rows caused; it is 0 for the one that the watermark caused.
        """
        out = self.spark.read.parquet(self.folder + "/firings")
        start = F.col("_start")
        return out.select(
            self.key, to_time(start).alias("window_start"), to_time(start + self.size).alias("window_end"),
            (F.col("late_no") + F.col("_before_late")).cast("int").alias("firing"), "count", "late_seq", "late_no",
        )

    def finish(self) -> None:
        last = self.state.last()
        if last is None:
            return
        state = self.state.table("counts", last, self.counted)
        state.write.mode("overwrite").parquet(f"{self.folder}/final/emit={FINAL_EMIT}")
        # end of input closes the windows the watermark has not passed: their first firing
        max_t = self.state.values(last)["max_t"]
        open_windows = state
        if max_t is not None:
            open_windows = open_windows.where(F.col("_start") + F.lit(self.size) > F.lit(max_t - self.delay))
        self._first_firings(open_windows).write.mode("overwrite").parquet(f"{self.folder}/firings/batch_id={FINAL_EMIT}")

    def run(self, stream: DataFrame, trigger_once: bool = False) -> None:
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.folder + "/checkpoint")
        writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
        writer.start().awaitTermination()

    def window_counts(self, to_time) -> DataFrame:
        final = self.spark.read.parquet(self.folder + "/final")
        return final.select(
            self.key,
            to_time(F.col("_start")).alias("window_start"),
            to_time(F.col("_start") + self.size).alias("window_end"),
            "on_time_count",
            "late_count",
            (F.col("on_time_count") + F.col("late_count")).alias("final_count"),
        )

    def dropped(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema + ", batch_id BIGINT").parquet(self.folder + "/dropped").drop("batch_id")


def late_click_job(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> LateDataJob:
    """Run the late-data job over the click stream in arrival order (10 s windows, 3 s delay, 2 s lateness)."""
    folder = job_folder(spark, "late_clicks", run_id)
    job = LateDataJob(spark, folder, "behavior", "ts", ARRIVAL_ORDER["user_behavior"], 10, 3, 2)
    replay(read_table(spark, base, "user_behavior"), ARRIVAL_ORDER["user_behavior"], folder + "/input", chunks, job.run)
    job.finish()
    return job


def tumbling_count_late_stream(spark: SparkSession, base: str) -> DataFrame:
    """Window counts of the continuous late-data job."""
    return late_click_job(spark, base).window_counts(F.timestamp_seconds)


def late_rows_side_output_stream(spark: SparkSession, base: str) -> DataFrame:
    """The side output of the continuous late-data job: rows too late even for the lateness, unchanged."""
    return late_click_job(spark, base).dropped(SCHEMAS["user_behavior"])


def tumbling_count_firings(spark: SparkSession, base: str) -> DataFrame:
    """Every firing of the late-data windows: once when the watermark passes the end, then for every late row."""
    fired = late_click_job(spark, base).firings(F.timestamp_seconds)
    return fired.select("behavior", "window_start", "window_end", "firing", F.col("count").alias("cnt"), "late_seq")


TUMBLING_COUNT_FIRINGS_SQL = """
WITH m AS (SELECT *, ts // 10 * 10 AS w, max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM user_behavior),
c AS (SELECT *, mb IS NULL OR mb - 3 < w + 10 AS on_time FROM m WHERE mb IS NULL OR mb - 3 < w + 12),
f AS (SELECT behavior, w, count(*) AS cnt, NULL AS late_seq, NULL AS arrival FROM c WHERE on_time GROUP BY ALL
      UNION ALL SELECT behavior, w, 1, seq, arrival FROM c WHERE NOT on_time)
SELECT behavior, make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 10) * 1000000) AS window_end,
       CAST(row_number() OVER o AS INTEGER) AS firing, CAST(sum(cnt) OVER o AS BIGINT) AS cnt, late_seq
FROM f WINDOW o AS (PARTITION BY behavior, w ORDER BY arrival NULLS FIRST, late_seq ROWS UNBOUNDED PRECEDING)
"""
