"""The rising-value alert as a continuous job with timers.

Per sensor the state is the previous temperature and the due time of the
pending timer.  Arrival time is the job's clock: the stream carries a
watermark on ``arrival`` and each pending timer is a state timeout at its due
time, so it fires once the clock passes it even if the sensor sends nothing
more.  State and timers live in the query checkpoint and survive a restart.
When the input ends, ``pending_alerts`` reads the timers still pending from
the checkpoint's state; they fire at end of input.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.plans.sensors import parse_sensor_lines
from eventflow.session import job_folder
from eventflow.sources.tables import ARRIVAL_ORDER, read_table
from eventflow.streaming.replay import replay

ALERT_SCHEMA = "sensor_id STRING, armed_at TIMESTAMP, fired_at TIMESTAMP"
STATE_SCHEMA = "prev DOUBLE, due_us BIGINT"


def alert_function(duration_us: int, initial: float = 0.0, processing_time: bool = False):
    """The per-sensor step function for ``applyInPandasWithState``.

    With ``processing_time`` the pending timer is a processing-time timeout of
    the remaining duration, for live streams whose ``arrival`` is the time
    the reading reached the job.
    """

    def fire(sensor: str, due_us: int) -> dict:
        return {
            "sensor_id": sensor,
            "armed_at": pd.Timestamp(due_us - duration_us, unit="us"),
            "fired_at": pd.Timestamp(due_us, unit="us"),
        }

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sensor = key[0]
        prev, due = (state.get[0], state.get[1]) if state.exists else (initial, None)
        out = []
        if state.hasTimedOut:
            if due is not None:
                out.append(fire(sensor, due))
            state.update((prev, None))
        else:
            rows = pd.concat(list(batches)).sort_values(["arrival", "seq"], kind="stable")
            times = rows["arrival"].astype("datetime64[us]").astype("int64").tolist()
            for t, temp in zip(times, rows["temperature"].tolist()):
                if due is not None and t >= due:
                    out.append(fire(sensor, due))
                    due = None
                if temp > prev and due is None:
                    due = t + duration_us
                elif temp < prev:
                    due = None
                prev = temp
            state.update((prev, due))
            if due is not None:
                if processing_time:
                    state.setTimeoutDuration(max(1, (due - times[-1]) // 1000))
                else:
                    state.setTimeoutTimestamp(due // 1000)
        if out:
            yield pd.DataFrame(out, columns=["sensor_id", "armed_at", "fired_at"])

    return step


def run_alerts(readings: DataFrame, folder: str, duration_s: int = 10, trigger_once: bool = False) -> None:
    """Run the alert job over a stream of readings, appending fired alerts to ``folder/alerts``."""
    fn = alert_function(duration_s * 1_000_000)
    alerts = (
        readings.withWatermark("arrival", "0 seconds")
        .groupBy("sensor_id")
        .applyInPandasWithState(fn, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", folder + "/checkpoint")
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    writer.start(folder + "/alerts").awaitTermination()


def start_live_alerts(readings: DataFrame, folder: str, duration_s: int = 10, trigger: str = "1 second"):
    """Run the alert job on a live stream with processing-time timers; returns the running query.

    A timer fires when its duration has passed in processing time, whether or
    not the sensor sends anything more.
    """
    fn = alert_function(duration_s * 1_000_000, processing_time=True)
    alerts = readings.groupBy("sensor_id").applyInPandasWithState(
        fn, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    return (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", folder + "/checkpoint")
        .trigger(processingTime=trigger)
        .start(folder + "/alerts")
    )


def pending_alerts(spark: SparkSession, folder: str, duration_s: int = 10) -> DataFrame:
    """Timers still pending in the job's state: they fire at end of input."""
    state = spark.read.format("statestore").load(folder + "/checkpoint")
    due = F.col("value.groupState.due_us")
    pending = state.where(due.isNotNull())
    return pending.select(
        F.col("key.sensor_id").alias("sensor_id"),
        F.timestamp_micros(due - duration_s * 1_000_000).alias("armed_at"),
        F.timestamp_micros(due).alias("fired_at"),
    )


def valid_readings(lines: DataFrame) -> DataFrame:
    parsed = parse_sensor_lines(lines)
    return parsed.where(F.col("reject_reason").isNull()).select("seq", "arrival", "sensor_id", "temperature")


def rising_value_alert_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Rising-temperature alerts from sensor lines streamed in arrival order, timers included."""
    folder = job_folder(spark, "rising_value_alert_stream", run_id)
    replay(read_table(spark, base, "sensor_lines"), ARRIVAL_ORDER["sensor_lines"], folder + "/input", chunks,
           lambda stream: run_alerts(valid_readings(stream), folder))
    fired = spark.read.schema(ALERT_SCHEMA).parquet(folder + "/alerts")
    return fired.unionByName(pending_alerts(spark, folder))
