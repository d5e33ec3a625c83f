"""Live streams: timers on processing time fire without new input.

The queries keep running no-data micro-batches for their timers, so the tests
poll the output instead of waiting for the input to be processed.
"""

import datetime as dt
import time

from eventflow.session import job_folder
from eventflow.streaming import alerts, sessions


def test_idle_session_closes_without_new_input(spark):
    folder = job_folder(spark, "test-live-sessions")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(1, 10, now, 0), (1, None, now + dt.timedelta(milliseconds=300), 1)]
    spark.createDataFrame(rows, "user_id bigint, item_id bigint, arrival timestamp, seq bigint").write.parquet(folder + "/land")
    stream = spark.readStream.schema("user_id bigint, item_id bigint, arrival timestamp, seq bigint").parquet(folder + "/land")
    query = sessions.start_live_sessions(stream, folder, gap_s=1, trigger="200 milliseconds")
    try:
        deadline = time.time() + 30
        found = []
        while time.time() < deadline and not found:
            time.sleep(1)
            try:
                found = spark.read.schema(sessions.SESSION_SCHEMA).parquet(folder + "/sessions").collect()
            except Exception:
                found = []
    finally:
        query.stop()
    assert [(r.user_id, r.n_rows, r.items) for r in found] == [(1, 2, "10\t")]


def test_alert_fires_without_new_input(spark):
    folder = job_folder(spark, "test-live-alerts")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(0, now, "s1", 0, 1.5)]
    schema = "seq bigint, arrival timestamp, sensor_id string, time_ms bigint, temperature double"
    spark.createDataFrame(rows, schema).write.parquet(folder + "/land")
    stream = spark.readStream.schema(schema).parquet(folder + "/land")
    query = alerts.start_live_alerts(stream, folder, duration_s=1, trigger="200 milliseconds")
    try:
        deadline = time.time() + 30
        found = []
        while time.time() < deadline and not found:
            time.sleep(1)
            try:
                found = spark.read.schema(alerts.ALERT_SCHEMA).parquet(folder + "/alerts").collect()
            except Exception:
                found = []
    finally:
        query.stop()
    assert [(r.sensor_id, r.fired_at - r.armed_at) for r in found] == [("s1", dt.timedelta(seconds=1))]
