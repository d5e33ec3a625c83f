import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import sensors
from eventflow.streaming import alerts


def _rows(df):
    return sorted(tuple(r) for r in df.select("sensor_id", F.unix_micros("armed_at"), F.unix_micros("fired_at")).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = _rows(alerts.rising_value_alert_stream(spark, base))
    assert got == _rows(sensors.rising_temperature_alerts(spark, base)) and got


@pytest.mark.parametrize("chunks", [1, 6])
def test_restarts_keep_pending_timers(spark, sf001, chunks):
    # each landed range is consumed by a restarted query; pending timers live in the checkpoint
    got = _rows(alerts.rising_value_alert_stream(spark, sf001, chunks=chunks))
    assert got == _rows(sensors.rising_temperature_alerts(spark, sf001))
