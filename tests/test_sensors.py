import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import sensors as sn
from tests.compare import assert_same, duck_rows

CASES = [
    (sn.sensor_ingest, sn.SENSOR_INGEST_SQL),
    (sn.sensor_rejects, sn.SENSOR_REJECTS_SQL),
    (sn.computed_event_time, sn.COMPUTED_EVENT_TIME_SQL),
    (sn.running_max_reading, sn.RUNNING_MAX_READING_SQL),
    (sn.first_seen_sensor, sn.FIRST_SEEN_SENSOR_SQL),
    (sn.count_window_sum, sn.COUNT_WINDOW_SUM_SQL),
    (sn.sliding_count_window, sn.SLIDING_COUNT_WINDOW_SQL),
    (sn.sliding_window_members, sn.SLIDING_WINDOW_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def alert_model(rows, duration_us, initial=0.0):
    """Row-by-row model: rows are (sensor, arrival_us, seq, temperature)."""
    out = []
    state = {}
    for sensor, t, _seq, temp in sorted(rows, key=lambda r: (r[1], r[2])):
        prev, due = state.get(sensor, (initial, None))
        if due is not None and t >= due:
            out.append((sensor, due - duration_us, due))
            due = None
        if temp > prev and due is None:
            due = t + duration_us
        elif temp < prev:
            due = None
        state[sensor] = (temp, due)
    for sensor, (_p, due) in state.items():
        if due is not None:
            out.append((sensor, due - duration_us, due))
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rising_alerts_match_row_model(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    r = sn.readings(spark, base).select("sensor_id", F.unix_micros("arrival").alias("t"), "seq", "temperature")
    expected = alert_model([tuple(x) for x in r.collect()], 10_000_000)
    got = sn.rising_temperature_alerts(spark, base).select(
        "sensor_id", F.unix_micros("armed_at"), F.unix_micros("fired_at")
    )
    assert sorted(tuple(x) for x in got.collect()) == expected
    assert len(expected) > 0


def test_alert_fixture(spark):
    # made-up readings for the test, one second apart
    base = dt.datetime(2024, 1, 1)
    temps = [("sensor_1", 15.4), ("sensor_1", 15.6), ("sensor_1", 15.8), ("sensor_6", 14.4),
             ("sensor_1", 15.4), ("sensor_6", 16.4), ("sensor_1", 15.2)]
    rows = [(i, base + dt.timedelta(seconds=i), s, 0, t) for i, (s, t) in enumerate(temps)]
    df = spark.createDataFrame(rows, "seq long, arrival timestamp, sensor_id string, time_ms long, temperature double")
    from eventflow.operators.stateful import rising_value_alert
    from eventflow.operators.windows import floor_to

    got = rising_value_alert(df, "sensor_id", "arrival", "temperature", ["arrival", "seq"], 10_000_000,
                             floor_to(F.unix_micros("arrival"), 3_600_000_000)).collect()
    assert [(r.sensor_id, r.fired_at) for r in got] == [("sensor_6", base + dt.timedelta(seconds=13))]


def test_route_partitions_places_rows(spark, sf001):
    routed = sn.route_partitions(spark, sf001)
    assert routed.rdd.getNumPartitions() == 8
    bad = routed.where(
        ((F.col("sensor_id") == "sensor_0") & (F.col("partition") != 3))
        | ((F.col("sensor_id") != "sensor_0") & (F.col("partition") != 7))
    ).count()
    assert bad == 0
    assert routed.count() == sn.readings(spark, sf001).count()


def test_ingest_partitions_lines(spark, odd):
    total = sn.read_table(spark, odd, "sensor_lines").count()
    assert sn.sensor_ingest(spark, odd).count() + sn.sensor_rejects(spark, odd).count() == total
