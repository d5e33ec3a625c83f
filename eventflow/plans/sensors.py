"""Sensor jobs: ingest with quarantine, computed time columns, running and count windows, alerts.

Sensor lines read ``sensor_id,time_ms,temperature``.  Their arrival order is
``(arrival, seq)``; ``arrival`` stands for processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import millis_to_ts, seconds_to_ts
from eventflow.operators.counting import count_window, running_max_by
from eventflow.operators.counting import sliding_count_window as count_windows_sliding
from eventflow.operators.ingest import parse_delimited, split_accepted
from eventflow.operators.stateful import first_seen, rising_value_alert
from eventflow.operators.watermark import running_max
from eventflow.operators.windows import explode_windows
from eventflow.session import job_folder
from eventflow.sinks.files import published
from eventflow.sources.tables import ARRIVAL_ORDER, read_table

ORDER = ARRIVAL_ORDER["sensor_lines"]
READING_COLUMNS = ["seq", "arrival", "sensor_id", "time_ms", "temperature"]


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """Readings parsed from ``sensor_id,time_ms,temperature`` lines, with ``reject_reason``."""
    return parse_delimited(lines, "line", ["sensor_id", "time_ms", "temperature"], ["text", "long", "double"])


def readings(spark: SparkSession, base: str) -> DataFrame:
    accepted, _ = split_accepted(parse_sensor_lines(read_table(spark, base, "sensor_lines")))
    return accepted.select(*READING_COLUMNS)


def sensor_ingest(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Ingest the sensor lines: write the typed readings, and the lines set aside, as two tables; returns the readings."""
    folder = job_folder(spark, "sensor_ingest", run_id)
    published(sensor_rejects(spark, base), folder + "/rejects")
    return published(readings(spark, base), folder + "/readings")


def sensor_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Sensor lines that are not valid readings, with the raw text."""
    _, rejected = split_accepted(parse_sensor_lines(read_table(spark, base, "sensor_lines")))
    return rejected.select("seq", "arrival", "line")


_PARSE_SQL = r"""
WITH s AS (SELECT seq, arrival, line, string_split(line, ',') AS f FROM sensor_lines),
t AS (SELECT seq, arrival, line,
             CASE WHEN len(f) = 3 THEN regexp_replace(f[1], '^ +| +$', '', 'g') END AS a,
             CASE WHEN len(f) = 3 THEN regexp_replace(f[2], '^ +| +$', '', 'g') END AS b,
             CASE WHEN len(f) = 3 THEN regexp_replace(f[3], '^ +| +$', '', 'g') END AS c
      FROM s),
v AS (SELECT *, a <> '' AND regexp_full_match(b, '[+-]?[0-9]+') AND TRY_CAST(b AS BIGINT) IS NOT NULL
                AND regexp_full_match(c, '[+-]?[0-9]+(\.[0-9]+)?') AS ok
      FROM t),
r AS (SELECT seq, make_timestamp(epoch_us(arrival)) AS arrival, a AS sensor_id, CAST(b AS BIGINT) AS time_ms,
             CAST(c AS DOUBLE) AS temperature
      FROM v WHERE ok)
"""

SENSOR_INGEST_SQL = _PARSE_SQL + "SELECT * FROM r"
SENSOR_REJECTS_SQL = _PARSE_SQL + """
SELECT seq, make_timestamp(epoch_us(arrival)) AS arrival, line FROM v WHERE ok IS NOT TRUE
"""


def computed_event_time(spark: SparkSession, base: str) -> DataFrame:
    """Computed columns from the device time: doubled value and a whole-second timestamp."""
    r = readings(spark, base)
    return r.select(
        "seq",
        F.col("time_ms").alias("ts_v"),
        F.try_multiply(F.col("time_ms"), F.lit(2)).alias("ts_v2"),
        seconds_to_ts(F.expr("time_ms div 1000 - if(time_ms % 1000 < 0, 1, 0)")).alias("ts2"),
    )


COMPUTED_EVENT_TIME_SQL = _PARSE_SQL + """
SELECT seq, time_ms AS ts_v, time_ms * 2 AS ts_v2, make_timestamp(((time_ms - ((time_ms % 1000) + 1000) % 1000) // 1000) * 1000000) AS ts2 FROM r
"""


def rising_temperature_alerts(spark: SparkSession, base: str, duration_s: int = 10) -> DataFrame:
    """Alerts for temperatures that keep rising for 10 s of arrival time without a fall."""
    alerts = rising_value_alert(
        readings(spark, base), "sensor_id", "arrival", "temperature", ORDER, duration_s * 1_000_000
    )
    return alerts


def running_max_reading(spark: SparkSession, base: str) -> DataFrame:
    """For every reading, the sensor's hottest reading so far (earliest on ties)."""
    best = running_max_by(
        readings(spark, base), "sensor_id", F.col("temperature"), ORDER,
        ["seq", "time_ms", "temperature"], "best",
    )
    return best.select(
        "seq",
        "sensor_id",
        F.col("best.seq").alias("max_seq"),
        F.col("best.time_ms").alias("max_time_ms"),
        F.col("best.temperature").alias("max_temperature"),
    )


RUNNING_MAX_READING_SQL = _PARSE_SQL + """
SELECT seq, sensor_id,
       arg_max(seq, [temperature, -epoch_us(arrival), -seq]) OVER w AS max_seq,
       arg_max(time_ms, [temperature, -epoch_us(arrival), -seq]) OVER w AS max_time_ms,
       max(temperature) OVER w AS max_temperature
FROM r WINDOW w AS (PARTITION BY sensor_id ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def first_seen_sensor(spark: SparkSession, base: str) -> DataFrame:
    """Every reading, flagged when it is its sensor's first."""
    return first_seen(readings(spark, base), "sensor_id", ORDER).select("seq", "sensor_id", "is_first")


FIRST_SEEN_SENSOR_SQL = _PARSE_SQL + """
SELECT seq, sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, seq) = 1 AS is_first FROM r
"""


def count_window_sum(spark: SparkSession, base: str, size: int = 3) -> DataFrame:
    """Sum of each complete block of ``size`` consecutive readings per sensor."""
    blocks = count_window(readings(spark, base), "sensor_id", "temperature", ORDER, size)
    return blocks.select("sensor_id", "block_no", "last_seq", "temperature_sum")


COUNT_WINDOW_SUM_SQL = _PARSE_SQL + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, seq) AS n FROM r)
SELECT sensor_id, (n - 1) // 3 + 1 AS block_no, arg_max(seq, n) AS last_seq,
       list_reduce(list(temperature ORDER BY n), lambda a, b: a + b) AS temperature_sum
FROM n GROUP BY sensor_id, (n - 1) // 3 + 1 HAVING count(*) = 3
"""


def sliding_count_window(spark: SparkSession, base: str, size: int = 3, slide: int = 2) -> DataFrame:
    """On every ``slide``-th reading of a sensor, the sum of its last ``size`` readings."""
    windows = count_windows_sliding(readings(spark, base), "sensor_id", "temperature", ORDER, size, slide)
    return windows.select("sensor_id", "position", "readings", "temperature_sum")


SLIDING_COUNT_WINDOW_SQL = _PARSE_SQL + """
, n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival, seq) AS n FROM r),
w AS (SELECT sensor_id, n AS position, list(temperature) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS l FROM n)
SELECT sensor_id, position, CAST(len(l) AS INTEGER) AS readings, list_reduce(l, lambda a, b: a + b) AS temperature_sum
FROM w WHERE position % 2 = 0
"""


def route_partitions_of(df: DataFrame, partitions: int = 8, hot: str = "sensor_0", hot_partition: int = 3) -> DataFrame:
    """Place rows in ``partitions`` partitions: ``hot`` sensor to ``hot_partition``, others to the last."""
    rule = F.when(F.col("sensor_id") == hot, F.lit(hot_partition)).otherwise(F.lit(partitions - 1))
    return df.repartitionById(partitions, rule)


def route_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Readings routed by the custom rule, each with the partition that holds it."""
    routed = route_partitions_of(readings(spark, base))
    return routed.select("seq", "sensor_id", F.spark_partition_id().alias("partition"))


def sliding_window_members(
    spark: SparkSession, base: str, size_ms: int = 3000, slide_ms: int = 2000, delay_ms: int = 10_000
) -> DataFrame:
    """Readings of each sensor in 3 s windows sliding by 2 s, with 10 s of allowed disorder."""
    marked = running_max(readings(spark, base), "time_ms", ORDER, "_max_before")
    pairs = explode_windows(marked, "time_ms", size_ms, slide_ms)
    kept = pairs.where(
        F.col("_max_before").isNull() | (F.col("window_end") - 1 > F.col("_max_before") - F.lit(delay_ms))
    )
    grouped = kept.groupBy("sensor_id", "window_end").agg(
        F.sort_array(F.collect_list(F.struct("arrival", "seq", "time_ms"))).alias("_m")
    )
    return grouped.select(
        "sensor_id",
        millis_to_ts(F.col("window_end") - size_ms).alias("window_start"),
        millis_to_ts("window_end").alias("window_end"),
        F.transform("_m", lambda x: x["time_ms"]).alias("members"),
    )


SLIDING_WINDOW_MEMBERS_SQL = _PARSE_SQL + """
, m AS (SELECT *, max(time_ms) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb FROM r),
x AS (SELECT m.*, (time_ms - ((time_ms % 2000) + 2000) % 2000) - 2000 * k + 3000 AS window_end
      FROM m, range(0, 2) t(k)),
y AS (SELECT * FROM x WHERE window_end - 3000 <= time_ms AND time_ms < window_end
      AND (mb IS NULL OR window_end - 1 > mb - 10000))
SELECT sensor_id, make_timestamp((window_end - 3000) * 1000) AS window_start, make_timestamp(window_end * 1000) AS window_end,
       list(time_ms ORDER BY arrival, seq) AS members
FROM y GROUP BY sensor_id, window_end
"""


ROUTE_PARTITIONS_SQL = _PARSE_SQL + """
SELECT seq, sensor_id, CASE WHEN sensor_id = 'sensor_0' THEN 3 ELSE 7 END AS partition FROM r
"""
