"""Publishing rows as messages: to Kafka, or to a message log folder with the same shape.

Every task publishes its own partition, so publishing scales with the
cluster; no rows pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_sink(df: DataFrame, value: Column, servers: str, topic: str, key: Column | None = None) -> None:
    """Publish one message per row to a Kafka topic (needs the Kafka connector on the classpath)."""
    out = df.select((key if key is not None else F.lit(None)).cast("binary").alias("key"), value.cast("binary").alias("value"))
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def message_log_sink(
    df: DataFrame, value: Column, path: str, topic: str, key: Column | None = None, time: Column | None = None
) -> None:
    """Publish one keyless (or keyed) message per row to a message log folder.

    Rows keep the Kafka read shape: ``topic, partition, offset, msg_key,
    value, ts``; a message's partition is the task that wrote it and its
    offset counts from 0 within that partition.  ``time`` sets the message
    time (the publish time by default).
    """
    pid = F.spark_partition_id()
    offset = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    out = df.select(
        F.lit(topic).alias("topic"),
        pid.alias("partition"),
        offset.alias("offset"),
        (key if key is not None else F.lit(None)).cast("string").alias("msg_key"),
        value.cast("string").alias("value"),
        (time if time is not None else F.current_timestamp()).alias("ts"),
    )
    out.write.mode("append").parquet(path)


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


MESSAGE_SCHEMA = "topic STRING, partition INT, offset BIGINT, msg_key STRING, value STRING, ts TIMESTAMP"
