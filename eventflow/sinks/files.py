"""File sinks bucketed by time, for batch and streaming writes.

Streaming writes go through Spark's file sink: files of a micro-batch become
visible only when the batch is recorded in the sink's commit log, and a
replayed batch is not committed twice, so output is exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import zoned_text


def hour_bucket(time: str | Column, zone: str) -> Column:
    """Folder name ``yyyy-MM-dd-HH`` of a timestamp in ``zone``."""
    return zoned_text(time, zone, "yyyy-MM-dd-HH")


def hour_parts(time: str | Column, zone: str) -> dict[str, Column]:
    """Year, month, day and hour of a timestamp in ``zone`` as 4, 2, 2 and 2 digit text."""
    return {
        "y": zoned_text(time, zone, "yyyy"),
        "m": zoned_text(time, zone, "MM"),
        "d": zoned_text(time, zone, "dd"),
        "h": zoned_text(time, zone, "HH"),
    }


def bucketed_text_sink(
    df: DataFrame, path: str, text: str, time: str, zone: str, checkpoint: str | None = None,
    max_records_per_file: int = 1_000_000,
):
    """Write ``text`` as plain lines into one ``bucket=yyyy-MM-dd-HH`` folder per hour of ``time``.

    Files roll at ``max_records_per_file`` lines.  A streaming input needs a
    ``checkpoint``; the started query is returned.  A batch input is written
    at once and ``None`` is returned.
    """
    out = df.select(hour_bucket(time, zone).alias("bucket"), F.col(text).alias("value"))
    if df.isStreaming:
        return (
            out.writeStream.format("text")
            .partitionBy("bucket")
            .option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(availableNow=True)
            .start(path)
        )
    out.write.mode("append").partitionBy("bucket").option("maxRecordsPerFile", max_records_per_file).text(path)
    return None


def bucketed_parquet_sink(df: DataFrame, path: str, time: str, zone: str, checkpoint: str, columns: list[str]):
    """Stream rows as Parquet under ``y=/m=/d=/h=`` folders of ``time`` in ``zone``; returns the query."""
    out = df.select(*columns, *[c.alias(n) for n, c in hour_parts(time, zone).items()])
    return (
        out.writeStream.format("parquet")
        .partitionBy("y", "m", "d", "h")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def published(df: DataFrame, path: str) -> DataFrame:
    """Write a table version to ``path`` (a folder named for the version) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
