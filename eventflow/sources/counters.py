"""Counter sources: parallel instances that count upward, resumable from saved offsets.

``CounterSource`` is a Python data source (``format("counter")``).  Each
instance is one input partition and emits ``(instance, n)`` for ``n`` from
``start`` up to its limit.  As a stream its offset is the next ``n`` of every
instance; Spark saves it in the query checkpoint with each micro-batch, so a
restarted query resumes every instance where it stopped, without gaps or
repeats.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "instance string, n bigint"


class _Range(InputPartition):
    def __init__(self, instance: str, start: int, end: int):
        self.instance, self.start, self.end = instance, start, end


def _limits(options) -> dict[str, int]:
    return {k: int(v) for k, v in json.loads(options["limits"]).items()}


class _BatchReader(DataSourceReader):
    def __init__(self, options):
        self.limits = _limits(options)
        self.first = int(options.get("start", "1"))

    def partitions(self):
        return [_Range(k, self.first, v + 1) for k, v in sorted(self.limits.items())]

    def read(self, partition):
        for n in range(partition.start, partition.end):
            yield (partition.instance, n)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.limits = _limits(options)
        self.first = int(options.get("start", "1"))

    def initialOffset(self):
        return {k: self.first for k in self.limits}

    def latestOffset(self):
        # everything produced so far: each instance's next value after its limit
        return {k: v + 1 for k, v in self.limits.items()}

    def partitions(self, start, end):
        return [_Range(k, start[k], end[k]) for k in sorted(end) if end[k] > start[k]]

    def read(self, partition):
        for n in range(partition.start, partition.end):
            yield (partition.instance, n)

    def commit(self, end):
        pass


class CounterSource(DataSource):
    """Options: ``limits`` (JSON map instance -> last value produced), ``start`` (first value)."""

    @classmethod
    def name(cls):
        return "counter"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        reader = _StreamReader(self.options)
        return reader


def register(spark: SparkSession) -> None:
    spark.dataSource.register(CounterSource)


def counter_batch(spark: SparkSession, limits: dict[str, int], start: int = 1) -> DataFrame:
    """All values of every instance, one partition per instance."""
    register(spark)
    return spark.read.format("counter").option("limits", json.dumps(limits)).option("start", str(start)).load()


def counter_stream(spark: SparkSession, limits: dict[str, int], start: int = 1) -> DataFrame:
    """The counter instances as a resumable stream; ``limits`` is how far each has counted so far."""
    register(spark)
    return spark.readStream.format("counter").option("limits", json.dumps(limits)).option("start", str(start)).load()


def sequence_source(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Every integer from ``start`` to ``end``, both included, generated in parallel."""
    return spark.range(start, end + 1).select(F.col("id").alias("value"))


def prefixed_lines(counter: DataFrame, prefix: str) -> DataFrame:
    """Counter values rendered as lines ``prefix + n``."""
    return counter.select("instance", F.concat(F.lit(prefix), F.col("n").cast("string")).alias("line"))
