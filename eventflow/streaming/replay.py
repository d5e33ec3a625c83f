"""Replaying a stored table as a stream that arrives over time, in its arrival order.

The table is cut into consecutive ranges of its arrival order (approximate
quantiles of the first order column).  Each range is appended to a landing
folder by an ordinary parallel write, and the continuous job is then run
until it has consumed everything that has landed (``availableNow``), resuming
from its checkpoint each time.  So every micro-batch holds rows that arrived
after those of earlier batches, and every replay also exercises the job's
restart path.  Use it to backfill or test a continuous job from history; a
live job reads its message topic or landing folder directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from eventflow.operators.watermark import _sortable_double, quantile_cuts
from eventflow.sources.files import written


def _between(df: DataFrame, column: str, cuts: list[float]) -> list[DataFrame]:
    """Consecutive ranges of ``column``, one more than there are cuts.

    The stored column itself is compared, so a scan skips the parts of the table outside the range.
    """
    is_time = isinstance(df.schema[column].dataType, TimestampType)
    value = F.col(column) if is_time or isinstance(df.schema[column].dataType, IntegralType) else _sortable_double(df, column)
    bounds = [F.timestamp_micros(F.lit(round(c))) if is_time else F.lit(c if c % 1 else int(c)) for c in cuts]
    parts = []
    for k in range(len(cuts) + 1):
        part = df if k == 0 else df.where(value >= bounds[k - 1])
        parts.append(part if k == len(cuts) else part.where(value < bounds[k]))
    return parts


def replay(df: DataFrame, order: list[str], landing: str, chunks: int, consume: Callable[[DataFrame], None]) -> None:
    """Land ``df`` range by range below ``landing``; after each range, ``consume`` the folder as a stream.

    ``consume`` must run its query to completion (``availableNow``) with a
    fixed checkpoint, so each call continues where the previous one stopped.
    A replay that is called again with the same folder keeps its ranges and
    lands only those that are missing, so no row arrives twice.
    """
    spark = df.sparkSession
    if not written(spark, landing + "-cuts"):
        found = [(float(c),) for c in quantile_cuts(df.select(_sortable_double(df, order[0]).alias("key")), "key", chunks)]
        spark.createDataFrame(found, "cut double").coalesce(1).write.mode("append").parquet(landing + "-cuts")
    cuts = sorted(r.cut for r in spark.read.schema("cut double").parquet(landing + "-cuts").distinct().collect())
    for k, part in enumerate(_between(df, order[0], cuts)):
        folder = f"{landing}/{k:05d}"
        if not written(spark, folder):
            part.write.mode("append").parquet(folder)
        consume(spark.readStream.schema(df.schema).parquet(landing + "/*"))
