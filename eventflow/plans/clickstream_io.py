"""Click-stream records as CSV text and as messages on a topic.

A record renders as ``user_id,item_id,category_id,behavior,ts``: integers in
plain decimal, the behaviour as stored (spaces kept), NULL as an empty field,
no quoting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import job_folder
from eventflow.sources import files
from eventflow.sinks.bus import message_log_sink, read_message_log
from eventflow.sources.tables import read_table

BEHAVIOR_FIELDS = ["user_id", "item_id", "category_id", "behavior", "ts"]
BEHAVIOR_SCHEMA = "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT"


def behavior_csv_line(prefix: str = "") -> Column:
    return F.concat_ws(",", *[F.coalesce(F.col(prefix + c).cast("string"), F.lit("")) for c in BEHAVIOR_FIELDS])


def csv_scan(spark: SparkSession, path: str, schema: str = BEHAVIOR_SCHEMA, stream: bool = False) -> DataFrame:
    """Read click records from headerless CSV files by position with the fixed five-field schema."""
    return files.csv_scan(spark, path, schema, stream)


def parse_behavior_csv(values: DataFrame, value: str = "value") -> DataFrame:
    """Parse CSV message values by position into the five typed fields (empty field = NULL)."""
    parts = F.split(F.col(value), ",", -1)
    cols = []
    types = ["bigint", "bigint", "int", "string", "bigint"]
    for i, (name, typ) in enumerate(zip(BEHAVIOR_FIELDS, types)):
        raw = F.get(parts, i)
        v = F.when(raw != F.lit(""), raw)
        cols.append((v if typ == "string" else v.try_cast(typ)).alias(name))
    return values.select("*", *cols)


def behavior_to_topic_log(spark: SparkSession, base: str, run_id: str | None = None) -> str:
    """Publish every click record as one keyless message (its CSV line); returns the topic's folder."""
    folder = job_folder(spark, "behavior_to_topic", run_id) + "/topic"
    clicks = read_table(spark, base, "user_behavior")
    message_log_sink(clicks, behavior_csv_line(), folder, "user_behavior")
    return folder


def behavior_to_topic(spark: SparkSession, base: str) -> DataFrame:
    """The messages read back from the topic: one value per click record."""
    return read_message_log(spark, behavior_to_topic_log(spark, base)).select("value")


BEHAVIOR_TO_TOPIC_SQL = """
SELECT concat_ws(',', coalesce(CAST(user_id AS VARCHAR), ''), coalesce(CAST(item_id AS VARCHAR), ''),
                 coalesce(CAST(category_id AS VARCHAR), ''), coalesce(behavior, ''), coalesce(CAST(ts AS VARCHAR), '')) AS value
FROM user_behavior
"""
