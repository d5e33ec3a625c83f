"""Schemas of the event tables and readers for them, batch or streaming.

Each table is one Parquet data set named ``<name>.parquet`` under a base
folder.  Readers always pass the fixed schema, never an inferred one, so a
changed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # shop click stream: event time ts in epoch seconds, arrival order (arrival, seq)
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT, "
    "arrival TIMESTAMP, seq BIGINT",
    # web-server log lines, log_seq is the order the server wrote them
    "access_log": "log_seq BIGINT, line STRING",
    # raw sensor lines 'sensor_id,time_ms,temperature'
    "sensor_lines": "seq BIGINT, arrival TIMESTAMP, line STRING",
    "web_visits": "seq BIGINT, browser STRING, ip STRING, open_time TIMESTAMP, page_url STRING, "
    "cookie_id STRING",
    "country_config": "seq BIGINT, code STRING, name STRING, arrival TIMESTAMP",
    "country_hits": "seq BIGINT, code STRING, arrival TIMESTAMP",
    "person_docs": "doc_id STRING, name STRING, age INT, salary INT, team STRING, address STRING, "
    "hobbies STRING",
    "person_changes": "change_seq BIGINT, doc_id STRING, op STRING, name STRING, age INT, salary INT, "
    "team STRING, address STRING, hobbies STRING, changed_at TIMESTAMP",
    "bus_messages": "topic STRING, partition INT, offset BIGINT, msg_key STRING, value STRING, ts TIMESTAMP",
    "source_records": "source STRING, offset BIGINT, key STRING, attempt INT, emitted_at TIMESTAMP",
    "word_lines": "seq BIGINT, arrival TIMESTAMP, line STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
    "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
}

# The columns that give each table's arrival order (a total order up to exact copies).
ARRIVAL_ORDER: dict[str, list[str]] = {
    "user_behavior": ["arrival", "seq"],
    "access_log": ["log_seq"],
    "sensor_lines": ["arrival", "seq"],
    "web_visits": ["seq"],
    "country_config": ["arrival", "seq"],
    "country_hits": ["arrival", "seq"],
    "person_changes": ["change_seq"],
    "source_records": ["emitted_at", "source", "offset"],
    "word_lines": ["arrival", "seq"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def read_table_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read one table as a stream.

    The table may be a single file or a folder of files; new files added to a
    folder arrive as new micro-batches.  ``files_per_batch`` bounds the size of
    a micro-batch.
    """
    import os

    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        # a stream needs a folder: watch the base folder for this one file
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
