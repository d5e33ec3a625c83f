"""Source-record jobs: replay detection, exactly-once delivery, counter sources and generated tables.

``source_records`` holds what resumable counter sources emitted; after a
failure a source restarts from its last saved offset, so some offsets are
emitted again under a higher ``attempt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.stateful import duplicate_events
from eventflow.plans.words import tokens_of, word_count_of
from eventflow.session import job_folder
from eventflow.sinks.custom import JsonLinesWriter, custom_sink
from eventflow.sources.counters import counter_batch, counter_stream, prefixed_lines, sequence_source
from eventflow.sources.generated import sql_insert_pipeline
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming.delivery import DeliveryJob
from eventflow.streaming.replay import replay
from eventflow.streaming.words import running_word_counts

RECORD_ORDER = ["emitted_at", "source", "offset", "attempt"]


def duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Second and later copies of every (key, offset, source) record, in emission order."""
    recs = read_table(spark, base, "source_records")
    return duplicate_events(recs, ["key", "offset", "source"], RECORD_ORDER).select(
        "source", "offset", "key", "attempt", "emitted_at"
    )


DUPLICATE_RECORDS_SQL = """
SELECT source, "offset", key, attempt, make_timestamp(epoch_us(emitted_at)) AS emitted_at FROM source_records
QUALIFY row_number() OVER (PARTITION BY key, "offset", source ORDER BY emitted_at, source, "offset", attempt) > 1
"""


def exactly_once_delivery(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Every distinct (source, offset) of the merged sources, delivered once, read back from the output.

    The records arrive in emission order in ``chunks`` ranges, each consumed
    by a restarted query that resumes from the checkpoint, so replays by the
    sources and restarts of the job both add nothing.
    """
    folder = job_folder(spark, "exactly_once_delivery", run_id)
    job = DeliveryJob(spark, folder)
    replay(read_table(spark, base, "source_records"), RECORD_ORDER, folder + "/input", chunks, job.run)
    return job.delivered()


EXACTLY_ONCE_DELIVERY_SQL = """
SELECT source, "offset", arg_min(key, attempt) AS key FROM source_records GROUP BY source, "offset"
"""


def resumable_counter_run(spark: SparkSession, produced: dict[str, int], folder: str) -> None:
    """Run the counter instances up to ``produced`` (per instance) into ``folder``, resuming its checkpoint.

    The records are written as they come, so a source that failed to resume would show.
    """
    stream = counter_stream(spark, produced).select(
        F.col("instance").alias("source"), F.col("n").alias("offset"), F.lit("key").alias("key")
    )
    writer = stream.writeStream.format("parquet").option("checkpointLocation", folder + "/checkpoint")
    writer.trigger(availableNow=True).start(folder + "/out").awaitTermination()


def counter_source_word_count(spark: SparkSession, instances: list[str], prefix: str = "c", stop: int = 5005) -> DataFrame:
    """Parallel counter instances emit ``prefix + n`` for n below ``stop``; count each emitted word."""
    counters = counter_batch(spark, {name: stop - 1 for name in instances}, start=0)
    lines = prefixed_lines(counters, prefix)
    return word_count_of(tokens_of(lines, " "))


def number_sequence(spark: SparkSession, start: int, end: int) -> DataFrame:
    """Every integer from ``start`` to ``end``, both included."""
    return sequence_source(spark, start, end)


GENERATOR_VIEW = """
CREATE OR REPLACE TEMPORARY VIEW {view} AS
SELECT CAST(id AS INT) AS f_sequence,
       CAST(uniform(1, 1000) AS INT) AS f_random,
       randstr(10) AS f_random_str
FROM range(1, {rows} + 1)
"""
SINK_TABLE = "CREATE TABLE {table} (f_sequence INT, f_random INT, f_random_str STRING) USING parquet LOCATION '{location}'"
INSERT = "INSERT INTO {table} SELECT f_sequence, f_random, f_random_str FROM {view}"


def datagen_insert(spark: SparkSession, rows: int, run_id: str | None = None) -> DataFrame:
    """Generate ``rows`` rows of a sequence, a random int in [1, 1000] and a 10-character string, inserted by SQL."""
    folder = job_folder(spark, "datagen_insert", run_id)
    suffix = folder.rsplit("/", 1)[-1][:12]
    view, table = f"datagen_{suffix}", f"datagen_sink_{suffix}"
    sql_insert_pipeline(
        spark,
        [GENERATOR_VIEW.format(view=view, rows=int(rows)), SINK_TABLE.format(table=table, location=folder + "/sink")],
        INSERT.format(table=table, view=view),
    )
    return spark.table(table)


def custom_row_sink(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Every row of a running word count handed to user code (one file per task and micro-batch), read back."""
    folder = job_folder(spark, "custom_row_sink", run_id)
    counts = running_word_counts(read_table_stream(spark, base, "word_lines"))
    custom_sink(counts, JsonLinesWriter(folder + "/rows"), folder + "/checkpoint", "append").awaitTermination()
    return spark.read.schema("word STRING, count BIGINT, partition_id INT, epoch_id BIGINT").json(folder + "/rows")
