import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventflow.plans import words
from eventflow.streaming import words as sw
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(sw.word_count_stream(spark, base), base, words.WORD_COUNT_SQL) > 0


def test_word_count_stream_with_many_restarts(spark, sf001):
    assert assert_same(sw.word_count_stream(spark, sf001, chunks=6), sf001, words.WORD_COUNT_SQL) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sinks_round_trip(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(sw.text_bucket_sink(spark, base), base, sw.TEXT_BUCKET_SINK_SQL) > 0
    assert assert_same(sw.word_count_parquet_sink(spark, base), base, sw.WORD_COUNT_PARQUET_SINK_SQL) > 0


def test_running_line_counts_follow_arrival_across_micro_batches(spark, scratch):
    schema = "seq BIGINT, arrival TIMESTAMP, line STRING"
    at = [datetime(2024, 1, 1, 12, 0, 0, micros) for micros in range(3)]
    batches = [
        [(4, at[1], "a b"), (3, at[1], "a b"), (9, at[0], "a b"), (5, at[2], ""), (6, at[2], None)],
        [(7, at[2], "a b"), (8, at[1], None), (10, None, None), (11, None, "late"), (None, at[0], "")],
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(scratch + "/lines")
        counts = sw.running_line_counts(spark.readStream.schema(schema).parquet(scratch + "/lines"))
        query = counts.writeStream.format("parquet").option("checkpointLocation", scratch + "/state").trigger(availableNow=True)
        query.start(scratch + "/counts").awaitTermination()
    found = spark.read.parquet(scratch + "/counts").select("word", "count", F.unix_micros("arrival") % 1000)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        ("a b", 1, 0), ("a b", 2, 1), ("a b", 3, 1), ("a b", 4, 2), ("", 1, 2), ("", 2, 0),
        (None, 1, 2), (None, 2, 1), (None, 3, None), ("late", 1, None),
    ], key=repr)


def test_running_line_counts_pass_no_timestamps_through_pandas(spark, scratch):
    lines = spark.readStream.schema("seq BIGINT, arrival TIMESTAMP, line STRING").parquet(scratch)
    plan = sw.running_line_counts(lines)._jdf.queryExecution().analyzed().toString()
    called = next(line for line in plan.splitlines() if "FlatMapGroupsInPandasWithState" in line)
    assert "arrival_us" in called and "arrival#" not in called
