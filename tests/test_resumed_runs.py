"""A continuous job called again with the id of an earlier run goes on from there and counts nothing twice."""

import uuid

import pytest
from pyspark.sql import functions as F

from eventflow.streaming import carried, replay, words

from .compare import spark_rows


@pytest.mark.parametrize(
    "job", [words.word_count_stream, words.word_count_parquet_sink, words.text_bucket_sink, carried.web_visit_changelog_stream, carried.flush_on_marker_stream]
)
def test_second_call_changes_nothing(spark, sf0001, job):
    run = uuid.uuid4().hex
    first = sorted(map(repr, spark_rows(job(spark, sf0001, run_id=run))))
    assert first
    assert sorted(map(repr, spark_rows(job(spark, sf0001, run_id=run)))) == first


def test_replay_goes_on_after_a_stop_between_ranges(spark, scratch):
    rows = spark.range(100).select(F.col("id").alias("seq"))
    seen = []

    def consume(stream, stop_after=None):
        query = stream.writeStream.format("parquet").option("checkpointLocation", scratch + "/state").trigger(availableNow=True).start(scratch + "/out")
        query.awaitTermination()
        seen.append(1)
        if stop_after == len(seen):
            raise InterruptedError

    with pytest.raises(InterruptedError):
        replay.replay(rows, ["seq"], scratch + "/in", 4, lambda s: consume(s, stop_after=2))
    assert spark.read.parquet(scratch + "/out").count() < 100
    replay.replay(rows, ["seq"], scratch + "/in", 4, consume)
    assert sorted(r.seq for r in spark.read.parquet(scratch + "/out").collect()) == list(range(100))
