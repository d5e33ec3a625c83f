import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clickstream
from eventflow.streaming import sessions
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_session_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    out = sessions.session_join_arrival_stream(spark, base)
    assert assert_same(out, base, clickstream.SESSION_JOIN_ARRIVAL_SQL) > 0


def test_users_of_one_group_keep_their_own_sessions(spark, scratch, monkeypatch):
    monkeypatch.setattr(sessions, "USER_GROUPS", 1)
    rows = [(1, 10, 0, 1), (2, None, 1, 2), (None, 12, 2, 3), (1, 13, 5, 4), (1, 14, 11, 5), (2, 15, 6, 6), (None, 16, 7, 7)]
    clicks = spark.createDataFrame(rows, "user_id long, item_id long, t long, seq long")
    clicks = clicks.select("user_id", "item_id", F.timestamp_seconds(F.col("t") + 100).alias("arrival"), "seq")
    for part in (F.col("seq") <= 3, F.col("seq") > 3):  # the second part continues sessions that the first one left open
        clicks.where(part).coalesce(1).write.mode("append").parquet(scratch + "/in")
        sessions.run_sessions(spark.readStream.schema(clicks.schema).parquet(scratch + "/in"), scratch)
    closed = spark.read.schema(sessions.SESSION_SCHEMA).parquet(scratch + "/sessions")
    found = closed.unionByName(sessions.open_sessions(spark, scratch))
    found = found.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "n_rows", "items").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, 100, 110, 2, "10\t13"), (1, 111, 116, 1, "14"), (2, 101, 111, 2, "\t15"), (None, 102, 112, 2, "12\t16")]
