import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clickstream
from eventflow.streaming import late_data
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_data_job_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    job = late_data.late_click_job(spark, base)
    assert assert_same(job.window_counts(F.timestamp_seconds), base, clickstream.TUMBLING_COUNT_LATE_SQL) > 0
    firings = job.firings(F.timestamp_seconds).withColumnRenamed("count", "cnt").drop("late_no")
    assert assert_same(firings, base, late_data.TUMBLING_COUNT_FIRINGS_SQL) > 0
    assert assert_same(job.dropped(late_data.SCHEMAS["user_behavior"]), base, clickstream.LATE_ROWS_SIDE_OUTPUT_SQL) > 0


def test_firings_agree_with_counts(spark, sf001):
    job = late_data.late_click_job(spark, sf001)
    counts = job.window_counts(F.timestamp_seconds)
    firings = job.firings(F.timestamp_seconds)
    assert firings.where("late_no > 0").count() == counts.agg(F.sum("late_count")).first()[0]
    assert firings.where("late_no = 0").count() == counts.where("on_time_count > 0").count()
    last = firings.groupBy("behavior", "window_start").agg(F.max_by("count", "late_no").alias("count"))
    joined = counts.join(last, counts["behavior"].eqNullSafe(last["behavior"]) & (counts["window_start"] == last["window_start"]))
    assert joined.where(F.col("final_count") != last["count"]).count() == 0
    assert joined.count() == counts.count()
