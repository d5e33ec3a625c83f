import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.plans import clickstream, countries
from eventflow.streaming import changelog, lookup
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lookup_stream_equals_batch(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(lookup.country_lookup_stream(spark, base), base, countries.COUNTRY_LOOKUP_SQL) > 0


def test_changelog_replays_to_final_ranking(spark, sf001):
    log = changelog.hot_items_changelog(spark, sf001)
    signed = log.withColumn("w", F.when(F.col("is_add"), 1).otherwise(-1))
    final = (
        signed.groupBy("window_end", "row_num", "item_id", "cnt").agg(F.sum("w").alias("w")).where("w <> 0")
    )
    assert final.where("w <> 1").count() == 0
    assert assert_same(final.drop("w"), sf001, clickstream.HOT_ITEMS_SQL_SQL) > 0
    # every retraction undoes an earlier addition
    first_steps = log.groupBy("window_end", "row_num", "item_id", "cnt").agg(
        F.min(F.when(F.col("is_add"), F.col("step"))).alias("added"), F.min(F.when(~F.col("is_add"), F.col("step"))).alias("removed")
    )
    assert first_steps.where(F.col("removed").isNotNull() & (F.col("added").isNull() | (F.col("added") >= F.col("removed")))).count() == 0
