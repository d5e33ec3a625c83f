"""Values at the edge of what their types hold."""

from pyspark.sql import functions as F

from eventflow.functions.text import highlight_terms
from eventflow.functions.time import millis_to_ts, seconds_to_ts
from eventflow.sources.generated import datagen_source
from eventflow.streaming.sessions import session_function


def test_times_that_no_timestamp_holds_are_null(spark):
    rows = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (1000,)], "t long")
    got = rows.select(F.unix_micros(millis_to_ts("t")), F.unix_micros(seconds_to_ts("t"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (1_000_000, 1_000_000_000)]


def test_generated_numbers_reach_their_upper_bound(spark):
    assert {r.f_random for r in datagen_source(spark, 500, low=1, high=3, seed=7).collect()} == {1, 2, 3}


def test_highlighting_leaves_look_alikes(spark):
    text = "running RUNNING runnıng runnİng running2"
    got = spark.createDataFrame([(text,)], "t string").select(highlight_terms("t", "running")).first()[0]
    assert got == "<em>running</em> <em>RUNNING</em> runnıng runnİng running2"


def test_large_item_ids_keep_their_digits():
    import pandas as pd

    class State:
        exists = hasTimedOut = False
        get = None

        def update(self, value):
            self.get = value

        def setTimeoutTimestamp(self, *_):
            pass

        def getCurrentWatermarkMs(self):
            return 0

    state = State()
    rows = pd.DataFrame({"user_id": [1, 1], "item_id": ["9007199254740993", None], "arrival": pd.to_datetime([0, 1], unit="s"), "seq": [1, 2]})
    list(session_function(5_000_000)((1,), iter([rows]), state))
    assert state.get[3] == ["9007199254740993", ""]
