import os

import pytest
from pyspark.sql import functions as F

from eventflow.plans import clickstream_io, records, words
from eventflow.session import job_folder
from eventflow.sinks.custom import JsonLinesWriter, custom_sink
from eventflow.streaming.delivery import MARKS, RECORD, DeliveryJob
from eventflow.streaming.words import running_word_counts
from tests.compare import assert_same

CASES = [
    (records.duplicate_records, records.DUPLICATE_RECORDS_SQL),
    (records.exactly_once_delivery, records.EXACTLY_ONCE_DELIVERY_SQL),
    (clickstream_io.behavior_to_topic, clickstream_io.BEHAVIOR_TO_TOPIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(job(spark, base), base, sql) > 0


def test_counter_source_resumes_without_gaps(spark):
    folder = job_folder(spark, "test-counter")
    records.resumable_counter_run(spark, {"s1": 5, "s2": 3}, folder)
    records.resumable_counter_run(spark, {"s1": 5, "s2": 3}, folder)  # nothing new: adds nothing
    records.resumable_counter_run(spark, {"s1": 12, "s2": 7}, folder)
    got = sorted((r.source, r.offset) for r in spark.read.parquet(folder + "/out").collect())
    assert got == [("s1", i) for i in range(1, 13)] + [("s2", i) for i in range(1, 8)]


def test_counter_word_count(spark):
    out = records.counter_source_word_count(spark, ["a", "b", "c"], stop=50)
    rows = out.collect()
    assert len(rows) == 50 and all(r["count"] == 3 for r in rows)
    assert {r.word for r in rows} == {f"c{i}" for i in range(50)}


def test_datagen_rules(spark):
    t = records.datagen_insert(spark, 137)
    s = t.agg(F.count("*"), F.countDistinct("f_sequence"), F.min("f_sequence"), F.max("f_sequence"),
              F.min("f_random"), F.max("f_random"), F.min(F.length("f_random_str")), F.max(F.length("f_random_str"))).first()
    assert tuple(s) == (137, 137, 1, 137, s[4], s[5], 10, 10) and 1 <= s[4] and s[5] <= 1000


def test_number_sequence_includes_both_ends(spark):
    assert [r.value for r in records.number_sequence(spark, 3, 7).orderBy("value").collect()] == [3, 4, 5, 6, 7]


def test_custom_sink_gets_every_running_count(spark, scratch):
    schema = "seq BIGINT, arrival TIMESTAMP, line STRING"
    seen = []
    for text in ("one world one dream", "one more"):
        spark.createDataFrame([(1, None, text)], schema).write.mode("append").parquet(scratch + "/lines")
        counts = running_word_counts(spark.readStream.schema(schema).parquet(scratch + "/lines"))
        custom_sink(counts, JsonLinesWriter("file:" + scratch + "/rows"), scratch + "/state", "append").awaitTermination()
        seen.append(sorted((r["word"], r["count"]) for r in spark.read.json(scratch + "/rows").collect()))
    assert seen[0] == [("dream", 1), ("one", 1), ("one", 2), ("world", 1)]
    assert seen[1] == [("dream", 1), ("more", 1), ("one", 1), ("one", 2), ("one", 3), ("world", 1)]


def test_custom_row_sink_counts_every_word_up(spark, sf0001):
    out = records.custom_row_sink(spark, sf0001)
    totals = {r["word"]: r["count"] for r in words.word_count(spark, sf0001).collect()}
    assert sorted((r["word"], r["count"]) for r in out.collect()) == sorted((w, k + 1) for w, n in totals.items() for k in range(n))


def test_delivery_keeps_one_mark_per_source_and_adds_nothing_twice(spark, scratch):
    job = DeliveryJob(spark, scratch)
    emit = lambda *rows: spark.createDataFrame([(s, o, f"k{o}") for s, o in rows], RECORD)
    first, second = emit(("a", 1), ("a", 2), ("b", 1), ("a", 2)), emit(("a", 2), ("a", 3), ("b", 1), ("c", 1))
    job.process(first, 0)
    job.process(second, 1)
    # a batch that failed half-way is not visible, and one committed again overwrites itself
    emit(("z", 9)).write.parquet(scratch + "/out/batch_id=2")
    DeliveryJob(spark, scratch).process(second, 1)
    found = sorted((r.source, r.offset) for r in job.delivered().collect())
    assert found == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]
    assert sorted(map(tuple, job.state.table("marks", 1, MARKS).collect())) == [("a", 3), ("b", 1), ("c", 1)]


def test_csv_round_trip(spark, odd, scratch):
    clicks = clickstream_io.read_table(spark, odd, "user_behavior")
    path = scratch + "/csv"
    clicks.select(clickstream_io.behavior_csv_line().alias("value")).write.text(path)
    back = clickstream_io.csv_scan(spark, path)
    src = clicks.select(*clickstream_io.BEHAVIOR_FIELDS)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_datagen_source_rules(spark):
    from eventflow.sources.generated import datagen_source

    df = datagen_source(spark, 500, seed=3)
    s = df.agg(F.min("f_sequence"), F.max("f_sequence"), F.countDistinct("f_sequence"), F.min("f_random"),
               F.max("f_random"), F.min(F.length("f_random_str")), F.max(F.length("f_random_str"))).first()
    assert (s[0], s[1], s[2]) == (1, 500, 500) and 1 <= s[3] and s[4] <= 1000 and (s[5], s[6]) == (10, 10)
