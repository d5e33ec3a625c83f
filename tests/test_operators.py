"""Operators checked against brute-force models on generated rows (NULL keys, ties and copies included)."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators.joins import interval_join
from eventflow.operators.scan import keyed_scan
from eventflow.operators.sessions import gap_sessions
from eventflow.operators.watermark import running_max
from eventflow.operators.windows import contenders, count_ranges, each_window, end_after, last_end, levels, sliding_count, top_n_of_windows

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-5, 5)), min_size=1, max_size=40
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, t long, v long, seq long")


@SETTINGS
@given(rows=ROWS)
def test_keyed_scan_matches_model(spark, rows):
    df = _frame(spark, rows)
    out = keyed_scan(df, ["k"], ["t", "seq"], F.col("t") - F.pmod("t", F.lit(7)), count="n",
                     sums={"s": F.col("v")}, maxes={"m": F.col("v")}, previous={"p": F.col("v")})
    got = {r.seq: (r.n, r.s, r.m, r.p) for r in out.collect()}
    expected = {}
    for key in {k for k, _, _ in rows}:
        mine = sorted((t, i, v) for i, (k, t, v) in enumerate(rows) if k == key)
        total, best, prev = 0, None, None
        for n, (t, i, v) in enumerate(mine, 1):
            total += v
            best = v if best is None else max(best, v)
            expected[i] = (n, total, best, prev)
            prev = v
    assert got == expected


@SETTINGS
@given(rows=ROWS)
def test_running_max_matches_model(spark, rows):
    df = _frame(spark, rows)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][1], i))
    expected, best = {}, None
    for i in order:
        expected[i] = best
        best = rows[i][2] if best is None else max(best, rows[i][2])
    for equal_width in (False, True):
        got = {r.seq: r.mb for r in running_max(df, "v", ["t", "seq"], "mb", buckets=3, equal_width=equal_width).collect()}
        assert got == expected


@SETTINGS
@given(rows=ROWS)
def test_sliding_count_matches_model(spark, rows):
    df = _frame(spark, rows)
    got = {(r.k, r.window_end): r["count"] for r in sliding_count(df, ["k"], "t", 10, 4).collect()}
    expected = {}
    for k, t, _ in rows:
        for start in range(-100, 100, 4):
            if start <= t < start + 10:
                expected[(k, start + 10)] = expected.get((k, start + 10), 0) + 1
    assert got == expected


@SETTINGS
@given(rows=ROWS)
def test_gap_sessions_match_model(spark, rows):
    df = _frame(spark, rows).where("k IS NOT NULL")
    found = [gap_sessions(df, "k", "t", "seq", 3, "v", bucket=bucket).collect() for bucket in (8, None)]
    got, by_rows = (sorted((r.k, r.first_t, r.last_t, r.n_rows, r["values"]) for r in rows) for rows in found)
    assert by_rows == got
    expected = []
    for key in {k for k, _, _ in rows if k is not None}:
        mine = sorted((t, i, v) for i, (k, t, v) in enumerate(rows) if k == key)
        cur = None
        for t, i, v in mine:
            if cur is not None and t - cur[2] <= 3:
                cur = (key, cur[1], t, cur[3] + 1, cur[4] + "\t" + str(v))
            else:
                if cur is not None:
                    expected.append(cur)
                cur = (key, t, t, 1, str(v))
        expected.append(cur)
    assert got == sorted(expected)


@SETTINGS
@given(left=ROWS, right=ROWS)
def test_interval_join_matches_model(spark, left, right):
    l = _frame(spark, left).select("k", F.col("t").alias("lt"), F.col("seq").alias("ls"))
    r = _frame(spark, right).select("k", F.col("t").alias("rt"), F.col("seq").alias("rs"))
    got = sorted((x.ls, x.rs) for x in interval_join(l, r, "k", "lt", "rt", -2, 3, bucket=5).collect())
    expected = sorted(
        (i, j) for i, (lk, lt, _) in enumerate(left) for j, (rk, rt, _) in enumerate(right)
        if lk is not None and lk == rk and lt - 2 <= rt <= lt + 3
    )
    assert got == expected


def test_report_format(spark):
    from eventflow.plans.clickstream import hot_items_report_of

    ranked = spark.createDataFrame([(3600000, 1, 6000017, 42), (3600000, 2, 5, 3)],
                                   "window_end long, rank int, item_id long, view_count long")
    text = hot_items_report_of(ranked).first().report
    assert text == "window end: 1970-01-01 01:00:00\nNO 1: item_id = 6000017 views = 42\nNO 2: item_id = 5 views = 3"


def test_lateness_fixture(spark):
    from eventflow.operators.watermark import classify_tumbling

    # rows of one key with their event times in seconds, in arrival order
    times = [10, 24, 11, 12, 25, 11]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "seq long, t long")
    got = [r.status for r in classify_tumbling(df, "t", ["seq"], 10, 3, 2).orderBy("seq").collect()]
    assert got == ["on_time", "on_time", "late", "late", "on_time", "dropped"]


def test_running_max_on_empty_and_constant_input(spark):
    empty = spark.createDataFrame([], "k string, t long, v long, seq long")
    for equal_width in (False, True):
        assert running_max(empty, "v", ["t", "seq"], "mb", equal_width=equal_width).count() == 0
    same = spark.createDataFrame([("a", 5, 1, 0), ("a", 5, 2, 1)], "k string, t long, v long, seq long")
    got = sorted((r.seq, r.mb) for r in running_max(same, "v", ["t", "seq"], "mb", equal_width=True).collect())
    assert got == [(0, None), (1, 1)]


@SETTINGS
@given(rows=ROWS, n=st.integers(1, 3))
def test_top_n_of_windows_matches_model(spark, rows, n):
    df = _frame(spark, [(k or "c", t, v) for k, t, v in rows])
    ranges = count_ranges(df, ["k"], end_after("t", 12, 2), last_end("t", 12, 2))
    got = {(r.window_end, r["rank"]): (r.k, r["count"]) for r in top_n_of_windows(ranges, "k", n, 12, 2).collect()}
    expected = {}
    for end in range(-20, 80, 2):
        seen = Counter(k or "c" for k, t, _ in rows if end - 12 <= t < end)
        for rank, (k, c) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:n], 1):
            expected[(end, rank)] = (k, c)
    assert got == expected


def test_windows_that_cannot_reach_the_ranking_are_not_written_out(spark):
    # eight keys are seen all the time, 400 once each
    rows = [(f"often{i}", t) for i in range(8) for t in range(0, 2000, 5)] + [(f"once{i}", i * 5) for i in range(400)]
    ranges = count_ranges(spark.createDataFrame(rows, "k string, t long"), ["k"], end_after("t", 600, 5), last_end("t", 600, 5))
    assert each_window(levels(ranges, ["k"], 5), 5).count() > 400 * 120
    assert each_window(contenders(ranges, "k", 5, 600, 5), 5).count() < 20_000
