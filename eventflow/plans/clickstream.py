"""Click-stream jobs: hot items, window counts, watermarks, joins, sessions and late data.

The click stream (``user_behavior``) carries event time ``ts`` in epoch
seconds and arrival order ``(arrival, seq)``.  A *view* is a row whose
behaviour is exactly ``pv`` (case and spaces matter) with an item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import seconds_to_ts, utc_text
from eventflow.operators.joins import interval_join
from eventflow.operators.sessions import gap_sessions
from eventflow.operators.topn import top_n_report
from eventflow.operators.watermark import classify_tumbling, running_max
from eventflow.operators.windows import count_ranges, end_after, floor_to, last_end, sliding_count, top_n_of_windows
from eventflow.sources.tables import ARRIVAL_ORDER, read_table

HOUR = 3600
FIVE_MINUTES = 300
TOP_N = 5


def views(clicks: DataFrame) -> DataFrame:
    """Product views: behaviour exactly 'pv' and a known item."""
    return clicks.where((F.col("behavior") == "pv") & F.col("item_id").isNotNull())


def item_window_counts_of(clicks: DataFrame, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Views per item and sliding window, window end in epoch milliseconds."""
    counts = sliding_count(views(clicks).select("item_id", "ts"), ["item_id"], "ts", size, slide, "view_count")
    return counts.select("item_id", (F.col("window_end") * 1000).alias("window_end"), "view_count")


def rank_items(clicks: DataFrame, n: int = TOP_N, size: int = HOUR, slide: int = FIVE_MINUTES) -> DataFrame:
    """Top ``n`` items per window: count descending, then item id ascending."""
    seen = views(clicks).select("item_id", "ts")
    ranges = count_ranges(seen, ["item_id"], end_after("ts", size, slide), last_end("ts", size, slide), "view_count")
    ranked = top_n_of_windows(ranges, "item_id", n, size, slide, "view_count")
    return ranked.select((F.col("window_end") * 1000).alias("window_end"), "rank", "item_id", "view_count")


def item_window_counts(spark: SparkSession, base: str) -> DataFrame:
    """View count of every item in every 1 h window sliding by 5 min."""
    return item_window_counts_of(read_table(spark, base, "user_behavior"))


ITEM_WINDOW_COUNTS_SQL = """
SELECT item_id, (ts // 300 * 300 + 300 * k) * 1000 AS window_end, count(*) AS view_count
FROM user_behavior, range(1, 13) t(k)
WHERE behavior = 'pv' AND item_id IS NOT NULL
GROUP BY ALL
"""


def hot_items(spark: SparkSession, base: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` most viewed items of every 1 h window sliding by 5 min, over the whole stream."""
    return rank_items(read_table(spark, base, "user_behavior"), n)


HOT_ITEMS_SQL = """
WITH c AS (
  SELECT item_id, (ts // 300 * 300 + 300 * k) * 1000 AS window_end, count(*) AS view_count
  FROM user_behavior, range(1, 13) t(k)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS INTEGER) AS rank,
       item_id, view_count
FROM c QUALIFY rank <= 5
"""


def hot_items_report_of(ranked: DataFrame) -> DataFrame:
    header = F.concat(F.lit("window end: "), utc_text(F.timestamp_millis("window_end"), "yyyy-MM-dd HH:mm:ss"))
    line = F.format_string("NO %d: item_id = %d views = %d", "rank", "item_id", "view_count")
    return top_n_report(ranked, "window_end", "rank", line, header)


def hot_items_report(spark: SparkSession, base: str) -> DataFrame:
    """One text report per window: its end time, then one line per hot item."""
    return hot_items_report_of(hot_items(spark, base))


HOT_ITEMS_REPORT_SQL = """
WITH c AS (
  SELECT item_id, (ts // 300 * 300 + 300 * k) * 1000 AS window_end, count(*) AS view_count
  FROM user_behavior, range(1, 13) t(k)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY view_count DESC, item_id) AS rank
  FROM c QUALIFY rank <= 5)
SELECT window_end,
       'window end: ' || strftime(make_timestamp(window_end * 1000), '%Y-%m-%d %H:%M:%S') || chr(10) ||
       string_agg('NO ' || rank || ': item_id = ' || item_id || ' views = ' || view_count, chr(10) ORDER BY rank) AS report
FROM r GROUP BY window_end
"""


def register_click_view(spark: SparkSession, base: str, view: str = "click_events") -> str:
    """Register the click stream as a view with an event-time column ``event_time``."""
    clicks = read_table(spark, base, "user_behavior").withColumn("event_time", seconds_to_ts("ts"))
    clicks.createOrReplaceTempView(view)
    return view


# A view counts in the windows that end within an hour after its five minutes, so an item's count changes only where
# five minutes with views enter or leave.  Between two changes it holds for a run of windows; of the items
# with the very same run, only the first five can be ranked, so the others go before single windows are written out.
HOT_ITEMS_STATEMENT = """
WITH counts AS (
  SELECT item_id, window(event_time, '5 minutes').end AS first_end, COUNT(*) AS cnt
  FROM {view}
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY item_id, window(event_time, '5 minutes').end
  DISTRIBUTE BY item_id),
changes AS (
  SELECT item_id, window_end, change
  FROM counts LATERAL VIEW stack(2, first_end, cnt, first_end + INTERVAL '1' HOUR, -cnt) AS window_end, change),
runs AS (
  SELECT item_id, window_end AS first_end, LEAD(window_end) OVER along AS next_end, SUM(change) OVER along AS cnt
  FROM changes WINDOW along AS (PARTITION BY item_id ORDER BY window_end)),
leading AS (
  SELECT item_id, first_end, next_end, cnt FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY first_end, next_end ORDER BY cnt DESC, item_id ASC) AS place
    FROM runs WHERE first_end < next_end AND cnt > 0)
  WHERE place <= 5)
SELECT window_end, row_num, item_id, cnt FROM (
  SELECT window_end, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM leading LATERAL VIEW explode(sequence(first_end, next_end - INTERVAL '5' MINUTE, INTERVAL '5' MINUTE)) AS window_end)
WHERE row_num <= 5
"""


def hot_items_sql(spark: SparkSession, base: str) -> DataFrame:
    """Hot items as one SQL statement over a registered view; window end as a timestamp."""
    view = register_click_view(spark, base)
    return spark.sql(HOT_ITEMS_STATEMENT.format(view=view))


HOT_ITEMS_SQL_SQL = """
WITH c AS (
  SELECT item_id, make_timestamp((ts // 300 * 300 + 300 * k) * 1000000) AS window_end, count(*) AS cnt
  FROM user_behavior, range(1, 13) t(k)
  WHERE behavior = 'pv' AND item_id IS NOT NULL
  GROUP BY ALL)
SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS INTEGER) AS row_num,
       item_id, cnt
FROM c QUALIFY row_num <= 5
"""


def behavior_tumbling_counts(spark: SparkSession, base: str, size: int = 15 * 60) -> DataFrame:
    """Rows per behaviour value (as stored) in 15 min tumbling windows."""
    clicks = read_table(spark, base, "user_behavior")
    start = floor_to("ts", size)
    counts = clicks.groupBy("behavior", start.alias("_start")).agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(
        "behavior",
        seconds_to_ts("_start").alias("window_start"),
        seconds_to_ts(F.col("_start") + size).alias("window_end"),
        "cnt",
    )


BEHAVIOR_TUMBLING_COUNTS_SQL = """
SELECT behavior, make_timestamp((ts // 900 * 900) * 1000000) AS window_start,
       make_timestamp((ts // 900 * 900 + 900) * 1000000) AS window_end, count(*) AS cnt
FROM user_behavior GROUP BY ALL
"""


def event_watermark(spark: SparkSession, base: str, delay: int = 0) -> DataFrame:
    """Watermark after every click: largest ts so far in arrival order minus ``delay`` seconds."""
    clicks = read_table(spark, base, "user_behavior").select("seq", "ts", "arrival")
    marked = running_max(clicks, "ts", ARRIVAL_ORDER["user_behavior"], "_max_ts", inclusive=True, first_copy_only=True)
    return marked.select("seq", seconds_to_ts(F.col("_max_ts") - delay).alias("watermark"))


EVENT_WATERMARK_SQL = """
SELECT DISTINCT seq, make_timestamp(max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 1000000) AS watermark
FROM user_behavior
"""


def behavior_interval_join(spark: SparkSession, base: str, lower: int = -1, upper: int = 1) -> DataFrame:
    """Each view paired with the same user's cart events within [-1 s, +1 s] of it."""
    clicks = read_table(spark, base, "user_behavior")
    left = clicks.where(F.col("behavior") == "pv").select(
        "user_id", F.col("seq").alias("left_seq"), F.col("ts").alias("left_ts"), F.col("item_id").alias("left_item")
    )
    right = clicks.where(F.col("behavior") == "cart").select(
        "user_id", F.col("seq").alias("right_seq"), F.col("ts").alias("right_ts"), F.col("item_id").alias("right_item")
    )
    pairs = interval_join(left, right, "user_id", "left_ts", "right_ts", lower, upper, bucket=60)
    return pairs.select("user_id", "left_seq", "left_ts", "left_item", "right_seq", "right_ts", "right_item")


BEHAVIOR_INTERVAL_JOIN_SQL = """
SELECT l.user_id, l.seq AS left_seq, l.ts AS left_ts, l.item_id AS left_item,
       r.seq AS right_seq, r.ts AS right_ts, r.item_id AS right_item
FROM user_behavior l JOIN user_behavior r
  ON l.user_id = r.user_id AND r.ts BETWEEN l.ts - 1 AND l.ts + 1
WHERE l.behavior = 'pv' AND r.behavior = 'cart'
"""

ACTIONS = ["cart", "fav", "buy"]


def _session_input(clicks: DataFrame) -> DataFrame:
    # the view stream and the action stream, merged under the user key
    return clicks.where((F.col("behavior") == "pv") | F.col("behavior").isin(ACTIONS))


def session_join(spark: SparkSession, base: str, gap: int = 5) -> DataFrame:
    """Shared event-time sessions of a user's views and actions, closed by ``gap`` s without rows."""
    clicks = _session_input(read_table(spark, base, "user_behavior"))
    s = gap_sessions(clicks, "user_id", "ts", "seq", gap, "item_id")
    return s.select(
        "user_id",
        seconds_to_ts("first_t").alias("session_start"),
        seconds_to_ts(F.col("last_t") + gap).alias("session_end"),
        "n_rows",
        F.col("values").alias("items"),
    )


SESSION_JOIN_SQL = """
WITH r AS (
  SELECT user_id, ts, seq, coalesce(CAST(item_id AS VARCHAR), '') AS item,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) <= 5 THEN 0 ELSE 1 END AS new_s
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 5) * 1000000) AS session_end,
       count(*) AS n_rows, string_agg(item, chr(9) ORDER BY ts, seq) AS items
FROM s GROUP BY user_id, sid
"""


def session_join_arrival(spark: SparkSession, base: str, gap_seconds: int = 5) -> DataFrame:
    """The shared-session join on arrival (processing) time, microsecond precision."""
    clicks = _session_input(read_table(spark, base, "user_behavior"))
    gap = gap_seconds * 1_000_000
    s = gap_sessions(clicks, "user_id", F.unix_micros("arrival"), "seq", gap, "item_id")
    return s.select(
        "user_id",
        F.timestamp_micros("first_t").alias("session_start"),
        F.timestamp_micros(F.col("last_t") + gap).alias("session_end"),
        "n_rows",
        F.col("values").alias("items"),
    )


SESSION_JOIN_ARRIVAL_SQL = """
WITH r AS (
  SELECT user_id, epoch_us(arrival) AS t, seq, coalesce(CAST(item_id AS VARCHAR), '') AS item
  FROM user_behavior WHERE behavior IN ('pv', 'cart', 'fav', 'buy')),
g AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) <= 5000000 THEN 0 ELSE 1 END AS new_s FROM r),
s AS (SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 5000000) AS session_end,
       count(*) AS n_rows, string_agg(item, chr(9) ORDER BY t, seq) AS items
FROM s GROUP BY user_id, sid
"""


def classify_late_clicks(clicks: DataFrame, size: int = 10, delay: int = 3, lateness: int = 2) -> DataFrame:
    """Each click with its tumbling window and status (on_time, late or dropped).

    The watermark before a row is the largest ts of all earlier rows in
    arrival order, across keys, minus ``delay``.
    """
    return classify_tumbling(clicks, "ts", ARRIVAL_ORDER["user_behavior"], size, delay, lateness).withColumnRenamed(
        "window_start", "_window_start"
    )


def tumbling_counts_from_status(classified: DataFrame, size: int = 10) -> DataFrame:
    counted = classified.where(F.col("status") != "dropped")
    agg = counted.groupBy("behavior", "_window_start").agg(
        F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time_count"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late_count"),
    )
    return agg.select(
        "behavior",
        seconds_to_ts("_window_start").alias("window_start"),
        seconds_to_ts(F.col("_window_start") + size).alias("window_end"),
        "on_time_count",
        "late_count",
        (F.col("on_time_count") + F.col("late_count")).alias("final_count"),
    )


def tumbling_count_late(spark: SparkSession, base: str) -> DataFrame:
    """10 s tumbling counts per behaviour, waiting 3 s for disorder and accepting late rows for 2 s more."""
    return tumbling_counts_from_status(classify_late_clicks(read_table(spark, base, "user_behavior")))


_LATE_SQL_BASE = """
WITH m AS (
  SELECT *, max(ts) OVER (ORDER BY arrival, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb,
         ts // 10 * 10 AS ws
  FROM user_behavior),
c AS (
  SELECT *, CASE WHEN mb IS NULL OR mb - 3 < ws + 10 THEN 'on_time'
                 WHEN mb - 3 < ws + 12 THEN 'late' ELSE 'dropped' END AS status
  FROM m)
"""

TUMBLING_COUNT_LATE_SQL = _LATE_SQL_BASE + """
SELECT behavior, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) FILTER (WHERE status = 'on_time') AS on_time_count,
       count(*) FILTER (WHERE status = 'late') AS late_count,
       count(*) AS final_count
FROM c WHERE status <> 'dropped' GROUP BY behavior, ws
"""


def late_rows_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Clicks too late even for the allowed lateness, kept intact."""
    clicks = read_table(spark, base, "user_behavior")
    return classify_late_clicks(clicks).where(F.col("status") == "dropped").select(*clicks.columns)


LATE_ROWS_SIDE_OUTPUT_SQL = _LATE_SQL_BASE + """
SELECT user_id, item_id, category_id, behavior, ts, make_timestamp(epoch_us(arrival)) AS arrival, seq
FROM c WHERE status = 'dropped'
"""
