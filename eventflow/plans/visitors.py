"""Click-stream jobs about the people behind the clicks: traffic, the way to a purchase, and what is viewed together.

A *view* is a row whose behavior is exactly ``pv``.  ``ts`` is its time in epoch seconds; arrival plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import seconds_to_ts
from eventflow.operators.topn import top_n_per_group
from eventflow.operators.windows import floor_to
from eventflow.session import job_folder, shuffle_partitions
from eventflow.sinks.files import published
from eventflow.sources.tables import read_table

HOUR = 3600
TOP_N = 5
SPLIT_ITEMS = 500  # items of one user and hour in one task, about
BUSY_PAIRS = 1_000_000  # pairs of items that a user may link before they are no longer all listed, about
LOW_FIRST, HIGH_FIRST = 1, 2  # the high item may be among the first of the low one, and the other way round


def hourly_visitors(spark: SparkSession, base: str) -> DataFrame:
    """Per hour: views, distinct visitors, and visitors seen for the first time; re-delivered views count once."""
    views = read_table(spark, base, "user_behavior").where("behavior = 'pv'")
    # one row per user and hour serves all three counts
    hours = views.groupBy("user_id", floor_to("ts", HOUR).alias("hour")).agg(F.countDistinct("seq").alias("views"))
    hours = hours.withColumn("first", F.min("hour").over(Window.partitionBy("user_id")))
    totals = hours.groupBy("hour").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("visitors"), F.count(F.when(F.col("hour") == F.col("first"), 1)).alias("new_visitors"))
    return totals.select(seconds_to_ts("hour").alias("window_start"), "views", "visitors", "new_visitors")


HOURLY_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT seq, user_id, ts FROM user_behavior WHERE behavior = 'pv'),
f AS (SELECT user_id, min(ts) AS first FROM v GROUP BY user_id)
SELECT make_timestamp(h * 3600000000) AS window_start, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(DISTINCT CASE WHEN CAST(floor(first / 3600) AS BIGINT) = h THEN user_id END) AS new_visitors
FROM (SELECT *, CAST(floor(ts / 3600) AS BIGINT) AS h FROM v JOIN f USING (user_id)) GROUP BY h
"""


def first_after(previous: DataFrame, events: DataFrame, keys: list[str], time: str) -> DataFrame:
    """Per key the first event at or after the time in ``previous``; keys without one are left out.

    ``previous`` has one row per key, so however many events a key has, they are only filtered and their minimum taken.
    """
    found = events.alias("e").join(previous.alias("p"), [F.col(f"e.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys])
    found = found.where(F.col(f"e.{time}") >= F.col(f"p.{time}"))
    return found.groupBy(*[F.col(f"e.{k}") for k in keys]).agg(F.min(f"e.{time}").alias(time))


def purchase_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Per category: how many users viewed it, how many then filled the cart, and how many of those then bought."""
    keys = ["user_id", "category_id"]
    clicks = read_table(spark, base, "user_behavior").select(*keys, "behavior", "ts")
    steps = [clicks.where("behavior = 'pv'").groupBy(*keys).agg(F.min("ts").alias("ts"))]
    for behavior in ("cart", "buy"):
        steps.append(first_after(steps[-1], clicks.where(F.col("behavior") == behavior), keys, "ts"))
    names = ["viewers", "carters", "buyers"]
    reached = None
    for name, step in zip(names, steps, strict=True):
        counted = step.groupBy("category_id").agg(F.count(F.lit(1)).alias("users")).withColumn("step", F.lit(name))
        reached = counted if reached is None else reached.unionByName(counted)
    return reached.groupBy("category_id").agg(*[F.sum(F.when(F.col("step") == n, F.col("users")).otherwise(0)).alias(n) for n in names])


PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT user_id, category_id, min(ts) AS t FROM user_behavior WHERE behavior = 'pv' GROUP BY ALL),
c AS (SELECT v.user_id, v.category_id, min(b.ts) AS t FROM v JOIN user_behavior b
      ON b.user_id = v.user_id AND b.category_id IS NOT DISTINCT FROM v.category_id AND b.behavior = 'cart' AND b.ts >= v.t GROUP BY ALL),
p AS (SELECT DISTINCT c.user_id, c.category_id FROM c JOIN user_behavior b
      ON b.user_id = c.user_id AND b.category_id IS NOT DISTINCT FROM c.category_id AND b.behavior = 'buy' AND b.ts >= c.t)
SELECT category_id, count(*) FILTER (WHERE step = 1) AS viewers, count(*) FILTER (WHERE step = 2) AS carters, count(*) FILTER (WHERE step = 3) AS buyers
FROM (SELECT category_id, 1 AS step FROM v UNION ALL SELECT category_id, 2 FROM c UNION ALL SELECT category_id, 3 FROM p) GROUP BY category_id
"""


def item_spans(views: DataFrame, within: int = HOUR) -> DataFrame:
    """First and last view of every item per user and span of ``within`` seconds.

    Two views in one span are always near enough, and in neighbouring spans it is enough to look at an item's
    last view in the earlier one and its first in the later one.  So repeated views vanish before they are paired.
    """
    return views.groupBy("user_id", floor_to("ts", within).alias("span"), "item_id").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))


def all_links(spans: DataFrame, within: int = HOUR) -> DataFrame:
    """Pairs of different items (``low`` < ``high``) that a user viewed at most ``within`` seconds apart: (user_id, low, high).

    ``spans`` come from ``item_spans``.  A span in which a user viewed very many items is split by item over several tasks.
    """
    size = spans.groupBy("user_id", "span").agg(F.count(F.lit(1)).alias("items"))
    parts = size.where(F.col("items") > SPLIT_ITEMS).select("user_id", "span", F.ceil(F.col("items") / SPLIT_ITEMS).cast("int").alias("parts"))
    left = spans.join(parts, ["user_id", "span"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    left = left.select("user_id", F.col("item_id").alias("a"), "last", F.col("span").alias("own"), F.pmod(F.xxhash64("item_id"), "parts").cast("int").alias("part"),
                       F.explode(F.array(F.col("span"), F.col("span") + within)).alias("span"))
    # the later items go to every part of the spans that they are compared with: their own one and the one before
    sizes = parts.select("user_id", "span", "parts").unionByName(parts.select("user_id", (F.col("span") + within).alias("span"), "parts"))
    sizes = sizes.groupBy("user_id", "span").agg(F.max("parts").alias("parts"))
    right = spans.join(sizes, ["user_id", "span"], "left")
    right = right.select("user_id", "span", F.col("item_id").alias("b"), "first", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    near = F.when(F.col("own") == F.col("span"), F.col("a") < F.col("b")).otherwise((F.col("a") != F.col("b")) & (F.col("first") - F.col("last") <= within))
    return _ordered(left.join(right, ["user_id", "span", "part"]).where(near))


def _ordered(pairs: DataFrame, *more: str) -> DataFrame:
    return pairs.select("user_id", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"), *more)


def viewed_together(views: DataFrame, within: int = HOUR) -> DataFrame:
    """All pairs of different items (``low`` < ``high``) and how many users viewed both at most ``within`` seconds apart."""
    return all_links(item_spans(views, within), within).groupBy("low", "high").agg(F.countDistinct("user_id").alias("users"))


def short_links(views: DataFrame, n: int = TOP_N, within: int = HOUR) -> DataFrame:
    """What ``all_links`` finds, each row once, for users who view few items in a span, with a column ``ranks``.

    Their items are paired within one row for each span, so only the views are shuffled.  ``ranks`` tells for which of
    the two items the other is among the ``n`` smallest of the span; if nobody else links them, it can be ranked only there.
    """
    dealt = item_spans(views.where(F.col("user_id").isNotNull()).repartition(shuffle_partitions(views.sparkSession), "user_id"), within)
    seen = dealt.groupBy("user_id", "span").agg(F.sort_array(F.collect_list(F.struct("item_id", "first", "last"))).alias("here"))
    along = Window.partitionBy("user_id").orderBy("span")
    follows = F.lead("span").over(along) == F.col("span") + within
    seen = seen.select("user_id", "here", F.when(follows, F.lead("here").over(along)).alias("later"))
    each = seen.select("user_id", "here", "later", F.posexplode("here").alias("at", "one"))
    rest = F.slice("here", F.col("at") + 2, F.size("here"))
    near = F.filter("later", lambda x: (x["item_id"] != F.col("one.item_id")) & (x["first"] - F.col("one.last") <= within))
    others = F.posexplode(F.when(F.col("later").isNull(), rest).otherwise(F.concat(rest, near))).alias("after", "other")
    pairs = each.select("user_id", F.col("one.item_id").alias("a"), "at", (F.size("here") - F.col("at") - 1).alias("rest"), others)
    ranks = F.when(F.col("at") + F.col("after") < n, LOW_FIRST).otherwise(0) + F.when(F.col("at") < n, HIGH_FIRST).otherwise(0)
    ranks = F.when(F.col("after") < F.col("rest"), ranks).otherwise(LOW_FIRST + HIGH_FIRST)
    pairs = pairs.select("user_id", "a", F.col("other.item_id").alias("b"), ranks.alias("ranks"))
    return _ordered(pairs, "ranks").groupBy("user_id", "low", "high").agg(F.bit_or("ranks").alias("ranks"))


def links_among(spans: DataFrame, asked: DataFrame, within: int = HOUR) -> DataFrame:
    """Of the ``asked`` pairs (low, high), those that the users of ``spans`` link: (user_id, low, high), each once.

    Each pair is looked up from the item that occurs in fewer spans.
    """
    often = spans.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = asked.join(often.select(F.col("item_id").alias("low"), F.col("n").alias("_low")), "low")
    pairs = pairs.join(often.select(F.col("item_id").alias("high"), F.col("n").alias("_high")), "high")
    rarer = F.col("_low") <= F.col("_high")
    pairs = pairs.select(F.when(rarer, F.col("low")).otherwise(F.col("high")).alias("a"), F.when(rarer, F.col("high")).otherwise(F.col("low")).alias("b"))
    around = F.explode(F.array(F.col("span") - within, F.col("span"), F.col("span") + within)).alias("span")
    one = pairs.join(spans.withColumnRenamed("item_id", "a"), "a").select("user_id", "a", "b", F.col("first").alias("_first"), F.col("last").alias("_last"), around)
    found = one.join(spans.withColumnRenamed("item_id", "b"), ["user_id", "span", "b"])
    return _ordered(found.where(F.greatest(F.col("first") - F.col("_last"), F.col("_first") - F.col("last")) <= within)).distinct()


def smallest_links(spans: DataFrame, n: int, within: int = HOUR) -> DataFrame:
    """For every user and item the ``n`` smallest other items that the user links to it: (user_id, low, high), each once.

    The smallest items are found for blocks of 1, 2, 4... seconds of each span, counted from its start and from
    its end.  The part of a neighbouring span that is near enough is made up of a few such blocks, so an item is
    compared with a few others, however many there are.
    """
    top = within.bit_length()
    start, end = F.col("first") - F.col("span"), F.col("last") - F.col("span")
    levels = F.explode(F.sequence(F.lit(0), F.lit(top))).alias("level")
    sides = F.explode(F.array(F.struct(F.lit(False).alias("back"), start.alias("at")), F.struct(F.lit(True).alias("back"), (within - 1 - end).alias("at"))))
    blocks = spans.select("user_id", "span", "item_id", sides.alias("side")).select("user_id", "span", "item_id", "side.*", levels)
    blocks = blocks.withColumn("block", F.expr("shiftright(at, level)")).drop("at")
    place = ["user_id", "span", "back", "level", "block"]
    # one more, as the item itself may be among them
    blocks = top_n_per_group(blocks, place, [F.asc("item_id")], n + 1).select(*place, F.col("item_id").alias("b"))

    reach = F.explode(F.array(  # how much of its own span, the next one and the one before is near an item
        F.struct(F.col("span"), F.lit(False).alias("back"), F.lit(1 << top).cast("bigint").alias("upto")),
        F.struct((F.col("span") + within).alias("span"), F.lit(False).alias("back"), (end + 1).alias("upto")),
        F.struct((F.col("span") - within).alias("span"), F.lit(True).alias("back"), (within - start).alias("upto")),
    ))
    wanted = spans.select("user_id", F.col("item_id").alias("a"), reach.alias("reach")).select("user_id", "a", "reach.*", levels)
    wanted = wanted.withColumn("block", F.expr("shiftright(upto, level)")).where("block % 2 = 1").withColumn("block", F.col("block") - 1)
    found = wanted.join(blocks, place).where("a <> b")
    first = F.dense_rank().over(Window.partitionBy("user_id", "a").orderBy("b"))
    return _ordered(found.withColumn("_rank", first).where(F.col("_rank") <= n)).distinct()


def busy_users(views: DataFrame, folder: str, within: int = HOUR) -> DataFrame:
    """Users who may link more than ``BUSY_PAIRS`` pairs of items: (user_id).

    A user has at most as many pairs as the square of the views, so items are only counted for users with enough views.
    """
    active = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("views")).where(F.col("views") * F.col("views") > BUSY_PAIRS)
    active = published(active.select("user_id"), folder + "/active-users")
    sizes = item_spans(views.join(active, "user_id", "left_semi"), within).groupBy("user_id", "span").agg(F.count(F.lit(1)).alias("items"))
    busy = sizes.groupBy("user_id").agg(F.sum(F.col("items") * F.col("items")).alias("pairs")).where(F.col("pairs") > BUSY_PAIRS)
    return published(busy.select("user_id"), folder + "/busy-users")


def ranked_links(views: DataFrame, folder: str, n: int = TOP_N, within: int = HOUR) -> DataFrame:
    """For every item the others that can be among its first ``n``, with the users who link them: (item_id, other_item, users).

    The pairs of a user who views very many items in a span grow with the square of these.  Most of them are linked
    by nobody else, and of those only the ``n`` smallest other items can be ranked.  So for such users
    these are listed, and the pairs that another user links too.  ``folder`` keeps their views meanwhile.
    """
    busy = busy_users(views, folder, within)
    theirs = published(item_spans(views.join(busy, "user_id", "left_semi"), within), folder + "/busy-spans")
    others = views.join(busy, "user_id", "left_anti")
    known = theirs.groupBy("item_id").agg(F.countDistinct("user_id").alias("fans"))
    asked = short_links(others.join(known, "item_id", "left_semi"), n, within).select("low", "high").distinct()
    shared = theirs.join(known.where("fans > 1"), "item_id", "left_semi")
    links = links_among(theirs, asked, within).unionByName(all_links(shared, within)).unionByName(smallest_links(theirs, n, within)).distinct()
    links = short_links(others, n, within).unionByName(links.withColumn("ranks", F.lit(LOW_FIRST + HIGH_FIRST)))
    counted = links.groupBy("low", "high").agg(F.count(F.lit(1)).alias("users"), F.bit_or("ranks").alias("ranks"))
    both = F.explode(F.array(F.struct(F.col("low").alias("item_id"), F.col("high").alias("other_item"), F.lit(LOW_FIRST).alias("side")),
                             F.struct(F.col("high").alias("item_id"), F.col("low").alias("other_item"), F.lit(HIGH_FIRST).alias("side"))))
    sides = counted.select(both.alias("link"), "users", "ranks").select("link.*", "users", "ranks")
    return sides.where((F.col("users") > 1) | (F.col("ranks").bitwiseAND(F.col("side")) > 0)).select("item_id", "other_item", "users")


def also_viewed_items(spark: SparkSession, base: str) -> DataFrame:
    """For every item the five others that most users viewed within an hour of it."""
    views = read_table(spark, base, "user_behavior").where("behavior = 'pv' AND item_id IS NOT NULL")
    links = ranked_links(views.select("user_id", "item_id", "ts"), job_folder(spark, "also_viewed_items"))
    return top_n_per_group(links, ["item_id"], [F.desc("users"), F.asc("other_item")], TOP_N).select("item_id", "rank", "other_item", "users")


ALSO_VIEWED_ITEMS_SQL = """
WITH v AS (SELECT DISTINCT user_id, item_id, ts FROM user_behavior WHERE behavior = 'pv' AND item_id IS NOT NULL),
l AS (SELECT a.item_id, b.item_id AS other_item, count(DISTINCT a.user_id) AS users FROM v a JOIN v b
      ON a.user_id = b.user_id AND a.item_id <> b.item_id AND b.ts BETWEEN a.ts - 3600 AND a.ts + 3600 GROUP BY ALL)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY users DESC, other_item) AS INTEGER) AS rank, other_item, users
FROM l QUALIFY rank <= 5
"""
