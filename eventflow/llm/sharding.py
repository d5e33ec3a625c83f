"""Shuffling a table that is larger than memory into shards of equal row counts.

Two passes, as for any external shuffle.  The first scatters the rows by a seeded hash into
buckets that fit into memory, each a fair sample of the whole table.  The second shuffles each
bucket in memory (Fisher-Yates) and writes it.  The buckets in a row are one random order
of all rows, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.tables import read_corpus, stored
from eventflow.session import job_folder

SHARDS = 8
BUCKET_BYTES = 16_000_000
MOST_TASKS = 50_000


def text_bytes(text: str = "text") -> Column:
    """What a row weighs: the UTF-8 bytes of its text (none if null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def write_shards(docs: DataFrame, folder: str, shards: int = SHARDS, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Shuffle ``docs`` into ``folder``, one subfolder ``shard=N`` each, and return the table written.

    ``docs`` has a column text, by whose bytes the buckets are sized; all its columns are written, and
    ``slot`` is a row's place in its shard, from 0 without gaps.  Columns that are already named slot or
    shard are replaced.  Nulls count as values.  Equal texts are scattered like others; only rows equal in
    every column share a bucket.  With fewer rows than shards, some shards are empty; an
    empty table writes none.  The same rows, seed and bucket size give the same shards.
    """
    docs = docs.drop("shard", "slot")
    total = docs.agg(F.count("*").alias("rows"), F.sum(text_bytes()).alias("bytes")).first()
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes))
    key = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    scattered = docs.select(F.pmod(key, F.lit(buckets)).alias("bucket"), F.struct(key.alias("key"), F.struct("*").alias("row")).alias("record"))
    counts = stored(scattered.groupBy("bucket").agg(F.count("*").alias("rows")), "shard-buckets")
    before = F.sum("rows").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("start"))
    # rows and buckets arrive in any order, so they are sorted before they are shuffled
    filled = scattered.repartition(min(buckets, MOST_TASKS), "bucket").groupBy("bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    mixed = filled.join(starts, "bucket").sortWithinPartitions("bucket").select("start", F.shuffle("records", seed).alias("records"))
    placed = mixed.select("start", F.posexplode("records").alias("index", "record"))
    place = placed.select((F.col("start") + F.col("index")).alias("place"), "record.row.*")
    shard = F.expr(f"place * {shards} div {max(1, total['rows'])}")
    first = F.expr(f"(shard * {total['rows']} + {shards - 1}) div {shards}")
    out = place.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("place") - first).drop("place")
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(out.schema).parquet(folder)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shuffle all documents of the corpus into shards; where each one went, as read back from the files."""
    written = write_shards(read_corpus(spark, base, "documents"), job_folder(spark, "document-shards") + "/shards")
    return written.select(
        "doc_id",
        text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
