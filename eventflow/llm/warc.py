"""Web archives in the WARC format, written and read through a table of payload chunks.

A page's payload is cut into rows of (record number, chunk number, bytes) before anything else
is done with it, and every chunk is an archive record of its own.  The format has a place for
this: the first segment is the response, ``continuation`` records follow and name it.  When
archives are read, chunks of a record pass in order through a running SHA-1.  So what is
shuffled, written and read has the size of a chunk at most, not that of a page.

Archives are written and read by Spark's text source, in any store that Spark reaches.
Records are told apart by the first line and header of the next one; a payload that holds
that sequence is cut inside it, so it never stands in a segment.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventflow.llm.tables import read_corpus
from eventflow.session import job_folder

VERSION = "WARC/1.1\r\n"
MARK = VERSION + "WARC-Type: "  # begins every record
CHUNK_BYTES = 1 << 20
CHUNKS = "page_id long, url string, digest string, size long, number long, chunk int, last boolean, data binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: five hex digits make four of these."""
    digits = F.sha1(data)
    parts = (F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8))
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut the payload of every page into chunks: page_id, url, digest, size, number, chunk, last and data.

    ``number`` tells records apart, also those of equal rows.  It comes from a row's place in its
    partition, so ``pages`` must give its rows in the same order when a task is repeated, as a
    stored table does.  A chunk also ends inside whatever would begin a record.
    """
    arrow, mark = to_arrow_schema(StructType.fromDDL(CHUNKS)), MARK.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, held = TaskContext.get().partitionId() << 33, [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), arrow, strict=True)], schema=arrow)

        for batch in batches:
            for page, url, html in zip(*(batch.column(c) for c in ("page_id", "url", "html")), strict=True):
                payload = html.as_buffer() if html.is_valid else pa.py_buffer(b"")
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                start, chunk = 0, 0
                while start < payload.size or not chunk:
                    data = payload[start : start + chunk_bytes].to_pybytes()
                    if (at := data.find(mark)) >= 0:
                        data = data[: at + len(VERSION) + 1]
                    start += len(data)
                    rows.append((page.as_py(), url.as_py(), digest, payload.size, number, chunk, start == payload.size, data))
                    chunk, held = chunk + 1, held + len(data)
                    if held >= CHUNK_BYTES or len(rows) >= 10_000:
                        yield out()
                        rows, held = [], 0
                number += 1
        if rows:
            yield out()

    return pages.select("page_id", "url", "html").mapInArrow(run, CHUNKS)


def archive_records(pages: DataFrame, smallest_revisit: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The text of every archive record for ``pages`` (page_id, url, html): a column ``record`` with one per row.

    Among pages with equal payloads of at least ``smallest_revisit`` bytes the one with the
    smallest page_id keeps the payload and the others refer to it.  A null html is an empty
    payload, a null url an empty one; a null page_id is written as an empty one, comes last,
    and reads back as null.  Rows that repeat the smallest page_id are responses too.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    first = pages.select("page_id", base32_sha1(payload).alias("digest")).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisit = (F.col("size") >= smallest_revisit) & F.coalesce(F.col("page_id") != F.col("first_id"), F.col("first_id").isNotNull())
    rows = payload_chunks(pages, chunk_bytes).join(first, "digest").withColumn("revisit", revisit).filter("chunk = 0 or not revisit")
    rows = rows.withColumns({
        "data": F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("data")),
        "several": ~F.col("revisit") & ((F.col("chunk") > 0) | ~F.col("last")),
    })

    name = lambda page, k: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.when(k > 0, F.concat(F.lit(":"), k)).otherwise(""), F.lit(">"))
    header = lambda key, value: F.concat(F.lit(f"{key}: "), value, F.lit("\r\n"))
    head = F.concat(
        F.lit(MARK),
        F.when(F.col("chunk") > 0, "continuation").when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\n"),
        header("WARC-Record-ID", name(F.col("page_id"), F.col("chunk"))),
        header("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        header("WARC-Date", F.lit("1970-01-01T00:00:00Z")),  # the pages carry no time of their own
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("Payload-Length", F.col("size").cast("string")),
        header("Record-Number", F.col("number").cast("string")),
        F.when(F.col("several"), header("WARC-Segment-Number", (F.col("chunk") + 1).cast("string"))).otherwise(""),
        F.when(F.col("chunk") > 0, header("WARC-Segment-Origin-ID", name(F.col("page_id"), F.lit(0)))).otherwise(""),
        F.when(F.col("several") & F.col("last"), header("WARC-Segment-Total-Length", F.col("size").cast("string"))).otherwise(""),
        F.when(F.col("revisit"), F.concat(header("WARC-Refers-To", name(F.col("first_id"), F.lit(0))), header("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        header("Content-Type", F.lit("text/html; charset=utf-8")),
        header("Content-Length", F.octet_length("data").cast("string")),
        F.lit("\r\n"),
    )
    return rows.select(F.concat(F.encode(head, "UTF-8"), "data", F.lit(b"\r\n")).cast("string").alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write archive records, many to a file.  The files are compressed as a whole."""
    records.write.option("lineSep", "\r\n").option("compression", "gzip").text(folder)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of archives: page_id, record_type, refers_to, size, digest, number, chunk, whole and data.

    page_id and the others come from the headers; data is the chunk's part of the payload.
    """
    rows = spark.read.option("lineSep", MARK).text(folder).filter(F.col("value") != "")
    head = F.substring_index("value", "\r\n\r\n", 1)
    value = lambda key: F.regexp_extract(F.col("head"), rf"\r\n{key}: ([^\r]*)", 1)
    page = lambda text: F.regexp_extract(text, r"<urn:page:(-?[0-9]*)", 1).try_cast("long")
    data = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, value("Content-Length").cast("int"))
    kind = F.substring_index("head", "\r\n", 1)
    return rows.withColumn("head", head).select(
        page(value("WARC-Record-ID")).alias("page_id"),
        kind.alias("record_type"),
        page(value("WARC-Refers-To")).alias("refers_to"),
        value("Payload-Length").cast("long").alias("size"),
        F.substring(value("WARC-Payload-Digest"), 6, 32).alias("digest"),
        value("Record-Number").try_cast("long").alias("number"),
        F.coalesce(value("WARC-Segment-Number").try_cast("int") - 1, F.lit(0)).alias("chunk"),
        (value("WARC-Segment-Number") == "").alias("whole"),
        data.alias("data"),
    )


def payload_digests(chunks: DataFrame) -> DataFrame:
    """Length and SHA-1 of each payload that was stored in several chunks, carried from one chunk to the next.

    ``chunks`` has page_id, number, chunk and data; the number tells the records of an archive apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, size = None, None, 0
        schema = pa.schema([("page_id", pa.int64()), ("number", pa.int64()), ("read_size", pa.int64()), ("read_digest", pa.string())])

        def done() -> pa.RecordBatch:
            row = [*key, size, base64.b32encode(state.digest()).decode()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema, strict=True)], schema=schema)

        for batch in batches:
            for page, number, data in zip(*(batch.column(c) for c in ("page_id", "number", "data")), strict=True):
                if (page.as_py(), number.as_py()) != key:
                    if key:
                        yield done()
                    key, state, size = (page.as_py(), number.as_py()), hashlib.sha1(), 0
                state.update(data.as_buffer())
                size += len(data.as_buffer())
        if key:
            yield done()

    ordered = chunks.select("page_id", "number", "chunk", "data").repartition("number").sortWithinPartitions("number", "chunk")
    return ordered.mapInArrow(run, "page_id long, number long, read_size long, read_digest string")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type and refers_to.

    Length and digest of a response are those of the bytes read back; a revisit has those of
    the payload it refers to, from its header.
    """
    chunks = read_chunks(spark, folder)
    revisit = F.col("record_type") == "revisit"
    single = chunks.filter("whole").select(
        "page_id",
        F.when(revisit, F.col("size")).otherwise(F.octet_length("data")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.col("digest")).otherwise(base32_sha1(F.col("data"))).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    several = payload_digests(chunks.filter("not whole")).select(
        "page_id", F.col("read_size").alias("payload_bytes"), F.col("read_digest").alias("payload_digest"),
        F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to"),
    )
    return single.unionByName(several)


def archive_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages of the corpus and read the archives back."""
    folder = job_folder(spark, "warc") + "/archives"
    write_archives(archive_records(read_corpus(spark, base, "pages")), folder)
    return read_payloads(spark, folder)
