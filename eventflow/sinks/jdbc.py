"""Appending to a relational table over JDBC, in batches, from every task in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_sink(df: DataFrame, url: str, table: str, batch_size: int = 1000, **options: str) -> None:
    """Append rows to ``table``; each task flushes every ``batch_size`` rows.

    Delivery is at least once when used from a stream's ``foreachBatch``: a
    replayed micro-batch is written again.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def jdbc_stream_sink(stream: DataFrame, url: str, table: str, checkpoint: str, batch_size: int = 1000, **options: str):
    """Continuously append a stream to a JDBC table, one write per micro-batch."""
    return (
        stream.writeStream.foreachBatch(lambda batch, _id: jdbc_sink(batch, url, table, batch_size, **options))
        .option("checkpointLocation", checkpoint)
        .start()
    )
