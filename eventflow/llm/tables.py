"""Reading the corpus tables and storing intermediate ones where every executor can reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import job_folder, remove_own_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def read_corpus(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one corpus table, a file or a folder of files named ``<name>.parquet`` under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: steps that follow, and tasks repeated after the loss
    of an executor, read the table instead of computing it again.
    """
    spark = df.sparkSession
    folder = f"{job_folder(spark, name)}/table"
    df.write.parquet(folder)
    found = spark.read.schema(df.schema).parquet(folder)
    found.stored_in = folder
    return found


def discard(table: DataFrame) -> None:
    """Delete what ``stored`` wrote for this table; nothing may read it any more."""
    remove_own_folder(table.sparkSession, table.stored_in)
