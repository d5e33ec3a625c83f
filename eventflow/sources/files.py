"""File readers: headerless CSV by position and plain text lines, batch or streaming."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def csv_scan(spark: SparkSession, path: str, schema: str, stream: bool = False) -> DataFrame:
    """Read headerless CSV files by position with a fixed schema (never inferred).

    Empty fields read as NULL, spaces around fields are kept, and there is no
    quoting.  Malformed rows keep their parsable fields (permissive mode).
    """
    reader = spark.readStream if stream else spark.read
    return (
        reader.schema(schema)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def text_scan(spark: SparkSession, path: str, stream: bool = False, line_sep: str = "\n") -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``); new files stream in."""
    reader = spark.readStream if stream else spark.read
    return reader.option("lineSep", line_sep).text(path)


def written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has been completed."""
    try:
        spark.read.text(folder + "/_SUCCESS")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
