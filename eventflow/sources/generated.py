"""Generated tables and SQL insert pipelines.

``datagen_source`` builds a bounded table of a sequence, a bounded random
integer and a fixed-length random text, generated in parallel by
``spark.range``.  ``sql_insert_pipeline`` runs declared DDL and then one
``INSERT INTO ... SELECT`` statement, the way a SQL job is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def datagen_source(spark: SparkSession, rows: int, low: int = 1, high: int = 1000, text_length: int = 10,
                   seed: int | None = None) -> DataFrame:
    """``rows`` rows: ``f_sequence`` 1..rows, ``f_random`` in [low, high], ``f_random_str`` of ``text_length`` characters."""
    ids = spark.range(1, rows + 1)
    bounds = F.lit(low), F.lit(high + 1)  # uniform never draws its upper bound
    random_int = F.uniform(*bounds, seed) if seed is not None else F.uniform(*bounds)
    random_str = F.randstr(F.lit(text_length), seed) if seed is not None else F.randstr(F.lit(text_length))
    return ids.select(
        F.col("id").cast("int").alias("f_sequence"),
        random_int.cast("int").alias("f_random"),
        random_str.alias("f_random_str"),
    )


def sql_insert_pipeline(spark: SparkSession, declarations: list[str], insert: str) -> None:
    """Run the source and sink declarations (DDL, views), then the one insert statement."""
    for statement in declarations:
        spark.sql(statement)
    spark.sql(insert)
