"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base) and returns a table that is written and read again
before the next one starts, so a job can go on from the last finished stage.  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.mixing import repeated_by_mix
from eventflow.llm.near_duplicates import one_of_each_class
from eventflow.llm.packing import pack_documents
from eventflow.llm.quality import judged, measures
from eventflow.llm.repeated_lines import without_repeated_lines
from eventflow.llm.tables import NOT_SPACE, read_corpus, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return judged(measures(docs)).filter("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out lines that came before, and documents that had nothing else."""
    found = without_repeated_lines(docs).filter((F.col("n_removed") == 0) | F.col("text").rlike(NOT_SPACE))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def merge_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return one_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return repeated_by_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenize what is left and place it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", merge_near_duplicates),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_corpus(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), "pipeline-" + name.replace(" ", "-"))
    return docs
