"""Relational jobs: a filtered equi-join, a projection, a number range and a countdown iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import equi_join
from eventflow.operators.transforms import iterate_countdown
from eventflow.sources.tables import read_table


def customer_order_join(spark: SparkSession, base: str, key_limit: int = 1000) -> DataFrame:
    """Orders joined to customers with ``c_custkey < key_limit`` and ``value = 1 + 2 + o_totalprice``.

    The key filter is stated on the customer side; the optimizer infers it for
    the orders side too and pushes both into the Parquet scans.
    """
    orders = read_table(spark, base, "orders")
    customer = read_table(spark, base, "customer")
    joined = equi_join(orders, customer, orders["o_custkey"] == customer["c_custkey"], customer["c_custkey"] < key_limit)
    return joined.select("o_orderkey", "c_custkey", (F.lit(1) + F.lit(2) + F.col("o_totalprice")).alias("value"))


CUSTOMER_ORDER_JOIN_SQL = """
SELECT o_orderkey, c_custkey, 1 + 2 + o_totalprice AS value
FROM orders JOIN customer ON o_custkey = c_custkey WHERE c_custkey < 1000
"""


def project_columns(spark: SparkSession, base: str) -> DataFrame:
    """Each person's name, age minus two (as BIGINT, so it cannot overflow) and a constant weight."""
    people = read_table(spark, base, "person_docs")
    return people.select(
        "doc_id", "name", (F.col("age").cast("bigint") - 2).alias("age"), (F.lit(35) + F.lit(2)).alias("weight")
    )


PROJECT_COLUMNS_SQL = "SELECT doc_id, name, CAST(age AS BIGINT) - 2 AS age, CAST(35 + 2 AS INTEGER) AS weight FROM person_docs"


def countdown_iterate(spark: SparkSession, base: str) -> DataFrame:
    """Every positive nation key counted down to 1, with its origin."""
    keys = read_table(spark, base, "nation").select(F.col("n_nationkey").cast("bigint").alias("n"))
    return iterate_countdown(keys, "n").select(F.col("n").alias("origin"), "value")


COUNTDOWN_ITERATE_SQL = """
SELECT CAST(n_nationkey AS BIGINT) AS origin, CAST(v AS BIGINT) AS value
FROM nation, range(1, n_nationkey + 1) t(v) WHERE n_nationkey > 0
"""
