"""Country-name lookups: facts enriched with the name their code had when they arrived.

Updates (``country_config``) set the current name of a code; facts
(``country_hits``) need that name as of their arrival.  Updates form a
versioned dimension: each update is current from its arrival until the next
update of its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import as_of_lookup
from eventflow.sources.tables import read_table

ORDER = ["arrival", "seq"]


def country_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each fact with the latest name of its exact code set strictly before it; facts without one dropped."""
    facts = read_table(spark, base, "country_hits")
    updates = read_table(spark, base, "country_config")
    out = as_of_lookup(facts, updates, "code", "code", "arrival", ORDER, "name")
    return out.select("seq", "code", "name")


COUNTRY_LOOKUP_SQL = """
SELECT h.seq, h.code, arg_max(c.name, [epoch_us(c.arrival), c.seq]) AS name
FROM country_hits h JOIN country_config c ON c.code = h.code AND c.arrival < h.arrival
GROUP BY h.seq, h.code
"""


def country_lookup_keyed(spark: SparkSession, base: str, match_on: str = "code") -> DataFrame:
    """The keyed lookup: each matched fact labelled ``<name>, key: <code>``.

    ``match_on="name"`` indexes the update state by name instead of code, so
    a fact matches an update whose name equals its code.
    """
    facts = read_table(spark, base, "country_hits")
    updates = read_table(spark, base, "country_config")
    out = as_of_lookup(facts, updates, "code", match_on, "arrival", ORDER, "name")
    label = F.concat(F.coalesce(F.col("name"), F.lit("null")), F.lit(", key: "), F.col("code"))
    return out.select("seq", "code", label.alias("label"))


COUNTRY_LOOKUP_KEYED_SQL = """
SELECT h.seq, h.code, coalesce(arg_max(c.name, [epoch_us(c.arrival), c.seq]), 'null') || ', key: ' || h.code AS label
FROM country_hits h JOIN country_config c ON c.code = h.code AND c.arrival < h.arrival
GROUP BY h.seq, h.code
"""
