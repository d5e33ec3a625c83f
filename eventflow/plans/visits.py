"""Web-visit jobs: visits per browser and the retract changelog of that count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.running import group_count, retract_changelog
from eventflow.sources.tables import read_table


def web_visit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Visits naming a page, per browser value as stored."""
    return group_count(read_table(spark, base, "web_visits"), "browser", "page_url")


WEB_VISIT_COUNTS_SQL = "SELECT browser, count(page_url) AS cnt FROM web_visits GROUP BY browser"


def web_visit_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Additions and retractions of the per-browser visit count, in seq order."""
    visits = read_table(spark, base, "web_visits")
    log = retract_changelog(visits, "browser", F.col("page_url").isNotNull().cast("int"), ["seq"])
    return log.select("is_add", "browser", "cnt")


WEB_VISIT_CHANGELOG_SQL = """
WITH c AS (
  SELECT browser, page_url IS NOT NULL AS counted,
         count(page_url) OVER (PARTITION BY browser ORDER BY seq ROWS UNBOUNDED PRECEDING) AS cnt,
         row_number() OVER (PARTITION BY browser ORDER BY seq) AS rn
  FROM web_visits)
SELECT true AS is_add, browser, cnt FROM c WHERE rn = 1
UNION ALL SELECT false, browser, cnt - 1 FROM c WHERE rn > 1 AND counted
UNION ALL SELECT true, browser, cnt FROM c WHERE rn > 1 AND counted
"""
