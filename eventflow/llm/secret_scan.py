"""Finding secrets in versioned texts with a ledger of what has been scanned.

Every text is a blob named by its SHA-256.  The ledger is a folder of Parquet files that
holds the findings for each (blob, rule version) scanned so far, also when there were
none.  A run scans only the pairs that the ledger lacks, once per blob however many
documents or versions share it, adds them, and joins findings back to every document.
Scanning uses Spark SQL expressions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tables import read_corpus
from eventflow.session import job_folder


@dataclass(frozen=True)
class Rule:
    """A pattern and the length that a group of its matches must have.

    Raising ``version`` has all blobs scanned again for this rule alone.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 0
    version: int = 1


#: What counts as a secret, in the order in which findings at one place are listed.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosted_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
    Rule("signed_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
FINDINGS = "array<struct<start:int,`end`:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Where the rule matches, from left to right without overlap: code points, end exclusive.

    What stands between the matches, and the matches themselves, give their places.
    """
    size = lambda parts: F.transform(parts, lambda x: F.length(x))
    between, matches = size(F.split(text, rule.pattern)), size(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    checked = size(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)))
    found = F.aggregate(
        F.arrays_zip(between.alias("gap"), matches.alias("size"), checked.alias("checked")),
        F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("found")),
        lambda a, x: F.struct(
            (a["at"] + x["gap"] + F.coalesce(x["size"], F.lit(0))).alias("at"),
            F.when(
                x["checked"] >= rule.shortest,
                F.concat(a["found"], F.array(F.struct((a["at"] + x["gap"]).alias("start"), (a["at"] + x["gap"] + x["size"]).alias("end")))),
            ).otherwise(a["found"]).alias("found"),
        ),
    )["found"]
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(FINDINGS))


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger so far; empty if nothing was ever written there."""
    schema = f"blob string, kind string, version int, found {FINDINGS}"
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_new_blobs(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger in folder ``ledger`` lacks for the texts of ``docs``, and add it there."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    blobs = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = read_ledger(spark, ledger)
    wanted = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    done = known.groupBy("blob").agg(F.collect_set(F.struct("kind", "version")).alias("done"))
    # one text for each blob; equal texts are merged before they are sent
    missing = (
        blobs.groupBy("blob").agg(F.first("text").alias("text")).join(done, "blob", "left")
        .withColumn("todo", F.array_except(wanted, F.coalesce("done", F.array().cast("array<struct<kind:string,version:int>>"))))
        .filter(F.size("todo") > 0)
    )
    scan = F.array(*(
        F.when(
            F.array_contains("todo", F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"))),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("found")),
        )
        for r in rules
    ))
    missing.select("blob", F.explode(F.array_compact(scan)).alias("x")).select("blob", "x.*").write.mode("append").parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs`` with ``spans``: an array of (start, rank of the rule, kind, end), in that order.

    ``docs`` has text; other columns pass through, but one named spans is replaced.  A null text
    counts as empty and has no findings; repeated rows each get theirs.
    """
    scan_new_blobs(docs, ledger, rules)
    rank = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    current = F.col("version") == F.create_map(*(F.lit(x) for r in rules for x in (r.kind, r.version)))[F.col("kind")]
    found = (
        read_ledger(docs.sparkSession, ledger).filter(current & (F.size("found") > 0))
        .select("blob", "kind", F.explode("found").alias("x"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("x.start", rank[F.col("kind")].alias("rank"), "kind", "x.end"))).alias("spans"))
    )
    named = docs.drop("spans").withColumn("_blob", F.sha2(F.coalesce("text", F.lit("")), 256))
    none = F.array().cast(found.schema["spans"].dataType)
    return named.join(found, named["_blob"] == found["blob"], "left").drop("_blob", "blob").withColumn("spans", F.coalesce("spans", none))


def listed(found: Column) -> Column:
    """Findings as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Findings in every document of the corpus, with a checksum over the three basic kinds."""
    basic = [r.kind for r in RULES[:3]]
    docs = read_corpus(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, job_folder(spark, "secrets") + "/ledger").drop("text")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base_list = listed(F.filter("spans", lambda x: x["kind"].isin(basic)))
    return found.select("doc_id", *map(count, basic), F.sha2(base_list, 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
