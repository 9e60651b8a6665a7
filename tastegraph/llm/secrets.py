"""Secrets in texts, found once for every distinct text and rule version.

A version of a file is named by the hash of its content, like a blob in version
control. A ledger on disk says which blobs each rule version has scanned and
what it found. A run scans only what the ledger lacks, and joins the findings
back to every path that has or had the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.operators.ranking import stable

SPANS = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if its ``group`` has at least
    ``least`` characters. Raise ``version`` when anything else changes.

    ``hint`` is a cheaper pattern found in every text that has a match.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hint: str
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]"),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)


def _pieces(rule: Rule) -> Column:
    """For every match of the rule, the lengths in characters of what lies
    between it and the match before, of the match, and of its group."""
    def found(group: int) -> Column:
        return F.transform(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)), F.length)

    gaps = F.transform(F.split("text", rule.pattern, -1), F.length)
    pieces = F.zip_with(F.arrays_zip(found(0).alias("match"), found(rule.group).alias("value")), gaps,
                        lambda m, gap: F.struct(gap.alias("gap"), m["match"].alias("match"), m["value"].alias("value")))
    return F.when(F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.hint), pieces)


def _find(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(blob, kind, spans)`` of the texts that have secrets.

    A match ends where the lengths of all gaps and matches up to it end. Each
    match becomes a row of three numbers, and a window sums them up within its
    text, so long texts with many matches take time in proportion.
    """
    by_rule = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                                 _pieces(r).alias("pieces")) for r in rules))
    before = Window.partitionBy("blob", "kind").orderBy("nr")
    # A plain explode() would search each text twice, to drop empty arrays first.
    return (texts.select("blob", F.explode_outer(by_rule).alias("r"))
            .select("blob", "r.kind", "r.least", F.posexplode("r.pieces").alias("nr", "p"))
            .where("p.match is not null").distinct()  # a repeated row brings its text twice
            .withColumn("end", F.sum(F.col("p.gap") + F.col("p.match")).over(before).cast("int"))
            .where("p.value >= least")
            .groupBy("blob", "kind").agg(F.array_sort(F.collect_list(
                F.struct((F.col("end") - F.col("p.match")).alias("start"), "end"))).alias("spans")))


def scan_versions(versions: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(id, blob, findings)`` for each row of ``versions``: the SHA-256 of
    its text, and ``(start, nr, kind, end)`` of each secret there, in order.
    ``nr`` is the rule's place in ``rules``; places are in code points.

    ``ledger`` is the ledger's folder. It is made if missing, and the scans of
    this run are appended in one commit: a run that fails leaves it as it was,
    and a run that is repeated scans nothing. A text that many rows share is
    scanned once.

    A null text counts as empty, null ids are kept, repeated rows each get
    their row, an empty table gives an empty result, and other columns are
    ignored.
    """
    spark = versions.sparkSession
    spark.range(0).selectExpr("'' as blob", "'' as kind", "0 as version", f"cast(null as {SPANS}) as spans"
                              ).write.mode("ignore").parquet(ledger)
    row = F.xxhash64(F.col(id_col), F.col(text_col)).alias("row")
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    paths = stable(versions.select(row, F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob")))
    versioned = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    pair = ["blob", "kind", "version"]
    unseen = stable(paths.groupBy("blob").agg(F.min("row").alias("row"))
                    .select("blob", "row", F.explode(versioned).alias("v")).select("row", "blob", "v.*")
                    .join(spark.read.parquet(ledger), pair, "left_anti"))
    # One row stands for all that share a text; only its text is read again. The
    # hash of a row is short, so another row may have it, but not the same blob.
    pending = unseen.groupBy("row", "blob").agg(F.collect_set("kind").alias("kinds"))
    again = versions.select(row, text).join(pending, "row").where(F.sha2("text", 256) == F.col("blob"))
    found = _find(again.select("blob", "kinds", "text"), rules)
    (unseen.join(found, ["blob", "kind"], "left")
     .select(*pair, F.coalesce("spans", F.array().cast(SPANS)).alias("spans")).write.mode("append").parquet(ledger))

    place = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind")).cast("int")
    findings = (spark.read.parquet(ledger).where(F.size("spans") > 0)
                .where(F.array_contains(versioned, F.struct("kind", "version")))
                .select("blob", "kind", place.alias("nr"), F.explode("spans").alias("s"))
                .groupBy("blob").agg(F.array_sort(F.collect_set(
                    F.struct("s.start", "nr", "kind", "s.end"))).alias("findings")))
    return (paths.join(findings, "blob", "left").select(
        F.col("id").alias(id_col), "blob",
        F.coalesce("findings", F.array().cast("array<struct<start:int,nr:int,kind:string,end:int>>")).alias("findings")))
