"""Scan every version of every file for credentials, each content only once.

A version's content is addressed by its SHA-256.  The ledger records which
contents were scanned under which version of which rule, with what was found;
a run scans only the pairs it has not seen, adds them, and joins the findings
back to all paths that hold the content.  Changing a rule's version rescans
that rule alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.expressions import indices, let
from pricelens.session import fresh_path
from pricelens.sources.tables import read_table


class Rule(NamedTuple):
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters
    or more are findings of kind ``name``."""

    name: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)
SPANS = "array<struct<start: int, end: int, rule: string>>"
LEDGER_SCHEMA = f"blob string, seen array<string>, found {SPANS}"


def rule_key(rule: Rule) -> str:
    return f"{rule.name}@{rule.version}"


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost, non-overlapping matches as an array of spans in code points.

    The pieces between matches and the matches themselves alternate, so their
    lengths give the positions.  Texts without a match are told apart first,
    by the only pass that most texts need.
    """
    pattern, empty = F.lit(rule.pattern), F.array().cast(SPANS)
    lengths = lambda pieces: F.transform(pieces, lambda x: F.char_length(x))
    parts = F.struct(lengths(F.split(text, rule.pattern, -1)).alias("gaps"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("hits"),
                     lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("values"))

    def add(p: Column, acc: Column, i: Column) -> Column:
        start = acc["at"] + F.get(p["gaps"], i)
        end = start + F.get(p["hits"], i)
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule_key(rule)).alias("rule")))
        out = F.when(F.get(p["values"], i) >= rule.least, F.concat(acc["out"], span)).otherwise(acc["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    spans = lambda p: F.aggregate(indices(F.size(p["hits"])), F.struct(F.lit(0).alias("at"), empty.alias("out")),
                                  lambda acc, i: add(p, acc, i), lambda acc: acc["out"])
    return F.when(text.rlike(rule.pattern), let(parts, spans)).otherwise(empty)


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Findings of every version: one row per row of ``versions`` with its
    ``blob`` and ``found``, an array of spans (start, kind, name, end) in
    code points, end exclusive, by start and then by rule.

    ``ledger`` is a folder that this function appends to; it may be new.  A
    missing text counts as empty.  Repeated and missing ids are all reported;
    other columns are not carried.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    paths = versions.select(F.col(id_col).alias("_id"), F.sha2(text, 256).alias("blob"))
    known = _read_ledger(spark, ledger)
    seen = known.groupBy("blob").agg(F.flatten(F.collect_set("seen")).alias("_seen"))
    keys = F.array(*(F.lit(rule_key(r)) for r in rules))
    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("_text")).groupBy("blob").agg(F.first("_text").alias("_text"))
    todo = (contents.join(seen, "blob", "left")
            .withColumn("seen", F.array_except(keys, F.coalesce("_seen", F.array().cast("array<string>")))).where(F.size("seen") > 0))
    none = F.array().cast(SPANS)
    found = F.concat(*(F.when(F.array_contains("seen", rule_key(r)), find_spans(F.col("_text"), r)).otherwise(none)
                       for r in rules))
    todo.select("blob", "seen", found.alias("found")).write.mode("append").parquet(ledger)
    ordered = F.transform(F.filter(F.flatten(F.collect_set("found")), lambda s: F.array_contains(keys, s["rule"])), lambda s: F.struct(
        s["start"].alias("start"), F.array_position(keys, s["rule"]).alias("kind"),
        F.substring_index(s["rule"], "@", 1).alias("name"), s["end"].alias("end")))
    findings = (_read_ledger(spark, ledger).where(F.size("found") > 0)
                .groupBy("blob").agg(F.sort_array(F.array_distinct(ordered)).alias("found")))
    joined = paths.join(findings, "blob", "left")
    return joined.select(F.col("_id").alias(id_col), "blob",
                         F.coalesce("found", F.array().cast(findings.schema["found"].dataType)).alias("found"))


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; a folder not written yet is an empty ledger."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row")).select("row.*")
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in every document, with a new ledger."""
    found = scan_versions(read_table(spark, folder, "documents"), fresh_path(spark, "secret-ledger"))
    count = lambda name: F.size(F.filter("found", lambda s: s["name"] == name)).cast("bigint").alias(f"n_{name}")
    spans = F.array_join(F.transform("found", lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")
    return found.select("doc_id", *(count(r.name) for r in RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"), "blob")
