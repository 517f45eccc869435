"""Quality rules for documents, backed by what their host usually publishes.

Each document is measured and held to simple rules.  Failures are added up by
host; a host's failure rate is shrunk towards the rate of all hosts by a beta
prior fitted to the hosts themselves, so a host with three documents needs
more than three failures to lose its standing.  Documents of hosts that
mostly fail are dropped with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.expressions import indices, let, spaced_words
from pricelens.llm.graph import settled
from pricelens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_RATE = 0.6


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more.

    The windows' hashes are sorted with their positions, so equal windows are
    neighbours and the cost stays near linear in long, repetitive texts.
    """
    windows = lambda w: F.sort_array(F.transform(
        indices(F.size(w) - 2),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("p"))))
    again = lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                               | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
    covered = F.flatten(F.transform(let(let(words, windows), again), lambda x: F.array(x["p"], x["p"] + 1, x["p"] + 2)))
    return F.size(F.array_distinct(covered)).cast("bigint")


def measures(text: Column) -> dict[str, Column]:
    """The measured properties of a text as named columns over ``_words``."""
    words = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\x0c\r")) != "")
    symbols = F.char_length(text)
    rest = text
    for c in SYMBOLS:
        rest = F.replace(rest, F.lit(c), F.lit(""))
    return {
        "n_words": F.size(words).cast("bigint"),
        "word_chars": F.char_length(F.concat_ws("", words)).cast("bigint"),
        "n_symbols": (symbols - F.char_length(rest)).cast("bigint"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        "n_repeat_words": repeated_words(words),
    }


def host_verdicts(measured: DataFrame, host: str, failed: str) -> DataFrame:
    """Per host: documents, failures, the shrunk failure rate and whether the
    host is still accepted.  The prior's mean is the overall rate and its
    weight comes from how much hosts differ beyond chance."""
    hosts = settled(measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("host_docs"), F.sum(F.col(failed).cast("bigint")).alias("host_failed")))
    n, f = F.col("host_docs"), F.col("host_failed")
    mean = hosts.agg(F.sum(f) / F.sum(n)).first()[0] or 0.0
    spread = hosts.agg(F.sum(n * (f / n - mean) * (f / n - mean)).alias("s"), F.sum(n).alias("n"),
                       F.sum(n * n).alias("nn"), F.count("*").alias("k")).first()
    chance = mean * (1 - mean)
    room = (spread.n or 0) - (spread.nn or 0) / (spread.n or 1)
    between = ((spread.s or 0.0) - ((spread.k or 1) - 1) * chance) / room if room > 0 else 0.0
    weight = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (f + mean * weight) / (n + weight)
    return hosts.withColumn("host_rate", rate).withColumn("host_kept", rate <= MAX_HOST_RATE)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per row of ``docs`` with its measures, ``base_failed`` (fewer
    than 50 words, or over half of them repeated), ``kept``, and its host's
    figures.

    A missing text counts as empty and fails.  A document without a host is
    judged alone.  Repeated rows all count and are all reported; other columns
    are not carried.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(host_col).cast("string").alias("host"),
                        F.col(text_col).cast("string").alias("_text"))
            .withColumn("_words", spaced_words(text)))
    measured = settled(rows.select("_id", "host", *(c.alias(n) for n, c in measures(text).items())).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))))
    judged = measured.join(host_verdicts(measured, "host", "base_failed"), "host", "left")
    return judged.select(F.col("_id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
                         "host", "host_docs", "host_failed", "host_rate")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and keep those that pass, from hosts that do."""
    return judged_documents(read_table(spark, folder, "documents"))
