"""Turn raw documents into token ids for training a language model.

Five stages, each reading what the one before kept: documents without a clear
language go, one of each group of near-equal documents stays, documents that
hold passages of the benchmark go, credentials are blanked out, and the rest
is encoded.  All stages but the last return the columns they were given.

    corpus_pipeline.run(spark, folder)

``folder`` holds ``documents.parquet`` and ``benchmark.parquet``.  Each stage's
result is written below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.decontamination import find_contamination
from pricelens.llm.graph import settled
from pricelens.llm.language_id import UNKNOWN, fit_languages, predict_languages
from pricelens.llm.near_duplicates import near_duplicates
from pricelens.llm.secret_scan import scan_versions
from pricelens.llm.sentencepiece_codec import encode_texts, read_model
from pricelens.session import fresh_path, materialize
from pricelens.sources.tables import read_table

MIN_LANGUAGE_SHARE = 0.4
BROADCAST_ROWS = 1_000_000
BLANK = "[removed]"
NEAR_PERCENT = 80


def _small(rows: DataFrame) -> DataFrame:
    """Settle a narrow table and have it broadcast if it is known to be
    small, so that texts stay where they are; a larger one is joined as
    Spark sees fit."""
    rows = settled(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _key(docs: DataFrame) -> Column:
    """Tells documents apart even where ids are missing or repeated."""
    return F.concat_ws(":", F.coalesce(docs["doc_id"].cast("string"), F.lit("-")), F.xxhash64(docs["text"]), F.crc32(docs["text"]))


def _without(docs: DataFrame, lost: DataFrame) -> DataFrame:
    """Drop the documents whose keys are in the only column of ``lost``."""
    lost = _small(lost.distinct())
    return docs.join(lost, _key(docs) == lost[lost.columns[0]], "left_anti")


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and texts with no main language.  Where no
    document states its language, there is nothing to learn from: all stay."""
    field = fit_languages(docs)
    if not field.languages:
        return docs
    found = predict_languages(docs.select(_key(docs).alias("_key"), "text"), field, "_key")
    lost = found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SHARE))
    return _without(docs, lost.select("_key"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of documents that
    share four fifths of their word sequences.  Different texts under one id
    are different documents; of rows repeating both, one stays.  Rows without
    an id stay."""
    found = settled(near_duplicates(docs, percent=NEAR_PERCENT).where("doc_id IS NOT NULL").select("doc_id", "text_hash", "group", "kept"))
    row = ["doc_id", "text_hash"]
    # Near copies may share the smallest id of their group: one text of them stays.
    shared = settled(found.where("kept").groupBy("group", "doc_id").agg(F.min("text_hash").alias("first"), F.count("*").alias("n")).where("n > 1"))
    same = found["group"].eqNullSafe(shared["group"]) & (found["doc_id"] == shared["doc_id"]) & (found["text_hash"] != shared["first"])
    lost = found.where("NOT kept").select(row).unionByName(found.where("kept").join(shared, same, "left_semi").select(row))
    at = lambda docs, rows, text_hash: (docs["doc_id"] == rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows[text_hash])
    lost, repeated = _small(lost.distinct()), _small(shared.select("doc_id", "first").distinct())
    kept = docs.join(lost, at(docs, lost, "text_hash"), "left_anti")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, at(kept, repeated, "first"), "left_anti")
            .unionByName(kept.join(repeated, at(kept, repeated, "first"), "left_semi").dropDuplicates(["doc_id", "text"])))


def keep_unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_contamination(docs.select(_key(docs).alias("_key"), "text"), read_table(spark, sf_dir, "benchmark"), "_key")
    return _without(docs, found.where("contaminated").select("_key"))


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a fixed mark; all documents stay."""
    found = scan_versions(docs, fresh_path(spark, "secret-ledger")).where(F.size("found") > 0)
    spans = _small(found.groupBy("blob").agg(F.first("found").alias("_found")))
    text = docs["text"]
    step = lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
        s["end"].alias("at"), F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(BLANK)).alias("out"))
    ).otherwise(F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out")))
    clean = F.aggregate(spans["_found"], F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.char_length(text))))
    joined = docs.join(spans, F.sha2(text, 256) == spans["blob"], "left")
    hit = spans["_found"].isNotNull()
    new = {"text": F.when(hit, clean).otherwise(text)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(hit, F.char_length(clean)).otherwise(docs["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return joined.select(*(new[c].alias(c) if c in new else docs[c] for c in docs.columns))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_texts(docs, read_model())


STAGES = [
    ("language identification", keep_clear_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", keep_unseen_by_benchmark),
    ("secret removal", blank_secrets),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
