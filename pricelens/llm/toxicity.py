"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up what each term says on its own.  A factorization
machine also gives every term a short vector, and the product of two terms'
vectors says what they mean together: an insult next to the mention of a
group counts for more than both alone.  Terms are learned from a bounded
sample of labelled documents; scoring reads each document once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.samples import in_fold, stratified_sample
from pricelens.llm.words import ALNUM, hash_words, slices
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

TERM_BITS = 20
MAX_TERMS = 1024
FACTORS = 8
SAMPLE_PER_CLASS = 6000
TOXIC_FROM = 0.3


class Machine(NamedTuple):
    """``slot`` maps a term's hash bits to its row in the weights, or to -1."""

    slot: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of all texts, and the text each belongs to."""
    h, off = hash_words(texts, ALNUM)
    text = np.repeat(np.arange(len(off) - 1), np.diff(off))
    codes = np.unique(text << TERM_BITS | (h >> np.uint64(64 - TERM_BITS)).astype(np.int64))
    return codes & ((1 << TERM_BITS) - 1), codes >> TERM_BITS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(terms: list[np.ndarray], labels: np.ndarray, prior: float, epochs: int = 30, seed: int = 1) -> Machine:
    """Fit the machine to documents given as arrays of hashed terms.

    Terms whose frequency differs between the classes beyond chance are kept,
    the clearest first.  ``prior`` is the share of label 1 among all labelled
    rows, to which the sample's classes are weighted back.
    """
    n, size = len(terms), 1 << TERM_BITS
    doc = np.repeat(np.arange(n), [len(t) for t in terms])
    flat = np.concatenate([*terms, np.zeros(0, np.int64)]).astype(np.int64)
    slot = np.full(size, -1, np.int32)
    positive = int(labels.sum())
    odds = float(np.log(prior / (1 - prior)))
    if not 0 < positive < n:
        return Machine(slot, odds, np.zeros(1), np.zeros((1, FACTORS)))
    seen = np.bincount(flat, minlength=size)
    hits = np.bincount(flat[labels[doc] == 1], minlength=size)
    rate = seen / n
    spread = np.sqrt(rate * (1 - rate) * (1 / positive + 1 / (n - positive))) + 1e-9
    score = np.abs(hits / positive - (seen - hits) / (n - positive)) / spread
    chosen = np.flatnonzero((seen >= 5) & (score > 4))
    chosen = chosen[np.argsort(-score[chosen], kind="stable")[:MAX_TERMS]]
    slot[chosen] = np.arange(len(chosen))
    width = max(1, len(chosen))
    x = np.zeros((n, width), bool)
    known = slot[flat] >= 0
    x[doc[known], slot[flat[known]]] = True
    share = positive / n
    importance = np.where(labels == 1, prior / share, (1 - prior) / (1 - share))
    rng = np.random.default_rng(seed)
    params = [np.full(1, odds), np.zeros(width), rng.normal(0, 0.05, (width, FACTORS))]
    mean, square, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(n)
        for i in range(0, n, 256):
            at = order[i:i + 256]
            b, y = x[at].astype(float), labels[at]
            sums = b @ params[2]
            out = params[0] + b @ params[1] + 0.5 * (sums ** 2 - b @ params[2] ** 2).sum(1)
            g = (_sigmoid(out) - y) * importance[at] / len(at)
            grads = [np.array([g.sum()]), b.T @ g + 1e-4 * params[1],
                     b.T @ (g[:, None] * sums) - (b.T @ g)[:, None] * params[2] + 1e-3 * params[2]]
            step += 1
            for k, grad in enumerate(grads):
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.999 * square[k] + 0.001 * grad ** 2
                params[k] = params[k] - 0.02 * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return Machine(slot, float(params[0][0]), params[1], params[2])


def apply(machine: Machine, terms: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """Probability of label 1 for n documents, from their distinct terms."""
    at = machine.slot[terms]
    at, doc = at[at >= 0], doc[at >= 0]
    # Terms sharing a slot never occur: a slot belongs to one hash value.
    out = machine.bias + np.bincount(doc, machine.weights[at], n)
    for k in range(machine.factors.shape[1]):
        v = machine.factors[at, k]
        out += 0.5 * (np.bincount(doc, v, n) ** 2 - np.bincount(doc, v * v, n))
    return _sigmoid(out)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> Machine:
    """Learn from about ``per_class`` labelled documents of each class; rows
    without a label or without an id are left out."""
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_y")).where("_y IN (0, 1) AND _id IS NOT NULL")
    sample = stratified_sample(known, "_id", "_y", per_class)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text"):
                terms, doc = _terms(batch.column("_text"))
                cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_y"), pa.array([terms[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
                    names=["_y", "terms"])

    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
            .join(F.broadcast(sample), "_id").select("_y", "_text").mapInArrow(read, "_y int, terms binary").collect())
    rows.sort(key=lambda r: (r._y, bytes(r.terms)))
    total = known.agg(F.count("*").alias("n"), F.sum("_y").alias("y")).first()
    prior = ((total.y or 0) + 0.5) / (total.n + 10)
    return train([np.frombuffer(r.terms, np.int32) for r in rows], np.array([r._y for r in rows]), prior)


def score_toxicity(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``score``, the probability from 0 to 1
    that the text is toxic.

    Missing and empty texts have no terms and get the score that says nothing
    else is known.  Repeated rows are all reported; other columns are not
    carried.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "_text"):
                scores = apply(shared.value, *_terms(batch.column("_text")), batch.num_rows)
                yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(scores)], names=["_id", "score"])

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, score double").withColumnRenamed("_id", id_col)


def held_out() -> Column:
    """Documents whose labels are never learned from."""
    return in_fold("doc_id", 4, 2)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    machine = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
