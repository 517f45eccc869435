"""Name the language of texts, word by word, with a conditional random field.

Each word votes by its affixes, its letter trigrams and itself; learned
transitions between neighbouring words keep the labels together, so that a
text switching languages is labelled in stretches.  Forward and backward
messages give every word a probability for each language, and a document
takes the language that most of it is written in.

Messages pass along whole documents exactly: documents are cut into short
segments whose combined transition is one small matrix, so that thousands of
segments advance together and a very long document takes few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.samples import in_fold, stratified_sample
from pricelens.llm.words import mix, slices, span_hashes, text_bytes, word_bounds
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

FEATURE_BITS = 18
AFFIX_BYTES = 4
SEGMENT = 32
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

_BYTES = np.arange(256)
_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in _BYTES])
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)


class Field(NamedTuple):
    """Feature weights and transition scores for the named languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


class Tokens(NamedTuple):
    """Words of several texts: ``kind`` gives each word's distinct form, text
    i owns offsets[i]:offsets[i+1], and form j has the features
    ``features[cuts[j]:cuts[j + 1]]``."""

    kind: np.ndarray
    offsets: np.ndarray
    features: np.ndarray
    cuts: np.ndarray


def read_words(texts: pa.Array) -> Tokens:
    """Find the words of all texts and the features of each distinct one."""
    data, bounds = text_bytes(texts)
    starts, ends = word_bounds(data, bounds, _LETTERS)
    whole, first, kind = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    a, b = starts[first], ends[first]
    low = _LOWER[data]
    columns = [whole]
    head, tail = np.zeros(len(a), np.uint64), np.zeros(len(a), np.uint64)
    for k in range(AFFIX_BYTES):
        inside = a + k < b
        head = head << np.uint64(8) | np.where(inside, low[np.minimum(a + k, b - 1)], np.uint64(0))
        tail = tail << np.uint64(8) | np.where(inside, low[np.maximum(b - 1 - k, a)], np.uint64(0))
        columns += [mix(head + np.uint64((2 * k + 1) << 40)), mix(tail + np.uint64((2 * k + 2) << 40))]
    grams = np.maximum(b - a - 2, 0)
    sizes = grams + len(columns)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    features = np.empty(cuts[-1], np.uint64)
    for k, column in enumerate(columns):
        features[cuts[:-1] + k] = column
    step = np.arange(grams.sum()) - np.repeat(np.cumsum(grams) - grams, grams)
    at = np.repeat(a, grams) + step
    if len(at):
        features[np.repeat(cuts[:-1] + len(columns), grams) + step] = mix(
            low[at] | low[at + 1] << np.uint64(8) | low[at + 2] << np.uint64(16) | np.uint64(99 << 40))
    return Tokens(kind, np.searchsorted(starts, bounds), (features >> np.uint64(64 - FEATURE_BITS)).astype(np.int32), cuts)


def emissions(tokens: Tokens, weights: np.ndarray) -> np.ndarray:
    """Score of every word for every language."""
    if not len(tokens.kind):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[tokens.features], tokens.cuts[:-1], axis=0)[tokens.kind]


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def marginals(scores: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of every language for every word given its whole text, and
    the expected number of moves between each pair of languages."""
    n, size = scores.shape
    counts = np.diff(offsets)
    parts = -(-counts // SEGMENT)
    total = int(parts.sum())
    if not total:
        return np.zeros((0, size)), np.zeros((size, size))
    move = np.exp(moves - moves.max())
    text = np.repeat(np.arange(len(counts)), parts)
    place = np.arange(total) - np.repeat(np.cumsum(parts) - parts, parts)
    index = (offsets[text] + place * SEGMENT)[:, None] + np.arange(SEGMENT)
    real = index < offsets[text + 1][:, None]
    index = np.minimum(index, n - 1)
    emit = np.exp(scores - scores.max(1, keepdims=True))[index] + 1e-30
    begin = place == 0
    # The product of a segment's steps, applied to the message before its first word.
    whole = np.broadcast_to(np.eye(size), (total, size, size)).copy()
    for t in range(SEGMENT):
        step = whole @ move
        if t == 0:
            step[begin] = 1 / size
        whole = np.where(real[:, t, None, None], _scaled(step * emit[:, t, None, :]), whole)
    ahead, behind = np.ones((total, size)), np.ones((total, size))
    last = np.cumsum(parts) - 1
    for k in range(1, int(parts.max())):
        at = (last - parts + 1)[parts > k] + k
        ahead[at] = _scaled(np.einsum("ni,nij->nj", ahead[at - 1], whole[at - 1]))
        at = last[parts > k] - k
        behind[at] = _scaled(np.einsum("nij,nj->ni", whole[at + 1], behind[at + 1]))
    forward, message = np.empty((SEGMENT, total, size)), ahead
    for t in range(SEGMENT):
        step = message @ move
        if t == 0:
            step[begin] = 1
        message = forward[t] = np.where(real[:, t, None], _scaled(step * emit[:, t]), message)
    out, pairs, message = np.empty((n, size)), np.zeros((size, size)), behind
    for t in range(SEGMENT - 1, -1, -1):
        here = real[:, t]
        out[index[here, t]] = _scaled(forward[t] * message)[here]
        after = emit[:, t] * message
        inner = here & ~begin if t == 0 else here
        before = (ahead if t == 0 else forward[t - 1])[inner]
        joint = before[:, :, None] * move * after[inner][:, None, :]
        pairs += _scaled(joint).sum(0) if len(joint) else 0
        message = np.where(here[:, None], _scaled(after @ move.T), message)
    return out, pairs


def train(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 100, seed: int = 1) -> Field:
    """Fit the field by gradient steps on the likelihood of each text's words
    all being in its language."""
    languages = sorted(set(labels))
    size = len(languages)
    weights, moves = np.zeros((1 << FEATURE_BITS, size)), np.zeros((size, size))
    past, past_moves = np.full(1 << FEATURE_BITS, 1e-6), 1e-6
    order = np.random.default_rng(seed).permutation(len(texts))
    batches = [order[i:i + batch] for i in range(0, len(order), batch)]
    read = [read_words(pa.array([texts[i] for i in b], pa.string())) for b in batches]
    for _ in range(epochs):
        for b, tokens in zip(batches, read, strict=True):
            if not len(tokens.kind):
                continue
            gold = np.repeat([languages.index(labels[i]) for i in b], np.diff(tokens.offsets))
            found, pairs = marginals(emissions(tokens, weights), tokens.offsets, moves)
            error = -found
            error[np.arange(len(gold)), gold] += 1
            per_kind = np.stack([np.bincount(tokens.kind, error[:, k], len(tokens.cuts) - 1) for k in range(size)], 1)
            spread = np.repeat(per_kind, np.diff(tokens.cuts), axis=0) / len(gold)
            step = np.stack([np.bincount(tokens.features, spread[:, k], len(weights)) for k in range(size)], 1)
            past += (step ** 2).sum(1)
            weights += 0.2 * step / np.sqrt(past)[:, None]
            same = np.bincount(gold, minlength=size) - np.bincount(gold[tokens.offsets[:-1][np.diff(tokens.offsets) > 0]], minlength=size)
            step = (np.diag(same) - pairs) / len(gold) - 1e-3 * moves
            past_moves += (step ** 2).sum()
            moves += 0.2 * step / np.sqrt(past_moves)
    return Field(languages, weights.astype(np.float32), moves)


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> Field:
    """Learn from about ``per_language`` labelled documents of each language;
    rows without an id, a text or a language are left out."""
    rows = docs.select(F.col(id_col).alias("_id"), F.col(lang_col).cast("string").alias("_lang"), F.col(text_col).cast("string").alias("_text"))
    known = rows.where("_id IS NOT NULL AND _lang IS NOT NULL AND _text IS NOT NULL")
    got = sorted((r._id, r._text, r._lang) for r in stratified_sample(known, "_id", "_lang", per_language).collect())
    return train([r[1] for r in got], [r[2] for r in got])


def predict_languages(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``lang_pred``, its ``score`` (the share
    of the text's words in that language) and ``shares`` of all languages.

    A missing text and one without any letter is ``und`` with score 0.  Of
    languages in a tie the first by name is taken.  Repeated rows are all
    reported; other columns are not carried.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, moves = shared.value
        for whole in batches:
            for batch in slices(whole, "_text", 1 << 20):
                tokens = read_words(batch.column("_text"))
                shares = np.zeros((batch.num_rows, max(1, len(languages))))
                if languages and len(tokens.kind):
                    found, _ = marginals(emissions(tokens, weights), tokens.offsets, moves)
                    filled = np.diff(tokens.offsets) > 0
                    shares[filled] = np.add.reduceat(found, tokens.offsets[:-1][filled], axis=0) / np.diff(tokens.offsets)[filled, None]
                best = shares.argmax(1)
                known = np.asarray(batch.column("_letters").to_pylist(), bool) & (shares.max(1) > 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id"), pa.array([languages[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)], pa.string()),
                     pa.array(np.where(known, np.minimum(shares.max(1), 1), 0)),
                     pa.array([dict(zip(languages, s, strict=True)) if ok else {} for s, ok in zip(shares.tolist(), known, strict=True)],
                              pa.map_(pa.string(), pa.float64()))],
                    names=["_id", "lang_pred", "score", "shares"])

    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, lang_pred string, score double, shares map<string, double>").withColumnRenamed("_id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from two thirds."""
    docs, held_out = read_table(spark, folder, "documents"), in_fold("doc_id", 3, 1)
    return predict_languages(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares")
