"""Encode and decode texts with a SentencePiece model on the tokenizers library.

The model's protobuf holds everything that the original encoder uses: the
pieces with their scores, the normaliser's rules and the flags for the
leading marker and for bytes outside the vocabulary.  From it this module
builds an equal tokenizer whose batches are encoded by several threads.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from pricelens.llm.words import slices
from pricelens.session import ship_package
from pricelens.sources.tables import read_table

MARK = "▁"
UNIT = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+$")
ENCODING_THREADS = 2
BATCH_WORDS = 10_000
MODEL_FILE = "piece_bpe_32k.model"


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs of pieces that form a piece, the best-scored result first."""
    ids = {p: i for i, p in enumerate(scores)}
    found = [(-s, ids[p], ids[p[:k]], p[:k], p[k:]) for p, s in scores.items() for k in range(1, len(p))
             if p[:k] in ids and p[k:] in ids]
    return [(a, b) for *_, a, b in sorted(found)]


class Codec:
    """A tokenizer equal to the SentencePiece model serialised in ``data``.

    Where a mark begins every text and no piece reaches from one word into the
    next, words are encoded one by one and remembered, up to ``remembered`` of
    them, since most words of a text have been seen before.
    """

    def __init__(self, data: bytes, remembered: int = 500_000):
        proto = model_pb2.ModelProto.FromString(data)
        trainer, rules = proto.trainer_spec, proto.normalizer_spec
        kinds = model_pb2.ModelProto.SentencePiece
        scores = {p.piece: p.score for p in proto.pieces if p.type in (kinds.NORMAL, kinds.USER_DEFINED)}
        unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        if trainer.model_type == trainer.UNIGRAM:
            model = models.Unigram([(p.piece, p.score) for p in proto.pieces], unk_id=unknown, byte_fallback=trainer.byte_fallback)
        elif trainer.model_type == trainer.BPE:
            model = models.BPE({p.piece: i for i, p in enumerate(proto.pieces)}, _merges(scores),
                               unk_token=proto.pieces[unknown].piece, fuse_unk=True, byte_fallback=trainer.byte_fallback)
        else:
            raise ValueError("only unigram and pair-merging models are supported")
        self.tokenizer = Tokenizer(model)
        self.prefix = MARK if rules.add_dummy_prefix else ""
        steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
        if rules.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        strip = [decoders.Strip(" ", 1, 0)] if self.prefix else []
        self.tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        self.by_word = bool(self.prefix) and not any(MARK in p.lstrip(MARK) for p in scores)
        # The bytes that each id decodes to.
        self.spelled = [bytes([int(p.piece[3:5], 16)]) if p.type == kinds.BYTE else p.piece.replace(MARK, " ").encode() for p in proto.pieces]
        self.remembered, self.known = remembered, {}

    def forget(self) -> None:
        """Free the memory of remembered words; the process may live on."""
        self.known = {}

    def _words(self, text: str) -> list[str]:
        """What follows each mark of a normalised text.  Marks that begin a
        word are left out, as nearly all words are shorter to keep that way."""
        if not text:
            return []
        if not self.by_word:
            return [text.replace(" ", MARK)]
        if "  " in text or text[0] == " " or text[-1] == " " or MARK in text:
            return [u[1:] for u in UNIT.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of every text."""
        plain = [self.normalizer.normalize_str(t) for t in texts] if self.normalizer else texts
        words = [self._words(t) for t in plain]
        fresh = set(itertools.chain.from_iterable(words))
        if len(self.known) + len(fresh) > self.remembered:
            self.forget()
        fresh = list(fresh.difference(self.known))
        for k in range(0, len(fresh), BATCH_WORDS):
            part = fresh[k:k + BATCH_WORDS]
            units = [self.prefix + w for w in part]
            for word, e in zip(part, self.tokenizer.encode_batch_fast(units, add_special_tokens=False), strict=True):
                self.known[word] = array("i", e.ids).tobytes()
        get = self.known.__getitem__
        return [np.frombuffer(b"".join(map(get, w)), np.int32) for w in words]

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of every sequence of ids.  Joining their bytes is several
        times faster than the library's decoder, which is left to decide what
        stands for bytes that form no text."""
        get = self.spelled.__getitem__
        for one in ids:
            one = one.tolist()
            try:
                text = b"".join(map(get, one)).decode()
            except UnicodeDecodeError:
                yield self.tokenizer.decode(one, skip_special_tokens=False)
            else:
                yield text[1:] if self.prefix and text[:1] == " " else text

    def encode_and_decode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of every text, and whether decoding them gave it back."""
        ids = self.encode(texts)
        return ids, [t == back for t, back in zip(texts, self.decode(ids), strict=True)]


@functools.lru_cache(maxsize=2)
def _codec(data: bytes) -> Codec:
    os.environ["TOKENIZERS_PARALLELISM"] = "true"
    # Every core already runs a task; more threads would only wait for each other.
    os.environ.setdefault("RAYON_NUM_THREADS", str(ENCODING_THREADS))
    return Codec(data)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``token_ids``, ``n_tokens`` and
    ``restored``, whether decoding the ids gives the text back.

    A missing text has missing ids, no tokens and counts as restored; an empty
    one has no ids.  No start or end marks are added, and their strings in a
    text are ordinary text.  Repeated rows are all reported; other columns are
    not carried.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for batch in slices(whole, "_text", 1 << 20):
                ids, same = codec.encode_and_decode([t or "" for t in batch.column("_text").to_pylist()])
                sizes = np.array([len(i) for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                                 pa.array(np.concatenate(ids)), mask=batch.column("_text").is_null())
                yield pa.RecordBatch.from_arrays([batch.column("_id"), lists, pa.array(sizes, pa.int64()), pa.array(same, pa.bool_())],
                                                 names=["_id", "token_ids", "n_tokens", "restored"])
        codec.forget()

    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    kind = rows.schema["_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"_id {kind}, token_ids array<int>, n_tokens bigint, restored boolean").withColumnRenamed("_id", id_col)


def decode_ids(rows: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text of every row's ids; missing ids give a missing text."""
    ship_package(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decode(ids):
        import pandas as pd

        texts = _codec(shared.value).decode(np.array([] if i is None else i, np.int32) for i in ids)
        return pd.Series([None if i is None else t for i, t in zip(ids, texts, strict=True)], dtype=object)

    return rows.withColumn(text_col, decode(F.col(ids_col)))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """A model file's bytes, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, with a check that they decode again."""
    return encode_texts(read_table(spark, folder, "documents"), read_model())
