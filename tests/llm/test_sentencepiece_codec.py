"""The rebuilt tokenizer against the SentencePiece library itself."""

import os

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from pricelens.llm.sentencepiece_codec import Codec, decode_ids, encode_texts, encoded_documents, read_model

TEXTS = ["", " ", "  a", "a  b", "a   ", "\n", " \n x", "日本語テキスト 𝄞🎉 x", "<s> hello </s> <unk>", "\x00\x01", "<0x41>", "\t\t  x y",
         "        def  f(x):\n    return   x", "long " * 40_000, "x" * 20_000]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model()


def test_odd_texts(spark, model):
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id"), (99, None), (100, "a ▁ mark")]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS token_ids", "2 AS _text")
    got = decode_ids(encode_texts(df, model), model).collect()
    want = [(i, None if t is None else original.encode(t), t if t is None else original.decode(original.encode(t)), i != 100) for i, t in docs]
    assert sorted([(r.doc_id, r.token_ids, r.decoded, r.restored) for r in got], key=str) == sorted(want, key=str)
    assert all((r.token_ids is None) == (r.doc_id == 99) and r.n_tokens == len(r.token_ids or []) for r in got)
    assert encode_texts(df.limit(0), model).collect() == []


def test_every_text_is_decoded(model, monkeypatch):
    own, decode, seen = Codec(model), Codec.decode, []
    monkeypatch.setattr(own, "decode", lambda ids: (seen.append(t) or t for t in decode(own, ids)))
    assert all(own.encode_and_decode(TEXTS)[1]) and seen == TEXTS


def test_any_ids_decode_as_in_the_library(model):
    own, rng = Codec(model), np.random.default_rng(3)
    ids = [rng.integers(0, top, 12) for top in [len(own.spelled), 260] * 200]
    assert list(own.decode(ids)) == own.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


def test_forgetting_words_changes_nothing(model):
    few, many = Codec(model, remembered=3), Codec(model)
    for t in TEXTS[:13]:
        assert few.encode([t, t + " again"])[1].tolist() == many.encode([t, t + " again"])[1].tolist()


def test_unigram_model():
    proto = model_pb2.ModelProto()
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -3.0, 1), ("▁a", -2.0, 1), ("b", -2.5, 1), ("ab", -2.2, 1), ("a", -3.5, 1), ("▁ab", -5.5, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.trainer_spec.unk_id = 0
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = True
    data = proto.SerializeToString()
    original, own = sentencepiece.SentencePieceProcessor(model_proto=data), Codec(data)
    for text in ["ab", "a  b ab", "aab abb", " b "]:
        assert own.encode([text])[0].tolist() == original.encode(text)


def test_tables(spark, model, sf001, odd):
    original = sentencepiece.SentencePieceProcessor(model_proto=model)
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        got = encoded_documents(spark, folder).collect()
        assert {r.doc_id: r.token_ids for r in got} == {i: None if t is None else original.encode(t) for i, t in texts.items()}
        assert all(r.restored for r in got)
