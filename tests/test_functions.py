"""Column functions against hand-worked values on small made-up rows."""

import math

import pytest
from pyspark.sql import functions as F

from pricelens.functions import attributes as A
from pricelens.functions import links as L
from pricelens.functions import prices as P
from pricelens.functions import text as T

MODEL_STOP = ["the", "bag", "and"]
SHORT_STOP = ["the"]
ENGLISH_STOP = ["the"]
PROFILE_STOP = ["the"]
SAMPLE = "The 12.5-oz Café Mix, 2 x BAG"


def one(spark, expr, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_tokenizers(spark):
    assert one(spark, T.tokenize(F.col("t"), MODEL_STOP), SAMPLE) == ["12", "oz", "caf", "mix"]
    assert one(spark, T.tokenize_keep_short(F.col("t"), SHORT_STOP), SAMPLE) == \
        ["12", "5", "oz", "caf", "mix", "2", "x", "bag"]
    assert one(spark, T.tokenize_fused(F.col("t"), ENGLISH_STOP), SAMPLE) == ["125oz", "caf", "mix", "2", "x", "bag"]
    assert one(spark, T.tokenize_alpha(F.col("t"), PROFILE_STOP), SAMPLE) == ["caf", "mix", "bag"]
    assert one(spark, T.tokenize(F.col("t"), MODEL_STOP), None) == []
    assert one(spark, T.tokenize(F.col("t"), MODEL_STOP), "   ") == []


def test_fused_white_space(spark):
    # A no-break space separates tokens, a zero-width space does not.
    assert one(spark, T.tokenize_fused(F.col("t"), []), "ab\u00a0cd\u200bef") == ["ab", "cdef"]


def test_word_counts_match_python_split(spark):
    texts = ["a b\tc\nd", "x y z", "p​q", "", "  lead trail  ", "e\x1cf", "日本 語"]
    rows = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string") \
        .select("t", T.n_words("t").alias("w"), T.n_chars("t").alias("c")).collect()
    for r in rows:
        if r.t is None:
            assert r.w is None and r.c is None
        else:
            assert r.w == len(r.t.split()) and r.c == len(r.t)


@pytest.mark.parametrize("text,expected", [
    (" 80.01 ", 80.01), ("-3.50", -3.5), ("1.2e3", 1200.0), (".5", 0.5), ("$1.00", None), ("1,234.00", None),
    ("N/A", None), ("inf", None), ("", None), (None, None), ("1e400", None), ("1d", None)])
def test_parse_price(spark, text, expected):
    assert one(spark, P.parse_price(F.col("t")), text) == expected


def test_log_and_inverse(spark):
    assert one(spark, P.log_target(F.col("t")), 0.5, "t double") == pytest.approx(math.log(2))
    assert one(spark, P.log_target(F.col("t")), None, "t double") is None
    assert one(spark, P.inverse_target(F.col("t")), float("nan"), "t double") == 0.0
    assert one(spark, P.inverse_target(F.col("t")), 50.0, "t double") == pytest.approx(math.expm1(20))


def test_model_attributes(spark):
    df = spark.createDataFrame([("Pack of 6 Value: 12.5 Unit: Fl Oz",), ("pack of 6 Value: 1.2.3",),
                                ("Unit:\n Stück",), (None,)], "t string")
    rows = df.select(*A.model_attributes(F.col("t"))).collect()
    assert (rows[0].weight, rows[0].pack_size, rows[0].unit) == (12.5, 6.0, "Fl")
    assert (rows[1].weight, rows[1].pack_size, rows[1].unit) == (None, 1.0, "Unknown")
    assert rows[2].unit == "Stück"
    assert (rows[3].weight, rows[3].pack_size, rows[3].unit) == (None, 1.0, "Unknown")


def test_profile_attributes(spark):
    df = spark.createDataFrame([("VALUE: 3 PACK OF 4 UNIT: OUNCE",), (None,), ("value: .",)], "t string")
    rows = df.select(*A.profile_attributes(F.col("t"))).collect()
    assert tuple(rows[0]) == (1, 3.0, 1, 4, 1, "ounce")
    assert tuple(rows[1]) == (0, 0.0, 0, 1, 0, "unknown")
    assert tuple(rows[2])[:2] == (0, 0.0)


def test_links(spark):
    assert one(spark, L.url_to_filename(F.col("t")), "http://h.x/a.jpg?x=1") == "a.jpg?x=1"
    fallback = one(spark, L.url_to_filename(F.col("t")), "https://h.x/p/ab/")
    assert fallback == "image_" + __import__("hashlib").md5(b"https://h.x/p/ab/").hexdigest() + ".jpg"
    assert one(spark, L.url_host(F.col("t")), "  HTTPS://Img.Example/x?y") == "img.example"
    assert one(spark, L.url_host(F.col("t")), "ftp-less link") is None
    keep = spark.createDataFrame([("https://h.x/topic",), ("https://h.x/a.jpg?x=1",), ("HTTP://h.x/a.jpg",)], "t string")
    kept = [r.t for r in keep.where(L.looks_like_image_url(F.col("t"))).collect()]
    assert kept == ["https://h.x/topic"]


def test_split_extension(spark):
    names = {".jpg": "", "._a.jpg": ".jpg", "a.PNG": ".png", "noext": "", "a.b.webp": ".webp"}
    for name, ext in names.items():
        assert one(spark, L.split_extension(F.col("t")), name) == ext
