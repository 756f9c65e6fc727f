"""Tokeniser, hashtag extraction and decoding on hand-built rows."""

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tagpulse.functions.text import hashtag_tokens, keyword_words, space_tokens, utf8_text

CASES = [
    ("#a #b", ["#a", "#b"]),
    ("#a #a", ["#a", "#a"]),
    ("#A #a", ["#A", "#a"]),
    ("#a, #a.", ["#a,", "#a."]),
    ("#", ["#"]),
    ("x#a (#a)", []),
    ("x\n#a", []),
    ("#a\n#b", ["#a\n#b"]),
    ("#a\t#b", ["#a\t#b"]),
    ("  #a  ", ["#a"]),
    ("##a #a#b", ["##a", "#a#b"]),
    ("＃a #café", ["#café"]),
    ("", []),
    ("#\U0001F600 ok", ["#\U0001F600"]),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_hashtag_tokens(spark, text, expected):
    row = spark.createDataFrame([(text,)], "text string").select(hashtag_tokens("text").alias("t")).first()
    assert row["t"] == expected


def test_null_text_has_no_tags(spark):
    df = spark.createDataFrame([(None,)], "text string")
    assert df.select(F.explode(hashtag_tokens("text"))).count() == 0
    assert df.select(F.explode(space_tokens("text"))).count() == 0


def test_space_tokens_drop_empty_pieces(spark):
    row = spark.createDataFrame([("  a  b\tc ",)], "text string").select(space_tokens("text").alias("t")).first()
    assert row["t"] == ["a", "b\tc"]


@pytest.mark.parametrize("raw", [b"#a\xff", b"\xe2\x82", b"\xed\xa0\x80x", b"ab\xc3(", b"caf\xe9 #x", b"", b"plain"])
def test_utf8_decoding_matches_replacement_rule(spark, raw):
    row = spark.createDataFrame([(bytearray(raw),)], "b binary").select(utf8_text("b").alias("s")).first()
    assert row["s"] == raw.decode("utf-8", "replace")


def test_utf8_null_stays_null(spark):
    assert spark.createDataFrame([(None,)], "b binary").select(utf8_text("b").alias("s")).first()["s"] is None


def test_keyword_words(spark):
    row = spark.createDataFrame([("#Spark! big_Data, Zörm 42x",)], "t string").select(keyword_words("t").alias("w")).first()
    assert row["w"] == ["spark", "big_data", "zörm", "42x"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.binary(max_size=24), min_size=1, max_size=50))
def test_utf8_decoding_random_bytes(spark, blobs):
    df = spark.createDataFrame([(bytearray(b),) for b in blobs], "b binary")
    got = [r["s"] for r in df.select(utf8_text("b").alias("s")).collect()]
    assert got == [b.decode("utf-8", "replace") for b in blobs]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" #a\n\t,＃é", max_size=16)), min_size=1, max_size=50))
def test_tokeniser_random_texts(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r["t"] for r in df.select(hashtag_tokens("text").alias("t")).collect()]
    want = [None if t is None else [w for w in t.split(" ") if w.startswith("#")] for t in texts]
    assert got == want
