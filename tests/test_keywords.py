"""The track filter on hand-built posts and keyword lists."""

import datetime as dt

from tagpulse.operators import keywords as kw

KW_DDL = "keyword_id bigint, phrase string, added_at timestamp, active boolean"
NOW = dt.datetime(2026, 1, 1)


def _posts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id bigint, text string")


def _keywords(spark, phrases, active=True):
    return spark.createDataFrame([(i, p, NOW, active) for i, p in enumerate(phrases)], KW_DDL)


def _kept(df):
    return sorted(r["text"] for r in df.collect())


TEXTS = ["Spark rocks", "#spark!", "data is big", "sparkle", "big deal", None, "BIG   DATA", "spärk",
         "big news", "big news"]


def test_words_phrases_and_order(spark):
    out = kw.track(_posts(spark, TEXTS), _keywords(spark, ["spark", "big data"]))
    assert _kept(out) == sorted(["Spark rocks", "#spark!", "data is big", "BIG   DATA"])


def test_case_and_spacing_in_phrases_do_not_matter(spark):
    out = kw.track(_posts(spark, TEXTS), _keywords(spark, ["  SPARK ", "Data   BIG", None, ""]))
    assert _kept(out) == sorted(["Spark rocks", "#spark!", "data is big", "BIG   DATA"])


def test_accents_matter(spark):
    out = kw.track(_posts(spark, TEXTS), _keywords(spark, ["spärk"]))
    assert _kept(out) == ["spärk"]


def test_no_usable_phrase_keeps_everything(spark):
    posts = _posts(spark, TEXTS)
    assert kw.track(posts, _keywords(spark, [None, "", "  ", "!!"])).count() == len(TEXTS)
    assert kw.track(posts, _keywords(spark, ["spark"], active=False)).count() == len(TEXTS)


def test_streams_and_batches_agree_for_short_and_long_lists(spark):
    # Repeated identical rows must not add up to a phrase match.
    posts = _posts(spark, TEXTS).select("text").unionByName(_posts(spark, ["big news"]).select("text"))
    wanted = ["spark", "big data", "rocks spark", "deal"]
    for phrases in (wanted, wanted + [f"filler{i} word{i}" for i in range(3000)]):
        keywords = _keywords(spark, phrases)
        assert _kept(kw.track(posts, keywords)) == _kept(posts.where(kw.track_condition(keywords))) == sorted(
            ["Spark rocks", "#spark!", "data is big", "BIG   DATA", "big deal"])


def test_null_text_never_matches_whatever_its_entities(spark):
    posts = spark.createDataFrame([("spark", None), (None, ["spark"])], "text string, hashtags array<string>")
    assert _kept(kw.track(posts, _keywords(spark, ["spark"]))) == ["spark"]


def test_repeated_posts_are_all_kept(spark):
    posts = _posts(spark, ["big data", "big data", "big"]).select("text")
    assert _kept(kw.track(posts, _keywords(spark, ["big data", "x"]))) == ["big data", "big data"]


def test_every_matched_phrase_is_found_whatever_words_it_shares_with_others(spark):
    phrases = ["a", "a b", "b a c", "c", "b d", "x a", "É_1 a"]
    rows = {"a b c": ["a", "a b", "a b c", "c"], "d B": ["b d"], "c é_1 A a": ["a", "a é_1", "c"], "": [], "zz": []}
    keywords = _keywords(spark, phrases)
    found = spark.createDataFrame([(t,) for t in rows], "text string").select(
        "text", kw.matched_phrases(kw.active_phrases(keywords)).alias("keys"))
    assert {r["text"]: sorted(r["keys"]) for r in found.collect()} == rows


def test_texts_are_matched_without_a_shuffle(spark):
    tracked = kw.track(_posts(spark, TEXTS), _keywords(spark, ["spark", "big data"]))
    assert "Exchange" not in tracked._jdf.queryExecution().executedPlan().toString()
