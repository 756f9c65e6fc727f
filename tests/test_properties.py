"""Properties on generated posts: the pane form equals counting each window directly."""

import random

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tagpulse.plans import trends as tr
from tests.helpers import statuses

WORDS = ["#a", "#b", "#A", "#a,", "x", "#", "##a", "y#z", ""]


@st.composite
def posts(draw):
    n = draw(st.integers(min_value=1, max_value=25))
    rows = []
    for i in range(n):
        t = draw(st.integers(min_value=0, max_value=120_000_000)) / 1_000_000
        words = draw(st.lists(st.sampled_from(WORDS), max_size=5))
        text = draw(st.one_of(st.just(None), st.just(" ".join(words))))
        rows.append((i, t, text, None))
    return rows


def brute_force(rows, horizon, slide):
    counts = {}
    for _, t, text, _ in rows:
        if text is None:
            continue
        us = round(t * 1_000_000)
        for tok in text.split(" "):
            if not tok.startswith("#"):
                continue
            first = (us // (slide * 1_000_000) + 1) * slide
            for end in range(first, first + horizon, slide):
                counts[(end, tok)] = counts.get((end, tok), 0) + 1
    return counts


@settings(max_examples=15, deadline=None)
@given(posts(), st.sampled_from([(10, 5), (60, 5), (10, 2), (60, 2)]))
def test_pane_form_equals_direct_count(spark, rows, hs):
    horizon, slide = hs
    base = 1704067200
    df = tr.tag_counts(statuses(spark, rows), "ingested_at", horizon, slide)
    got = {(r["window_end_s"] - base, r["tag"]): r["n"] for r in df.collect()}
    assert got == brute_force(rows, horizon, slide)


def test_short_window_never_exceeds_long(spark):
    rng = random.Random(7)
    rows = [(i, rng.uniform(0, 300), " ".join(rng.choice(WORDS) for _ in range(4)), None) for i in range(300)]
    posts_df = statuses(spark, rows)
    c = tr.trend_counts(posts_df, "ingested_at", [60, 10], 5)
    short = c.where("horizon_s = 10").select("window_end_s", "tag", F.col("n").alias("n10"))
    long = c.where("horizon_s = 60").select("window_end_s", "tag", F.col("n").alias("n60"))
    joined = short.join(long, ["window_end_s", "tag"], "left")
    assert joined.where("n60 is null or n10 > n60").count() == 0
