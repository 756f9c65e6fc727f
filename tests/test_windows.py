"""Golden windows: six posts covering pane boundaries, ties, a tagless post and a gap."""

from pyspark.sql import functions as F

from tagpulse.operators.windows import live_tags, volume, window_counts, window_totals
from tagpulse.plans import trends as tr
from tests.helpers import GOLDEN, epoch, sorted_rows, statuses


def _top(spark, horizon):
    df = tr.top_tags(statuses(spark, GOLDEN), "ingested_at", horizon, 5)
    out = {}
    for r in df.collect():
        out.setdefault(r["window_end_s"] - epoch(0), []).append((r["rnk"], r["tag"], r["n"]))
    return {k: [(t, n) for _, t, n in sorted(v)] for k, v in out.items()}


def test_ten_second_windows(spark):
    top = _top(spark, 10)
    assert top[5] == [("#a", 3), ("#b", 1)]
    assert top[10] == [("#a", 3), ("#b", 2), ("#A", 1)]
    assert top[15] == [("#A", 1), ("#a,", 1), ("#b", 1), ("#c", 1)]
    assert top[20] == [("#a,", 1), ("#c", 1)]
    assert 25 not in top and 30 not in top
    assert top[35] == [("#a", 1)] and top[40] == [("#a", 1)]
    assert max(top) == 40


def test_sixty_second_windows(spark):
    top = _top(spark, 60)
    full = [("#a", 4), ("#b", 2), ("#A", 1), ("#a,", 1), ("#c", 1)]
    assert top[35] == full and top[60] == full
    assert top[65] == [("#A", 1), ("#a", 1), ("#a,", 1), ("#b", 1), ("#c", 1)]
    assert max(top) == 90 and top[90] == [("#a", 1)]


def test_tick_totals_include_empty_windows(spark):
    df = tr.tick_totals(statuses(spark, GOLDEN), "ingested_at", [10], 5)
    rows = {r["window_end_s"] - epoch(0): (r["occurrences"], r["distinct_tags"]) for r in df.collect()}
    assert rows[5] == (4, 2) and rows[10] == (6, 3) and rows[15] == (4, 4) and rows[20] == (2, 2)
    assert rows[25] == (0, 0) and rows[30] == (0, 0)
    assert rows[35] == (1, 1) and rows[40] == (1, 1)
    assert sorted(rows) == list(range(5, 45, 5))


def test_trends_carry_distinct_totals(spark):
    df = tr.trends(statuses(spark, GOLDEN), "ingested_at", [60, 10], 5)
    totals = {(r["horizon_s"], r["window_end_s"] - epoch(0)): r["distinct_tags"] for r in df.collect()}
    assert totals[(10, 10)] == 3 and totals[(10, 15)] == 4 and totals[(60, 60)] == 5


def test_volume_zero_fills(spark):
    df = volume(statuses(spark, GOLDEN), "ingested_at", 5)
    rows = {r["window_end_s"] - epoch(0): r["n"] for r in df.collect()}
    assert rows == {5: 2, 10: 2, 15: 1, 20: 0, 25: 0, 30: 0, 35: 1}


def test_horizon_must_be_multiple_of_slide(spark):
    import pytest
    with pytest.raises(ValueError):
        tr.trends(statuses(spark, GOLDEN), "ingested_at", [12], 5)
    with pytest.raises(ValueError):
        tr.top_tags(statuses(spark, GOLDEN), "ingested_at", 60, 0)


def test_window_counts_law(spark):
    """Over all ticks a tag's count sums to W / slide times its occurrences."""
    posts = statuses(spark, GOLDEN)
    for horizon in (10, 60):
        counts = tr.tag_counts(posts, "ingested_at", horizon, 5).groupBy("tag").agg(F.sum("n").alias("s"))
        got = dict(sorted_rows(counts, "tag", "s"))
        assert got == {"#a": 4 * horizon // 5, "#b": 2 * horizon // 5, "#A": horizon // 5,
                       "#a,": horizon // 5, "#c": horizon // 5}


def test_live_tags_equal_the_windows_counted_one_by_one(spark):
    """Gaps shorter than, equal to and longer than the horizon; intervals that end at and cross a block's end."""
    block = 600
    ends = {"a": [5, 10, 20, 25, 60], "b": [-5, 0, 590, 600], "c": [595], "d": [585, 1195, 1200, 1205], "e": [block * 9]}
    panes = spark.createDataFrame([(end, tag, 2) for tag, all_ends in ends.items() for end in all_ends],
                                  "pane_end_s long, tag string, n long")
    for horizon in (5, 10):
        totals = window_totals(window_counts(panes, [horizon], 5)).select("window_end_s", "distinct_tags")
        assert sorted(live_tags(panes, horizon, 5).collect()) == sorted(totals.collect())
