"""Mergeable sketches for windows with very many distinct tags.

Both estimators follow the pane form: one small sketch per pane, merged into
each window that covers the pane.  A window merges ``W / slide`` sketches, so
neither the number of tags nor the window length makes a group large.

* Distinct tags: HyperLogLog (``hll_sketch_agg`` / ``hll_union_agg``).  With
  ``lg_k = 14`` the relative standard error is about 0.8 %, so a 5 % bound
  holds with a wide margin; small sets are counted exactly.
* Frequent tags: a frequent-items sketch (``approx_top_k_accumulate`` /
  ``approx_top_k_combine``).  Tracking ``max_items`` counters bounds every
  estimate's error by about ``3.5 / max_items`` of the window's occurrences,
  far inside 0.1 % at the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.timecols import pane_end_seconds, validate_horizons
from tagpulse.operators.ranking import top_k

HLL_LG_K = 14
TOP_K_ITEMS = 10000


def _window_shifts(horizon_s: int, slide_s: int):
    validate_horizons([horizon_s], slide_s)
    return F.expr("array(" + ", ".join(f"{int(j * slide_s)}L" for j in range(horizon_s // slide_s)) + ")")


def approx_distinct_per_window(tags: DataFrame, time_col: str, horizon_s: int, slide_s: int,
                               lg_k: int = HLL_LG_K) -> DataFrame:
    """(window_end_s, distinct_tags_est) for every window holding a tag."""
    panes = (tags.where(F.col(time_col).isNotNull())
             .select(pane_end_seconds(time_col, slide_s).alias("pane_end_s"), "tag")
             .groupBy("pane_end_s").agg(F.hll_sketch_agg("tag", lg_k).alias("sk")))
    windows = (panes.select("pane_end_s", "sk", F.explode(_window_shifts(horizon_s, slide_s)).alias("shift"))
               .select((F.col("pane_end_s") + F.col("shift")).alias("window_end_s"), "sk")
               .groupBy("window_end_s").agg(F.hll_union_agg("sk", True).alias("sk")))
    return windows.select("window_end_s", F.hll_sketch_estimate("sk").cast("double").alias("distinct_tags_est"))


def approx_top_per_window(tags: DataFrame, time_col: str, horizon_s: int, slide_s: int, k: int = 10,
                          max_items: int = TOP_K_ITEMS) -> DataFrame:
    """(window_end_s, rnk, tag, n_est): approximate top ``k`` per window, ranked by n_est then tag."""
    panes = (tags.where(F.col(time_col).isNotNull())
             .select(pane_end_seconds(time_col, slide_s).alias("pane_end_s"), "tag")
             .groupBy("pane_end_s")
             .agg(F.expr(f"approx_top_k_accumulate(tag, {int(max_items)})").alias("sk")))
    shifted = (panes.select("pane_end_s", "sk", F.explode(_window_shifts(horizon_s, slide_s)).alias("shift"))
               .select((F.col("pane_end_s") + F.col("shift")).alias("window_end_s"), "sk"))
    merged = (shifted.groupBy("window_end_s")
              .agg(F.expr(f"approx_top_k_combine(sk, {int(max_items)})").alias("sk")))
    # Ask for every tracked item, so that ties at the cut are ranked by tag, not sketch order.
    items = merged.select("window_end_s",
                          F.explode(F.expr(f"approx_top_k_estimate(sk, {int(max_items)})")).alias("it"))
    est = items.select("window_end_s", F.col("it.item").alias("tag"), F.col("it.count").cast("long").alias("n_est"))
    return top_k(est, ["window_end_s"], k, n="n_est").select("window_end_s", "rnk", "tag", "n_est")
