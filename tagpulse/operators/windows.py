"""Pane and sliding-window counts.

A sliding window of horizon ``W`` moving by ``slide`` is summed from panes:
tags are first counted per ``slide`` pane (the map-side partial aggregate
absorbs hot tags before the shuffle), then each pane count is copied into the
``W / slide`` windows that contain it and summed again.  Raw rows are never
multiplied by ``W / slide``; only the far smaller pane counts are.  Several
horizons share one pane aggregate and one window aggregate.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.functions.timecols import pane_end_seconds, validate_horizons


def pane_counts(tags: DataFrame, time_col: str, slide_s: int, tag: str = "tag") -> DataFrame:
    """(pane_end_s, tag, n): occurrences of each tag per arrival pane; rows without a time are left out."""
    return (tags.where(F.col(time_col).isNotNull())
            .select(pane_end_seconds(time_col, slide_s).alias("pane_end_s"), F.col(tag).alias("tag"))
            .groupBy("pane_end_s", "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def _offsets(horizons: Sequence[int], slide_s: int):
    """(horizon_s, shift_s) pairs: a pane ending at P counts in windows ending P + shift.

    Written as one SQL literal so building the plan costs one call, not one per pair.
    """
    pairs = ", ".join(f"named_struct('horizon_s', {int(h)}L, 'shift_s', {int(j * slide_s)}L)"
                      for h in horizons for j in range(h // slide_s))
    return F.expr(f"array({pairs})")


def window_counts(panes: DataFrame, horizons: Sequence[int], slide_s: int) -> DataFrame:
    """(horizon_s, window_end_s, tag, n) from pane counts, for every horizon at once.

    The window ending at ``T`` holds arrivals in ``[T - W, T)``; windows that
    end after the last pane (trailing windows) are included.
    """
    horizons = validate_horizons(horizons, slide_s)
    return (panes.select("pane_end_s", "tag", "n", F.explode(_offsets(horizons, slide_s)).alias("o"))
            .select(F.col("o.horizon_s").alias("horizon_s"),
                    (F.col("pane_end_s") + F.col("o.shift_s")).alias("window_end_s"),
                    "tag", "n")
            .groupBy("horizon_s", "window_end_s", "tag")
            .agg(F.sum("n").alias("n")))


def window_totals(counts: DataFrame) -> DataFrame:
    """(horizon_s, window_end_s, distinct_tags, occurrences) per window with tags.

    Computed as its own aggregate rather than a window function beside the
    ranking, so the ranking keeps its partial top-k before the shuffle.
    """
    # count("n") rather than count(*): n is never null, and keeping it referenced
    # lets this branch reuse the exchange of the window counts instead of
    # being re-planned as a separate distinct aggregation from the scan.
    return (counts.groupBy("horizon_s", "window_end_s")
            .agg(F.count("n").alias("distinct_tags"), F.sum("n").alias("occurrences")))


def live_tags(panes: DataFrame, horizon_s: int, slide_s: int) -> DataFrame:
    """(window_end_s, distinct_tags) for every window that holds a tag, from pane counts.

    A tag's pane keeps it live until the tag's next pane, or for one horizon at most.  Each
    such interval adds one where it starts and takes one away where it ends, and the changes are
    added up over the ticks: no pane is copied into the windows that contain it.  Time is cut
    into blocks that are added up apart from each other; an interval that reaches into the next
    block starts again there.
    """
    validate_horizons([horizon_s], slide_s)
    block_s = 60 * horizon_s
    start = F.col("pane_end_s")
    later = F.lead("pane_end_s").over(Window.partitionBy("tag").orderBy("pane_end_s"))
    lives = (panes.select("tag", "pane_end_s", F.least(later, start + horizon_s).alias("end_s"))
             .withColumn("block_end_s", start - F.pmod(start, F.lit(block_s)) + block_s))
    end, block_end = F.col("end_s"), F.col("block_end_s")
    changes = F.array(F.struct(start.alias("tick"), F.lit(1).alias("by")),
                      F.when(end > block_end, F.struct(block_end.alias("tick"), F.lit(1).alias("by"))),
                      F.when(end != block_end, F.struct(end.alias("tick"), F.lit(-1).alias("by"))))
    ticks = (lives.select(F.explode(changes).alias("c")).where("c IS NOT NULL")
             .groupBy("c.tick").agg(F.sum("c.by").alias("by"))
             .withColumn("block_end_s", F.col("tick") - F.pmod("tick", F.lit(block_s)) + block_s))
    order = Window.partitionBy("block_end_s").orderBy("tick")
    levels = ticks.select("tick", F.coalesce(F.lead("tick").over(order), "block_end_s").alias("until"),
                          F.sum("by").over(order).alias("distinct_tags"))
    return (levels.where("distinct_tags > 0")
            .select(F.explode(F.sequence("tick", F.col("until") - slide_s, F.lit(slide_s).cast("long"))).alias("window_end_s"),
                    "distinct_tags"))


def time_bounds(df: DataFrame, time_col: str) -> DataFrame:
    """One row: the smallest and largest ``time_col`` as epoch microseconds, lo and hi (null without rows)."""
    return df.select(F.min(F.unix_micros(F.col(time_col))).alias("lo"), F.max(F.unix_micros(F.col(time_col))).alias("hi"))


def tick_spine(bounds: DataFrame, horizons: Sequence[int], slide_s: int) -> DataFrame:
    """(horizon_s, window_end_s): every tick T with T > lo and T - W <= hi.

    Ticks depend on the span of time, not on the number of records.
    """
    step = F.lit(slide_s * 1_000_000)
    lengths = F.explode(F.array(*(F.lit(h).cast("long") for h in validate_horizons(horizons, slide_s))))
    first = F.floor(F.col("lo") / step) + 1
    last = F.floor(F.col("hi") / step) + F.floor(F.col("horizon_s") / slide_s)
    return (bounds.where(F.col("lo").isNotNull()).select("lo", "hi", lengths.alias("horizon_s"))
            .select("horizon_s", F.explode(F.sequence(first, last)).alias("tick"))
            .select("horizon_s", (F.col("tick") * slide_s).alias("window_end_s")))


def pane_spine(bounds: DataFrame, slide_s: int) -> DataFrame:
    """(window_end_s): every pane from the one holding ``lo`` to the one holding ``hi``."""
    return tick_spine(bounds, [slide_s], slide_s).select("window_end_s")


def volume(records: DataFrame, time_col: str, slide_s: int) -> DataFrame:
    """(window_end_s, n): records per arrival pane, 0 for empty panes between the first and last.

    Records without a time belong to no pane and are not counted.
    """
    counts = (records.where(F.col(time_col).isNotNull())
              .select(pane_end_seconds(time_col, slide_s).alias("window_end_s"))
              .groupBy("window_end_s").agg(F.count(F.lit(1)).alias("n")))
    # The span comes from the counted panes, so records are read once: asking for n keeps
    # this branch's aggregate equal to the other's, whose exchange it then reuses.
    pane_start = (F.col("window_end_s") - slide_s) * 1_000_000
    bounds = counts.where("n > 0").agg(F.min(pane_start).alias("lo"), F.max(pane_start).alias("hi"))
    empty = pane_spine(bounds, slide_s).select("window_end_s", F.lit(0).cast("long").alias("n"))
    return counts.unionByName(empty).groupBy("window_end_s").agg(F.sum("n").alias("n"))
