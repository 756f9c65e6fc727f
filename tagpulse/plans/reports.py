"""Rendered report lines, one table row per printed line.

The trend report has, per horizon and tick, a header ``Popular topics in
last W seconds (N total):`` with the window's distinct-tag total, then up to
ten ``TAG (C tweets)`` lines.  Every tick gets a header, empty windows
included.  The volume report has one ``Received N <what>.`` line per pane.
Lines are produced as DataFrames; only a sink decides whether they are
printed or stored.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.formats import trend_header, trend_line, volume_line
from tagpulse.operators.ranking import top_k
from tagpulse.operators.windows import tick_spine, time_bounds, volume, window_totals
from tagpulse.plans import trends as tr

REPORT_COLUMNS = ["horizon_s", "window_end_s", "line_no", "line"]


def trend_report_lines(posts: DataFrame, time_col: str, horizons: Sequence[int] = tr.HORIZONS,
                       slide_s: int = 5, k: int = tr.TOP_K) -> DataFrame:
    """(horizon_s, window_end_s, line_no, line); line 0 is the header."""
    counts = tr.trend_counts(posts, time_col, horizons, slide_s)
    spine = tick_spine(time_bounds(posts, time_col), horizons, slide_s)
    totals = window_totals(counts).select("horizon_s", "window_end_s", "distinct_tags")
    headers = (spine.join(totals, ["horizon_s", "window_end_s"], "left")
               .select("horizon_s", "window_end_s", F.lit(0).cast("long").alias("line_no"),
                       trend_header("horizon_s", F.coalesce("distinct_tags", F.lit(0))).alias("line")))
    lines = (top_k(counts, ["horizon_s", "window_end_s"], k)
             .select("horizon_s", "window_end_s", F.col("rnk").alias("line_no"),
                     trend_line("tag", "n").alias("line")))
    return headers.unionByName(lines)


def volume_report_lines(records: DataFrame, time_col: str, slide_s: int, label: str) -> DataFrame:
    """(window_end_s, line): ``Received N <label>.`` for every pane, empty ones included."""
    return volume(records, time_col, slide_s).select("window_end_s", volume_line("n", label).alias("line"))


def print_lines(lines: DataFrame, order: Sequence[str]) -> None:
    """Print report lines in order.  For console use on bounded reports only."""
    for row in lines.orderBy(*order).toLocalIterator():
        print(row["line"])


def store_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store report lines as a Parquet table, one folder per horizon."""
    writer = lines.write.mode(mode)
    if "horizon_s" in lines.columns:
        writer = writer.partitionBy("horizon_s")
    writer.parquet(path)
