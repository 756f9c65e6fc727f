"""Published trends and their correction once late broker records have landed.

Each tick's top ten is published a minute after the tick, from the records landed by
then, and stored.  A record that lands later goes to a table of its own, and the ticks
whose windows it belongs to are counted again; no others are.

Runs take in what has landed since the run before.  What a record counts for depends
on its own times only, so it doesn't matter where one run ends and the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import utf8_text
from tagpulse.functions.timecols import pane_end_seconds
from tagpulse.operators import pane_store
from tagpulse.operators.ranking import top_k
from tagpulse.operators.tags import hashtags
from tagpulse.sources.tables import read_stored

SLIDE = 2
HORIZON = 60

# Seconds between a tick and its publication.
GRACE = 60

# A count's ``from_s`` is the first tick of its pane that it was in time for.
COUNT_SCHEMA = f"{pane_store.PANE_SCHEMA}, from_s bigint"
TOP_SCHEMA = "window_end_s bigint, tag string, n bigint, rnk bigint, run int"


def _timed(records: DataFrame) -> DataFrame:
    """Records with the end of their pane, and the first tick that was published after they had landed."""
    pane_end = pane_end_seconds("timestamp", SLIDE)
    published_after = pane_end_seconds(F.col("landed_at") - F.expr(f"INTERVAL {GRACE} SECONDS"), SLIDE)
    return records.withColumns({"pane_end_s": pane_end, "from_s": F.greatest(pane_end, published_after)})


def publish_run(records: DataFrame, root: str, run: int, since_s: int | None, until_s: int | None) -> None:
    """Publish the ticks due between two moments, and correct those that the run's late records touch.

    ``records`` are the run's new records, landed in [since_s, until_s), each (topic, partition,
    offset) once over all runs.  The first run has no ``since_s``; one without ``until_s``
    publishes all ticks that are left.
    """
    spark = records.sparkSession
    timed = _timed(records)
    late = timed.where(F.col("from_s") > F.col("pane_end_s"))
    late.write.mode("overwrite").parquet(f"{root}/late/run={int(run)}")
    tags = hashtags(timed.select("pane_end_s", "from_s", utf8_text("value").alias("text")), keep=["pane_end_s", "from_s"])
    counts = tags.groupBy("pane_end_s", "from_s", "tag").agg(F.count(F.lit(1)).alias("n"))
    pane_store.add_panes(counts, f"{root}/counts", run)

    stored = pane_store.stored_rows(spark, f"{root}/counts", COUNT_SCHEMA).where(F.col("run") <= run)
    first, last = stored.agg(F.min("pane_end_s"), F.max("pane_end_s")).first()
    if first is None:
        return
    first = first if since_s is None else (since_s - GRACE) // SLIDE * SLIDE + SLIDE
    last = last + HORIZON - SLIDE if until_s is None else (until_s - GRACE) // SLIDE * SLIDE
    due = spark.range(first, last + SLIDE, SLIDE).select(F.col("id").alias("window_end_s"), F.lit(True).alias("due"))
    missed = F.least(F.col("from_s") - SLIDE, F.col("pane_end_s") + HORIZON - SLIDE)
    touched = (spark.read.schema("pane_end_s bigint, from_s bigint").parquet(f"{root}/late/run={int(run)}").distinct()
               .select(F.explode(F.sequence("pane_end_s", missed, F.lit(SLIDE).cast("long"))).alias("window_end_s"),
                       F.lit(False).alias("due")))
    ticks = due.unionByName(touched).groupBy("window_end_s").agg(F.max("due").alias("due"))
    low, high = ticks.agg(F.min("window_end_s"), F.max("window_end_s")).first()
    if low is None:
        return
    panes = ticks.select("*", F.explode(F.sequence(F.col("window_end_s") - (HORIZON - SLIDE), "window_end_s",
                                                   F.lit(SLIDE).cast("long"))).alias("pane_end_s"))
    needed = pane_store.stored_rows(spark, f"{root}/counts", COUNT_SCHEMA, low - HORIZON, high).where(F.col("run") <= run)
    in_time = F.when(F.col("due") & (F.col("from_s") <= F.col("window_end_s")), F.col("n"))
    windows = needed.join(panes, "pane_end_s").groupBy("window_end_s", "tag").agg(
        F.sum("n").alias("n"), F.sum(in_time).alias("published_n"))
    published = windows.where("published_n > 0").select("window_end_s", "tag", F.col("published_n").alias("n"))
    for name, counted in (("published", published), ("current", windows.select("window_end_s", "tag", "n"))):
        top_k(counted, ["window_end_s"], 10).write.mode("overwrite").parquet(f"{root}/{name}/run={int(run)}")


def read_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Per tick and tag, its place in the top ten as published and in the one over all records so far."""
    current = read_stored(spark, f"{root}/current", TOP_SCHEMA)
    newest = current.groupBy("window_end_s").agg(F.max("run").alias("run"))
    published = read_stored(spark, f"{root}/published", TOP_SCHEMA).select(
        "window_end_s", "tag", F.col("n").alias("published_n"), F.col("rnk").alias("published_rnk"))
    return (current.join(newest, ["window_end_s", "run"]).drop("run").join(published, ["window_end_s", "tag"], "full")
            .select("window_end_s", "tag", "published_n", "published_rnk", "n", "rnk"))
