"""What single hashtags do: when they peaked, how long they trended, who uses them, and with what.

Like the other status jobs, each function takes a session and the folder with the landed
tables; beside it stands SQL for the same result, where SQL can state it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.functions.text import hashtag_tokens
from tagpulse.operators import pane_store
from tagpulse.operators.ranking import top_k
from tagpulse.operators.windows import pane_counts
from tagpulse.plans import trends as tr
from tagpulse.plans.status_jobs import SLIDE, STATUS_TAGS_CTE, TOP_TAGS_60S_SQL
from tagpulse.session import fresh_folder
from tagpulse.sources.tables import read_table, time_spans

PEAK_HORIZONS = (10, 60, 3600)

TAG_PEAKS_SQL = f"""
WITH {STATUS_TAGS_CTE},
panes AS (SELECT tag, pane, count(*) AS n FROM tags GROUP BY ALL),
sums AS ({" UNION ALL ".join(f'''
  SELECT {horizon} AS horizon_s, tag, (pane + 1) * 5 AS t,
         sum(n) OVER (PARTITION BY tag ORDER BY pane RANGE BETWEEN {horizon // 5 - 1} PRECEDING AND CURRENT ROW) AS n,
         sum(n) OVER (PARTITION BY tag) AS total
  FROM panes''' for horizon in PEAK_HORIZONS)})
SELECT CAST(horizon_s AS BIGINT) AS horizon_s, tag, CAST(max(n) AS BIGINT) AS peak_n,
       arg_min(t, (-n, t)) AS peak_end_s, CAST(any_value(total) AS BIGINT) AS total
FROM sums GROUP BY ALL
"""


def peaks(panes: DataFrame, horizons=PEAK_HORIZONS) -> DataFrame:
    """(horizon_s, tag, peak_n, peak_end_s, total): each tag's fullest window, the earliest on a tie.

    A window grows only when a pane enters it, so only windows that end with one of the tag's own
    panes are looked at.  Each is the sum up to its end less the sum up to its start, so a
    long horizon costs no more than a short one.
    """
    up_to = Window.partitionBy("tag").orderBy("pane_end_s")
    now = F.sum("n").over(up_to.rangeBetween(Window.unboundedPreceding, 0))
    before = [F.coalesce(F.sum("n").over(up_to.rangeBetween(Window.unboundedPreceding, -h)), F.lit(0)) for h in horizons]
    fullest = [F.max(F.struct(F.col(f"n_{h}").alias("n"), (-F.col("pane_end_s")).alias("end"))).alias(f"p_{h}") for h in horizons]
    found = (panes.select("tag", "pane_end_s", "n", *((now - b).alias(f"n_{h}") for h, b in zip(horizons, before)))
             .groupBy("tag").agg(F.sum("n").alias("total"), *fullest))
    each = F.array(*(F.struct(F.lit(h).cast("long").alias("horizon_s"), F.col(f"p_{h}.n").alias("peak_n"),
                              (-F.col(f"p_{h}.end")).alias("peak_end_s")) for h in horizons))
    return found.select("tag", "total", F.inline(each)).select("horizon_s", "tag", "peak_n", "peak_end_s", "total")


def tag_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's busiest 10 seconds, minute and hour, from stored counts that each run adds to."""
    root = fresh_folder(spark, "pane-counts")
    for run, statuses in enumerate(time_spans(read_table(spark, folder, "statuses"), "ingested_at", 2)):
        occurrences = tr.tag_occurrences(statuses, "ingested_at")
        pane_store.add_panes(pane_counts(occurrences, "t", SLIDE), root, run)
    return peaks(pane_store.stored_panes(spark, root))


TREND_SPELLS_SQL = f"""
WITH tops AS ({TOP_TAGS_60S_SQL}),
runs AS (SELECT *, window_end_s // 5 - row_number() OVER (PARTITION BY tag ORDER BY window_end_s) AS spell FROM tops)
SELECT tag, min(window_end_s) AS start_s, max(window_end_s) AS end_s, count(*) AS ticks, min(rnk) AS best_rnk,
       CAST(max(n) AS BIGINT) AS peak_n
FROM runs GROUP BY tag, spell
"""


def trend_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every unbroken spell of a hashtag in the 60-second top ten, with its best rank and highest count."""
    tops = tr.top_tags(read_table(spark, folder, "statuses"), "ingested_at", 60, SLIDE)
    nth = F.row_number().over(Window.partitionBy("tag").orderBy("window_end_s"))
    return (tops.withColumn("spell", F.col("window_end_s") - nth * SLIDE).groupBy("tag", "spell")
            .agg(F.min("window_end_s").alias("start_s"), F.max("window_end_s").alias("end_s"),
                 F.count(F.lit(1)).alias("ticks"), F.min("rnk").alias("best_rnk"), F.max("n").alias("peak_n"))
            .drop("spell"))


TAG_BACKING_SQL = """
WITH uses AS (SELECT DISTINCT post_id, user_id, text, tag
              FROM (SELECT post_id, user_id, text, unnest(string_split(text, ' ')) AS tag FROM statuses)
              WHERE starts_with(tag, '#')),
accounts AS (SELECT tag, user_id, count(DISTINCT post_id) AS n FROM uses GROUP BY ALL),
tops AS (SELECT tag, arg_min(user_id, (-n, user_id)) AS top_user_id, max(n) AS top_user_posts FROM accounts GROUP BY tag)
SELECT tag, count(DISTINCT post_id) AS posts, count(DISTINCT user_id) AS accounts, count(DISTINCT text) AS texts,
       any_value(top_user_id) AS top_user_id, any_value(top_user_posts) AS top_user_posts
FROM uses JOIN tops USING (tag) GROUP BY tag
"""


def tag_backing(spark: SparkSession, folder: str) -> DataFrame:
    """Per hashtag: posts, accounts and different texts behind it, and what its busiest account adds.

    Texts are compared by their digests, so that only those are shuffled.
    """
    uses = read_table(spark, folder, "statuses").select(
        "post_id", "user_id", F.unhex(F.sha2("text", 256)).alias("text"),
        F.explode(F.array_distinct(hashtag_tokens("text"))).alias("tag"))
    totals = uses.groupBy("tag").agg(F.count_distinct("post_id").alias("posts"),
                                     F.count_distinct("user_id").alias("accounts"), F.count_distinct("text").alias("texts"))
    accounts = uses.groupBy("tag", "user_id").agg(F.count_distinct("post_id").alias("n"))
    busiest = accounts.groupBy("tag").agg(F.max(F.struct("n", (-F.col("user_id")).alias("id"))).alias("top"))
    return totals.join(busiest, "tag").select("tag", "posts", "accounts", "texts", (-F.col("top.id")).alias("top_user_id"),
                                              F.col("top.n").alias("top_user_posts"))


RELATED_TAGS_SQL = """
WITH uses AS (SELECT DISTINCT post_id, tag
              FROM (SELECT post_id, unnest(string_split(text, ' ')) AS tag FROM statuses) WHERE starts_with(tag, '#')),
pairs AS (SELECT a.tag, b.tag AS related, count(*) AS both_posts
          FROM uses a JOIN uses b USING (post_id) WHERE a.tag <> b.tag GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY both_posts DESC, related) AS rnk FROM pairs)
SELECT tag, rnk, related, both_posts, (SELECT count(*) FROM uses WHERE uses.tag = ranked.tag) AS posts
FROM ranked WHERE rnk <= 10
"""


def related_tags(spark: SparkSession, folder: str) -> DataFrame:
    """For every hashtag, the ten others used most often in the same posts.

    A post's tags are brought together and paired within the row; their number is bounded by
    the length of a post.
    """
    tags = F.explode(F.array_distinct(hashtag_tokens("text"))).alias("tag")
    posts = read_table(spark, folder, "statuses").select("post_id", tags).groupBy("post_id").agg(
        F.collect_set("tag").alias("tags"))
    uses = posts.select("tags", F.explode("tags").alias("tag"))
    pairs = (uses.select("tag", F.explode("tags").alias("related")).where("tag != related")
             .groupBy("tag", "related").agg(F.count(F.lit(1)).alias("both_posts")))
    sizes = uses.groupBy("tag").agg(F.count(F.lit(1)).alias("posts"))
    return top_k(pairs, ["tag"], 10, n="both_posts", tag="related").join(sizes, "tag").select(
        "tag", "rnk", "related", "both_posts", "posts")
