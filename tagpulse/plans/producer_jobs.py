"""Publishing: statuses turned into numbered broker messages, and the over-count it causes.

The producer sends each post's whole text once per hashtag entity, so a
consumer that re-tokenises the messages counts a post's tags once per entity.
``publish_round_trip`` measures that; ``published_messages_once`` is the fix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import publish
from tagpulse.operators.keywords import track
from tagpulse.operators.tags import hashtags
from tagpulse.operators.windows import volume
from tagpulse.plans import trends as tr
from tagpulse.session import fresh_folder
from tagpulse.sources.feed import feed_statuses
from tagpulse.sources.messages import message_text
from tagpulse.sources.tables import read_table, time_spans
from tagpulse.sources.topics import read_topic, write_messages

# Broker jobs report every two seconds.
BROKER_SLIDE = 2

TOP_SCHEMA = "horizon_s bigint, window_end_s bigint, rnk bigint, tag string, n bigint, distinct_tags bigint"

PUBLISHED_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, post_id, text NULLS FIRST, entity_pos) - 1 AS VARCHAR) AS key,
       post_id, entity_pos, text AS value
FROM (SELECT ingested_at, post_id, text, CAST(generate_subscripts(hashtags, 1) - 1 AS INTEGER) AS entity_pos
      FROM statuses)
"""


def published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's messages: whole text once per entity, keys 0, 1, 2, ... in arrival order."""
    posts = read_table(spark, folder, "statuses").select("ingested_at", "post_id", "text", "hashtags")
    rows = publish.per_entity(posts, ["ingested_at", "post_id", "text"])
    order = [F.col("ingested_at"), F.col("post_id"), F.col("text"), F.col("entity_pos")]
    return publish.keyed_messages(rows, order).select("key", "post_id", "entity_pos", "value")


PUBLISHED_MESSAGES_ONCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, post_id, text NULLS FIRST) - 1 AS VARCHAR) AS key,
       post_id, text AS value
FROM statuses WHERE len(hashtags) > 0
"""


def published_messages_once(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sending each tagged status once, so downstream counts stay true."""
    posts = publish.once(read_table(spark, folder, "statuses").select("ingested_at", "post_id", "text", "hashtags"))
    order = [F.col("ingested_at"), F.col("post_id"), F.col("text")]
    return publish.keyed_messages(posts.drop("hashtags"), order).select("key", "post_id", "value")


PUBLISH_ROUND_TRIP_SQL = """
SELECT tag, count(*) AS n_true, CAST(sum(coalesce(len(hashtags), 0)) AS BIGINT) AS n_published
FROM (SELECT hashtags, unnest(string_split(text, ' ')) AS tag FROM statuses)
WHERE starts_with(tag, '#') GROUP BY tag
"""


def publish_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: true occurrences against occurrences after one-message-per-entity publishing.

    Each occurrence is weighted by its post's entity count instead of
    materialising the fanned-out messages: the same totals, without the copies.
    """
    posts = read_table(spark, folder, "statuses").select(
        "text", F.coalesce(F.size("hashtags"), F.lit(0)).cast("long").alias("fanout"))
    occ = hashtags(posts, keep=["fanout"])
    return (occ.groupBy("tag")
            .agg(F.count(F.lit(1)).alias("n_true"),
                 F.sum(F.greatest(F.col("fanout"), F.lit(0))).cast("long").alias("n_published")))


def publish_tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Producer job: tracked feed statuses published once per entity, numbered in arrival order."""
    statuses = feed_statuses(read_table(spark, folder, "feed_lines"))
    tracked = track(statuses, read_table(spark, folder, "keywords"))
    rows = publish.per_entity(tracked, ["received_at", "post_id", "text"])
    order = [F.col("received_at"), F.col("post_id"), F.col("entity_pos")]
    return publish.keyed_messages(rows, order).select("key", "post_id", "entity_pos", "value")


PUBLISHED_TOPIC = "posts.tracked"


def run_publisher_topic(spark: SparkSession, folder: str, out: str, runs: int = 2) -> None:
    """The whole broker chain: feed lines to a topic, and from that topic to trends.

    Tracked feed statuses are published once per entity, in ``runs`` runs over the landed
    backlog, as a scheduled publisher goes on from where it stopped.  The topic is then
    read back: ``out/top`` holds each 2-second tick's top ten, ``out/volume`` its number of
    messages, empty ticks as 0.
    """
    keywords = read_table(spark, folder, "keywords")
    topic = f"{out.rstrip('/')}/topic"
    for run, lines in enumerate(time_spans(read_table(spark, folder, "feed_lines"), "received_at", runs)):
        rows = publish.per_entity(track(feed_statuses(lines), keywords), ["received_at", "post_id", "text"])
        order = [F.col(c) for c in ("received_at", "post_id", "entity_pos", "text")]
        write_messages(rows.withColumn("value", F.col("text")), topic, PUBLISHED_TOPIC, run, order, "received_at")
    records = message_text(read_topic(spark, topic))
    tr.write_top(tr.trends(records, "timestamp", tr.HORIZONS, BROKER_SLIDE), f"{out}/top")
    volume(records, "timestamp", BROKER_SLIDE).write.mode("overwrite").parquet(f"{out}/volume")


def publisher_topic_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten per 2-second tick over a topic to which the tracked feed statuses were published first."""
    out = fresh_folder(spark, "publisher-topic")
    run_publisher_topic(spark, folder, out)
    return spark.read.schema(TOP_SCHEMA).parquet(f"{out}/top").select(*tr.TREND_COLUMNS)
