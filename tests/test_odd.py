"""Every batch job runs over the odd tables (nulls, repeats, repeated keys) and keeps its laws."""

import os

import pytest
from pyspark.sql import functions as F

from tagpulse.plans import envelope_jobs, event_jobs, feed_jobs, message_jobs, producer_jobs, status_jobs
from tagpulse.sources.tables import read_table

JOBS = [getattr(m, n) for m, names in [
    (status_jobs, ["tokens", "hashtags", "entity_tags", "tagged_posts", "pane_counts", "tag_counts_60s",
                   "distinct_tags_60s", "top_tags_60s", "status_trends", "tick_totals", "trend_report",
                   "batch_preview", "distinct_statuses", "dedup_status_trends", "event_time_top_tags_60s",
                   "approx_distinct_tags_60s", "approx_top_tags_60s", "keyword_posts"]),
    (producer_jobs, ["published_messages", "published_messages_once", "publish_round_trip", "publish_tagged_posts"]),
    (feed_jobs, ["feed_posts", "feed_notices", "feed_rejects", "status_feed_trends"]),
    (envelope_jobs, ["envelope_text", "envelope_trends", "envelope_volume", "envelope_volume_report", "envelope_preview"]),
    (message_jobs, ["message_text", "messages_from_offsets", "message_top_tags_60s_2s", "message_top_tags_10s_2s",
                    "message_volume", "message_volume_report", "message_preview", "consumer_group_trends"]),
    (event_jobs, ["event_posts", "event_posts_top_tags_60s"]),
] for n in names]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_runs_on_odd_tables(spark, odd, job):
    df = job(spark, odd)
    assert df.count() >= 0


def test_feed_routes_partition_the_lines(spark, odd):
    total = read_table(spark, odd, "feed_lines").count()
    parts = sum(f(spark, odd).count() for f in (feed_jobs.feed_posts, feed_jobs.feed_notices, feed_jobs.feed_rejects))
    assert parts == total


def test_volume_sums_to_rows(spark, odd):
    assert (envelope_jobs.envelope_volume(spark, odd).agg(F.sum("n")).first()[0]
            == read_table(spark, odd, "envelopes").count())
    assert (message_jobs.message_volume(spark, odd).agg(F.sum("n")).first()[0]
            == read_table(spark, odd, "messages").count())


def test_offsets_read_each_position_once(spark, odd):
    df = message_jobs.messages_from_offsets(spark, odd)
    assert df.count() == df.select("topic", "partition", "offset").distinct().count()
    assert df.where(~F.col("topic").isin("posts.tracked", "posts.replay")).count() == 0


def test_published_keys_are_dense(spark, odd):
    df = producer_jobs.published_messages(spark, odd)
    n = df.count()
    assert sorted(int(r["key"]) for r in df.select("key").collect()) == list(range(n))
