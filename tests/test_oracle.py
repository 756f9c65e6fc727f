"""Every job with SQL beside it returns what DuckDB computes from the same landed tables."""

import datetime as dt
import os

import duckdb
import pytest

from tagpulse.plans import envelope_jobs, event_jobs, message_jobs, producer_jobs, status_jobs, tag_jobs

CASES = [
    (status_jobs.tokens, status_jobs.TOKENS_SQL),
    (status_jobs.hashtags, status_jobs.HASHTAGS_SQL),
    (status_jobs.entity_tags, status_jobs.ENTITY_TAGS_SQL),
    (status_jobs.tagged_posts, status_jobs.TAGGED_POSTS_SQL),
    (status_jobs.pane_counts, status_jobs.PANE_COUNTS_SQL),
    (status_jobs.tag_counts_60s, status_jobs.TAG_COUNTS_60S_SQL),
    (status_jobs.tag_counts_10s, status_jobs.TAG_COUNTS_10S_SQL),
    (status_jobs.distinct_tags_60s, status_jobs.DISTINCT_TAGS_60S_SQL),
    (status_jobs.distinct_tags_10s, status_jobs.DISTINCT_TAGS_10S_SQL),
    (status_jobs.top_tags_60s, status_jobs.TOP_TAGS_60S_SQL),
    (status_jobs.top_tags_10s, status_jobs.TOP_TAGS_10S_SQL),
    (status_jobs.status_trends, status_jobs.STATUS_TRENDS_SQL),
    (status_jobs.tick_totals, status_jobs.TICK_TOTALS_SQL),
    (status_jobs.trend_report, status_jobs.TREND_REPORT_SQL),
    (status_jobs.batch_preview, status_jobs.BATCH_PREVIEW_SQL),
    (status_jobs.distinct_statuses, status_jobs.DISTINCT_STATUSES_SQL),
    (status_jobs.dedup_status_trends, status_jobs.DEDUP_STATUS_TRENDS_SQL),
    (status_jobs.event_time_top_tags_60s, status_jobs.EVENT_TIME_TOP_TAGS_60S_SQL),
    (status_jobs.keyword_posts, status_jobs.KEYWORD_POSTS_SQL),
    (status_jobs.rising_tags, status_jobs.RISING_TAGS_SQL),
    (status_jobs.keyword_top_tags, status_jobs.KEYWORD_TOP_TAGS_SQL),
    (tag_jobs.tag_peaks, tag_jobs.TAG_PEAKS_SQL),
    (tag_jobs.trend_spells, tag_jobs.TREND_SPELLS_SQL),
    (tag_jobs.tag_backing, tag_jobs.TAG_BACKING_SQL),
    (tag_jobs.related_tags, tag_jobs.RELATED_TAGS_SQL),
    (message_jobs.delivery_audit, message_jobs.DELIVERY_AUDIT_SQL),
    (producer_jobs.published_messages, producer_jobs.PUBLISHED_MESSAGES_SQL),
    (producer_jobs.published_messages_once, producer_jobs.PUBLISHED_MESSAGES_ONCE_SQL),
    (producer_jobs.publish_round_trip, producer_jobs.PUBLISH_ROUND_TRIP_SQL),
    (envelope_jobs.envelope_volume, envelope_jobs.ENVELOPE_VOLUME_SQL),
    (envelope_jobs.envelope_volume_report, envelope_jobs.ENVELOPE_VOLUME_REPORT_SQL),
    (message_jobs.message_volume, message_jobs.MESSAGE_VOLUME_SQL),
    (message_jobs.message_volume_report, message_jobs.MESSAGE_VOLUME_REPORT_SQL),
    (message_jobs.consumer_group_volume, message_jobs.CONSUMER_GROUP_VOLUME_SQL),
    (event_jobs.event_posts, event_jobs.EVENT_POSTS_SQL),
    (event_jobs.event_posts_top_tags_60s, event_jobs.EVENT_POSTS_TOP_TAGS_60S_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_db(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder_and_db, job, sql):
    folder, con = folder_and_db
    df = job(spark, folder)
    got = df.collect()
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    assert _rows(got) == _rows(res.fetchall())
