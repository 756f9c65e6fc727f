"""Jobs over stand-in posts built from a shared ``events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans import trends as tr
from tagpulse.sources.events import event_posts as build_event_posts

EVENT_POSTS_SQL = """
SELECT event_id AS post_id, user_id,
       make_timestamp(1704067200000000 + (epoch_us(ts) - 1704067200000000) // 720) AS ts,
       CASE event_id % 10
         WHEN 0 THEN 'plain ' || event_type || ' post'
         WHEN 1 THEN '#' || event_type || ' again #' || event_type
         WHEN 2 THEN '#' || upper(event_type) || ' and  ' || topic
         WHEN 3 THEN 'see #' || event_type || ', ok'
         WHEN 4 THEN 'line' || chr(10) || '#' || event_type || ' # end'
         ELSE event_type || ' by u' || CAST(user_id AS VARCHAR) || ' #' || event_type || ' ' || topic
       END AS text
FROM (SELECT *, '#t' || CAST((k * k) // 400 AS VARCHAR) AS topic
      FROM (SELECT *, TRY_CAST(regexp_extract(props, '([0-9]+)', 1) AS BIGINT) AS k FROM events))
"""


def event_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in posts with hashtags, built from the shared events table in one compressed hour."""
    return build_event_posts(spark.read.parquet(f"{folder.rstrip('/')}/events.parquet"))


EVENT_POSTS_TOP_TAGS_60S_SQL = """
WITH posts AS (""" + EVENT_POSTS_SQL + """), tags AS (
  SELECT epoch_us(ts) // 5000000 AS pane, tag
  FROM (SELECT ts, unnest(string_split(text, ' ')) AS tag FROM posts WHERE ts IS NOT NULL)
  WHERE starts_with(tag, '#')
), counts AS (
  SELECT (pane + i) * 5 AS window_end_s, tag, count(*) AS n FROM tags, range(1, 13) r(i) GROUP BY ALL
)
SELECT window_end_s, tag, n, row_number() OVER (PARTITION BY window_end_s ORDER BY n DESC, tag) AS rnk
FROM counts QUALIFY rnk <= 10
"""


def event_posts_top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten over 60 s per 5-second tick over the stand-in posts."""
    return tr.top_tags(event_posts(spark, folder), "ts", 60, 5)
