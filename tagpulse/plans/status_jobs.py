"""Jobs over delivered statuses (the ``statuses`` table), by arrival time.

Each public function takes a session and the folder holding the landed tables
and returns a DataFrame.  Beside each job sits SQL stating the same result
over the same tables, used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import tags as tag_ops
from tagpulse.operators.dedup import first_delivery
from tagpulse.operators.keywords import active_phrases, matched_phrases, phrase_key, track
from tagpulse.operators.ranking import first_per_pane, top_k
from tagpulse.operators.sketches import approx_distinct_per_window, approx_top_per_window
from tagpulse.operators.windows import pane_counts as pane_count_op
from tagpulse.plans import trends as tr
from tagpulse.plans.reports import trend_report_lines
from tagpulse.sources.tables import read_table

SLIDE = 5

# Hashtag occurrences of every status by 5-second arrival pane (shared by the SQL below).
STATUS_TAGS_CTE = """tags AS (
  SELECT epoch_us(ingested_at) // 5000000 AS pane, tag
  FROM (SELECT ingested_at, unnest(string_split(text, ' ')) AS tag FROM statuses)
  WHERE starts_with(tag, '#')
)"""


def _statuses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statuses")


# ---------------------------------------------------------------- row generators

TOKENS_SQL = """
SELECT post_id, ingested_at, CAST(generate_subscripts(l, 1) AS INTEGER) AS pos, unnest(l) AS token
FROM (SELECT post_id, ingested_at, list_filter(string_split(text, ' '), lambda x: x <> '') AS l FROM statuses)
"""


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every status split into space-separated tokens, 1-based ``pos`` among non-empty pieces."""
    return tag_ops.tokens(_statuses(spark, folder))


HASHTAGS_SQL = """
SELECT post_id, ingested_at, tag
FROM (SELECT post_id, ingested_at, unnest(string_split(text, ' ')) AS tag FROM statuses)
WHERE starts_with(tag, '#')
"""


def hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtag occurrences of every delivered status, exactly as the trend jobs count them."""
    return tag_ops.hashtags(_statuses(spark, folder))


ENTITY_TAGS_SQL = """
SELECT post_id, ingested_at, CAST(pos - 1 AS INTEGER) AS entity_pos, tag
FROM (SELECT post_id, ingested_at, generate_subscripts(hashtags, 1) AS pos, unnest(hashtags) AS tag
      FROM statuses)
WHERE tag IS NOT NULL
"""


def entity_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The platform's structured hashtag entities, one row per non-null entity."""
    return tag_ops.entity_tags(_statuses(spark, folder))


TAGGED_POSTS_SQL = """
SELECT post_id, ingested_at, CAST(len(hashtags) AS INTEGER) AS n_entities, text
FROM statuses WHERE len(hashtags) > 0
"""


def tagged_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses with at least one hashtag entity."""
    return tag_ops.tagged_posts(_statuses(spark, folder))


# ---------------------------------------------------------------- counts per pane and window

PANE_COUNTS_SQL = f"""
WITH {STATUS_TAGS_CTE}
SELECT (pane + 1) * 5 AS pane_end_s, tag, count(*) AS n FROM tags GROUP BY ALL
"""


def pane_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each hashtag per 5-second arrival pane."""
    occ = tr.tag_occurrences(_statuses(spark, folder), "ingested_at")
    return pane_count_op(occ, "t", SLIDE)


def _window_counts_sql(horizon: int) -> str:
    return f"""
WITH {STATUS_TAGS_CTE}
SELECT (pane + i) * 5 AS window_end_s, tag, count(*) AS n
FROM tags, range(1, {horizon // 5 + 1}) r(i) GROUP BY ALL
"""


TAG_COUNTS_60S_SQL = _window_counts_sql(60)
TAG_COUNTS_10S_SQL = _window_counts_sql(10)


def tag_counts_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's occurrences over the last 60 s at every 5-second tick."""
    return tr.tag_counts(_statuses(spark, folder), "ingested_at", 60, SLIDE)


def tag_counts_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Each hashtag's occurrences over the last 10 s at every 5-second tick."""
    return tr.tag_counts(_statuses(spark, folder), "ingested_at", 10, SLIDE)


def _distinct_sql(horizon: int) -> str:
    return f"""
WITH {STATUS_TAGS_CTE}
SELECT (pane + i) * 5 AS window_end_s, count(DISTINCT tag) AS distinct_tags
FROM tags, range(1, {horizon // 5 + 1}) r(i) GROUP BY ALL
"""


DISTINCT_TAGS_60S_SQL = _distinct_sql(60)
DISTINCT_TAGS_10S_SQL = _distinct_sql(10)


def distinct_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Number of different hashtags over the last 60 s per tick: the report header's total."""
    return tr.distinct_tags(_statuses(spark, folder), "ingested_at", 60, SLIDE)


def distinct_tags_10s(spark: SparkSession, folder: str) -> DataFrame:
    """Number of different hashtags over the last 10 s per tick."""
    return tr.distinct_tags(_statuses(spark, folder), "ingested_at", 10, SLIDE)


# ---------------------------------------------------------------- rankings

def _top_sql(tags_cte: str, horizon: int, slide: int) -> str:
    return f"""
WITH {tags_cte}, counts AS (
  SELECT (pane + i) * {slide} AS window_end_s, tag, count(*) AS n
  FROM tags, range(1, {horizon // slide + 1}) r(i) GROUP BY ALL
)
SELECT window_end_s, tag, n, row_number() OVER (PARTITION BY window_end_s ORDER BY n DESC, tag) AS rnk
FROM counts QUALIFY rnk <= 10
"""


def _trends_sql(tags_cte: str, slide: int) -> str:
    return f"""
WITH {tags_cte}, counts AS (
  SELECT h.horizon_s, (pane + i) * {slide} AS window_end_s, tag, count(*) AS n
  FROM tags, (VALUES (60), (10)) h(horizon_s), range(1, {60 // slide + 1}) r(i)
  WHERE i <= h.horizon_s // {slide}
  GROUP BY ALL
), totals AS (
  SELECT horizon_s, window_end_s, count(*) AS distinct_tags FROM counts GROUP BY ALL
)
SELECT horizon_s, window_end_s, rnk, tag, n, distinct_tags
FROM (SELECT *, row_number() OVER (PARTITION BY horizon_s, window_end_s ORDER BY n DESC, tag) AS rnk
      FROM counts) JOIN totals USING (horizon_s, window_end_s)
WHERE rnk <= 10
"""


TOP_TAGS_60S_SQL = _top_sql(STATUS_TAGS_CTE, 60, 5)
TOP_TAGS_10S_SQL = _top_sql(STATUS_TAGS_CTE, 10, 5)
STATUS_TRENDS_SQL = _trends_sql(STATUS_TAGS_CTE, 5)


def top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent hashtags of the last 60 s at every 5-second tick."""
    return tr.top_tags(_statuses(spark, folder), "ingested_at", 60, SLIDE)


def top_tags_10s(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent hashtags of the last 10 s at every 5-second tick."""
    return tr.top_tags(_statuses(spark, folder), "ingested_at", 10, SLIDE)


def status_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Core trend job: top ten over 60 s and 10 s per 5-second tick, with distinct totals."""
    return tr.trends(_statuses(spark, folder), "ingested_at", tr.HORIZONS, SLIDE)


TICK_TOTALS_SQL = """
WITH bounds AS (
  SELECT min(epoch_us(ingested_at)) // 5000000 AS lo, max(epoch_us(ingested_at)) // 5000000 AS hi FROM statuses
), spine AS (
  SELECT h.horizon_s, t.tick * 5 AS window_end_s
  FROM bounds, (VALUES (60), (10)) h(horizon_s),
       LATERAL (SELECT unnest(range(lo + 1, hi + h.horizon_s // 5 + 1)) AS tick) t
), """ + STATUS_TAGS_CTE + """, counts AS (
  SELECT h.horizon_s, (pane + i) * 5 AS window_end_s, tag, count(*) AS n
  FROM tags, (VALUES (60), (10)) h(horizon_s), range(1, 13) r(i)
  WHERE i <= h.horizon_s // 5 GROUP BY ALL
), totals AS (
  SELECT horizon_s, window_end_s, sum(n) AS occurrences, count(*) AS distinct_tags FROM counts GROUP BY ALL
)
SELECT horizon_s, window_end_s, CAST(coalesce(occurrences, 0) AS BIGINT) AS occurrences,
       coalesce(distinct_tags, 0) AS distinct_tags
FROM spine LEFT JOIN totals USING (horizon_s, window_end_s)
"""


def tick_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and distinct tags per tick and horizon, empty windows as 0."""
    return tr.tick_totals(_statuses(spark, folder), "ingested_at", tr.HORIZONS, SLIDE)


# ---------------------------------------------------------------- previews and deduplication

BATCH_PREVIEW_SQL = """
SELECT (epoch_us(ingested_at) // 5000000 + 1) * 5 AS pane_end_s,
       row_number() OVER (PARTITION BY epoch_us(ingested_at) // 5000000
                          ORDER BY ingested_at, post_id, text NULLS FIRST) AS rn,
       post_id, text
FROM statuses QUALIFY rn <= 10
"""


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First ten statuses of each 5-second arrival pane, as a batch's sample print shows."""
    order = [F.col("ingested_at").asc(), F.col("post_id").asc(), F.col("text").asc_nulls_first()]
    return (first_per_pane(_statuses(spark, folder), "ingested_at", SLIDE, order)
            .select("pane_end_s", "rn", "post_id", "text"))


DISTINCT_STATUSES_SQL = """
SELECT post_id, user_id, created_at, ingested_at, lang, text, hashtags, retweet_of, source
FROM statuses
QUALIFY row_number() OVER (
  PARTITION BY post_id
  ORDER BY ingested_at, text NULLS FIRST, user_id NULLS FIRST, created_at NULLS FIRST, lang NULLS FIRST,
           hashtags NULLS FIRST, retweet_of NULLS FIRST, source NULLS FIRST) = 1
"""


def distinct_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per post_id, its first delivery (earliest arrival, then text, nulls first)."""
    return first_delivery(_statuses(spark, folder))


FIRST_DELIVERY_TAGS_CTE = """firsts AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, text NULLS FIRST) = 1
), tags AS (
  SELECT epoch_us(ingested_at) // 5000000 AS pane, tag
  FROM (SELECT ingested_at, unnest(string_split(text, ' ')) AS tag FROM firsts)
  WHERE starts_with(tag, '#')
)"""

DEDUP_STATUS_TRENDS_SQL = _trends_sql(FIRST_DELIVERY_TAGS_CTE, 5)


def dedup_status_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Trend top ten over 60 s and 10 s counting every status once, at its first delivery."""
    # Only the columns the count reads travel through the deduplication shuffle.
    firsts = first_delivery(_statuses(spark, folder).select("post_id", "ingested_at", "text"))
    return tr.trends(firsts, "ingested_at", tr.HORIZONS, SLIDE)


EVENT_TIME_TAGS_CTE = """firsts AS (
  SELECT * FROM statuses
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY ingested_at, text NULLS FIRST) = 1
), tags AS (
  SELECT epoch_us(created_at) // 5000000 AS pane, tag
  FROM (SELECT created_at, unnest(string_split(text, ' ')) AS tag FROM firsts)
  WHERE starts_with(tag, '#')
)"""

EVENT_TIME_TOP_TAGS_60S_SQL = _top_sql(EVENT_TIME_TAGS_CTE, 60, 5)


def event_time_top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten over 60 s by posting time, each status once; late arrivals count where they were posted."""
    firsts = first_delivery(_statuses(spark, folder).select("post_id", "ingested_at", "text", "created_at"))
    return tr.top_tags(firsts, "created_at", 60, SLIDE)


# ---------------------------------------------------------------- approximate answers for very many tags

def approx_distinct_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct hashtags over 60 s per tick, from mergeable per-pane HLL sketches."""
    occ = tr.tag_occurrences(_statuses(spark, folder), "ingested_at")
    return approx_distinct_per_window(occ, "t", 60, SLIDE)


def approx_top_tags_60s(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate top ten over 60 s per tick from per-pane frequent-items sketches."""
    occ = tr.tag_occurrences(_statuses(spark, folder), "ingested_at")
    return approx_top_per_window(occ, "t", 60, SLIDE)


# ---------------------------------------------------------------- report and keyword filter

TREND_REPORT_SQL = """
WITH bounds AS (
  SELECT min(epoch_us(ingested_at)) // 5000000 AS lo, max(epoch_us(ingested_at)) // 5000000 AS hi FROM statuses
), spine AS (
  SELECT h.horizon_s, t.tick * 5 AS window_end_s
  FROM bounds, (VALUES (60), (10)) h(horizon_s),
       LATERAL (SELECT unnest(range(lo + 1, hi + h.horizon_s // 5 + 1)) AS tick) t
), """ + STATUS_TAGS_CTE + """, counts AS (
  SELECT h.horizon_s, (pane + i) * 5 AS window_end_s, tag, count(*) AS n
  FROM tags, (VALUES (60), (10)) h(horizon_s), range(1, 13) r(i)
  WHERE i <= h.horizon_s // 5 GROUP BY ALL
), totals AS (
  SELECT horizon_s, window_end_s, count(*) AS distinct_tags FROM counts GROUP BY ALL
)
SELECT horizon_s, window_end_s, CAST(0 AS BIGINT) AS line_no,
       'Popular topics in last ' || horizon_s || ' seconds (' || coalesce(distinct_tags, 0) || ' total):' AS line
FROM spine LEFT JOIN totals USING (horizon_s, window_end_s)
UNION ALL
SELECT horizon_s, window_end_s, rnk AS line_no, tag || ' (' || n || ' tweets)' AS line
FROM (SELECT *, row_number() OVER (PARTITION BY horizon_s, window_end_s ORDER BY n DESC, tag) AS rnk FROM counts)
WHERE rnk <= 10
"""


def trend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered trend report lines per horizon and tick, every tick with a header."""
    return trend_report_lines(_statuses(spark, folder), "ingested_at", tr.HORIZONS, SLIDE)


KEYWORD_POSTS_SQL = r"""
WITH phrases AS (
  SELECT DISTINCT list_sort(list_distinct(list_transform(
           regexp_extract_all(phrase, '[\p{L}\p{Nd}_]+'), lambda w: lower(w)))) AS pw
  FROM keywords WHERE active AND len(regexp_extract_all(phrase, '[\p{L}\p{Nd}_]+')) > 0
), posts AS (
  SELECT post_id, ingested_at, text,
         list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}_]+'), lambda w: lower(w)) AS words
  FROM statuses
)
SELECT post_id, ingested_at, text FROM posts
WHERE (SELECT count(*) FROM phrases) = 0
   OR EXISTS (SELECT 1 FROM phrases WHERE list_has_all(posts.words, phrases.pw))
"""


def keyword_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses matching any active tracked keyword or phrase (the live feed's track filter)."""
    posts = _statuses(spark, folder).select("post_id", "ingested_at", "text")
    return track(posts, read_table(spark, folder, "keywords"))


RISING_TAGS_SQL = """
WITH tags AS (SELECT epoch_us(ingested_at) // 5000000 AS pane, tag
              FROM (SELECT ingested_at, unnest(string_split(text, ' ')) AS tag FROM statuses)
              WHERE starts_with(tag, '#')),
panes AS (SELECT pane, tag, count(*) AS n FROM tags GROUP BY ALL),
ticks AS (SELECT pane + 1 + i AS tick, tag, i, n FROM panes, unnest(range(24)) AS r(i)),
gains AS (SELECT tick * 5 AS window_end_s, tag, CAST(coalesce(sum(n) FILTER (i < 12), 0) AS BIGINT) AS n,
                 CAST(coalesce(sum(n) FILTER (i >= 12), 0) AS BIGINT) AS n_before FROM ticks GROUP BY ALL)
SELECT window_end_s, row_number() OVER (PARTITION BY window_end_s ORDER BY n - n_before DESC, tag) AS rnk,
       tag, n, n_before, n - n_before AS rise
FROM gains WHERE n > n_before QUALIFY rnk <= 10
"""


def rising_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tags that gained most over the last 60 seconds against the 60 before, at each 5-second tick.

    Counts over 60 and 120 seconds come from one plan; their difference is the minute before.
    """
    posts = read_table(spark, folder, "statuses").select("ingested_at", "text")
    counts = tr.trend_counts(posts, "ingested_at", (120, 60), 5)
    recent = F.when(F.col("horizon_s") == 60, F.col("n")).otherwise(0)
    gains = (counts.groupBy("window_end_s", "tag").agg(F.sum(recent).alias("n"), F.sum("n").alias("both"))
             .withColumn("n_before", F.col("both") - 2 * F.col("n"))
             .withColumn("rise", F.col("n") - F.col("n_before")).where("rise > 0"))
    ranked = top_k(gains, ["window_end_s"], 10, n="rise")
    return ranked.select("window_end_s", "rnk", "tag", "n", "n_before", "rise")


KEYWORD_TOP_TAGS_SQL = """
WITH posts AS (SELECT row_number() OVER () AS id, text, list_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]+'))
                      AS words FROM statuses WHERE text IS NOT NULL),
phrases AS (SELECT keyword_id, phrase, list_distinct(regexp_extract_all(lower(phrase), '[\\p{L}\\p{N}_]+')) AS words
            FROM keywords WHERE active AND phrase IS NOT NULL),
hits AS (SELECT keyword_id, phrase, id, text FROM phrases JOIN posts
         ON len(phrases.words) > 0 AND list_has_all(posts.words, phrases.words)),
sizes AS (SELECT keyword_id, count(*) AS posts FROM hits GROUP BY keyword_id),
tags AS (SELECT keyword_id, phrase, unnest(string_split(text, ' ')) AS tag FROM hits)
SELECT keyword_id, phrase, posts, row_number() OVER (PARTITION BY keyword_id ORDER BY count(*) DESC, tag) AS rnk,
       tag, count(*) AS n
FROM tags JOIN sizes USING (keyword_id) WHERE starts_with(tag, '#') GROUP BY keyword_id, phrase, posts, tag
QUALIFY rnk <= 10
"""


def keyword_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """For each tracked keyword, the posts that match it and the ten hashtags most used in them."""
    keywords = read_table(spark, folder, "keywords")
    phrases = keywords.where("active").select("keyword_id", "phrase", phrase_key("phrase").alias("key")).where("key != ''")
    found = F.explode(matched_phrases(active_phrases(keywords))).alias("key")
    matched = read_table(spark, folder, "statuses").select("text", found)
    sizes = matched.groupBy("key").agg(F.count(F.lit(1)).alias("posts"))
    tags = tag_ops.hashtags(matched, keep=["key"]).groupBy("key", "tag").agg(F.count(F.lit(1)).alias("n"))
    return (top_k(tags, ["key"], 10).join(sizes, "key").join(phrases, "key")
            .select("keyword_id", "phrase", "posts", "rnk", "tag", "n"))
