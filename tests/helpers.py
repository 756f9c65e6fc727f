import datetime as dt

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STATUS_DDL = ("post_id bigint, user_id bigint, created_at timestamp, ingested_at timestamp, lang string, "
              "text string, hashtags array<string>, retweet_of bigint, source string")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def epoch(seconds: float) -> int:
    return int(T0.timestamp() + seconds)


def statuses(spark, rows):
    """rows: (post_id, t_seconds, text, hashtags)."""
    data = [(pid, 7, at(t), at(t), "en", text, tags, None, None) for pid, t, text, tags in rows]
    return spark.createDataFrame(data, STATUS_DDL)


# The six golden posts: boundaries at 5 s, ties, a tagless post and a gap.
GOLDEN = [
    (1, 0.0, "#a #b", ["a", "b"]),
    (2, 4.999999, "#a #a", ["a", "a"]),
    (3, 5.0, "#b #A", ["b", "A"]),
    (4, 9.0, "no tags", []),
    (5, 10.0, "#c #a,", ["c", "a"]),
    (6, 31.0, "#a", ["a"]),
]


def sorted_rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
