"""Landed tables and their fixed schemas.

Each input lands as a Parquet table named after what it holds.  Streams read
the same layouts from a folder with ``readStream``, which needs the schema up
front, so the schemas are spelled out here rather than inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_SCHEMA = (
    "post_id bigint, user_id bigint, created_at timestamp, ingested_at timestamp, "
    "lang string, text string, hashtags array<string>, retweet_of bigint, source string"
)
FEED_LINE_SCHEMA = "file_name string, received_at timestamp, line string"
ENVELOPE_SCHEMA = "headers map<string,string>, body binary, ts timestamp"
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
LANDED_MESSAGE_SCHEMA = f"landed_at timestamp, {MESSAGE_SCHEMA}"
KEYWORD_SCHEMA = "keyword_id bigint, phrase string, added_at timestamp, active boolean"

SCHEMAS = {
    "statuses": STATUS_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "envelopes": ENVELOPE_SCHEMA,
    "messages": MESSAGE_SCHEMA,
    "landed_messages": LANDED_MESSAGE_SCHEMA,
    "keywords": KEYWORD_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed table ``name`` below ``folder``.

    Known tables are read with their fixed schema: a drifted type fails at the
    scan instead of deep in a job, and further columns are left unread.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that earlier runs have written; empty before the first one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def time_spans(table: DataFrame, time_col: str, spans: int) -> list[DataFrame]:
    """The table's rows in ``spans`` equal spans of time, in order; rows without a time are left out.

    A backlog is taken in span by span, so that a failure repeats one span only.  The
    bounds are filters on the time column, which a Parquet scan can use to skip row groups.
    """
    time = F.col(time_col)
    low, high = table.agg(F.min(F.unix_micros(time)), F.max(F.unix_micros(time))).first()
    if low is None:
        return []
    cuts = [low + (high + 1 - low) * i // spans for i in range(spans + 1)]
    return [table.where((time >= F.timestamp_micros(F.lit(a))) & (time < F.timestamp_micros(F.lit(b))))
            for a, b in zip(cuts, cuts[1:])]
