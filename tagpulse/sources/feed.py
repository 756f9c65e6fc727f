"""The live feed: JSON lines landed by the feed listener.

Every line is parsed once with a fixed schema (no inference) and routed to
exactly one of three outputs:

* statuses - objects whose ``kind`` is the string ``status``;
* notices  - objects whose ``kind`` is any other string (deletions, rate
  limits, geo scrubs, stalls); they are recorded and never change a count;
* rejects  - everything else: broken or truncated JSON, non-objects, or a
  missing, null or non-string ``kind``.  They are quarantined for
  inspection instead of failing the job.

A field of the wrong JSON type (say a quoted ``post_id``) does not reject the
line; that field alone reads as null.  Of a repeated key, the last value counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The union of every record kind's fields.  ``kind`` is read as a variant so a
# non-string kind (a number, a list) can be told apart from a string.
FEED_RECORD_SCHEMA = (
    "kind variant, post_id bigint, user_id bigint, ts string, text string, "
    "hashtags array<string>, status_id bigint, limited bigint, up_to_status_id bigint, "
    "message string, geo struct<lat double, lon double>"
)

_ZONE = r"(?i)(z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _utc_timestamp(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without a zone is read as UTC."""
    zoned = F.when(text.rlike(_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return zoned.try_cast("timestamp")


def _is_one_object(line: Column) -> Column:
    """Whether the text is one JSON object and nothing else; keys may repeat.

    Spark's parsers stop after the first value.  So the line is put into an array and
    into an object.  Text after the value can end one of the two early, but not both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}")))) == 1
    return in_array & in_object & F.ltrim(line, F.lit(" \t\r\n")).startswith("{")


def parse_feed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rec`` (the parsed record) and ``route`` (status, notice or reject).

    Parsing stands behind a generator: a filter on the route cannot copy it, so
    each line is parsed once.
    """
    line = F.col(line_col)
    rec = F.from_json(line, FEED_RECORD_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    parsed = lines.select("*", F.inline(F.array(F.struct(rec.alias("rec"), _is_one_object(line).alias("_alone")))))
    kind_is_string = F.schema_of_variant(F.col("rec.kind")) == F.lit("STRING")
    kind = F.variant_get(F.col("rec.kind"), "$", "string")
    readable = F.coalesce(F.col("_alone") & kind_is_string, F.lit(False))
    route = (F.when(~readable, F.lit("reject"))
             .when(kind == F.lit("status"), F.lit("status"))
             .otherwise(F.lit("notice")))
    return parsed.withColumns({"kind": F.when(readable, kind), "route": route}).drop("_alone")


def feed_statuses(lines: DataFrame) -> DataFrame:
    """Typed status rows: post_id, user_id, ts, text, hashtags, received_at, file_name."""
    return (parse_feed(lines)
            .where(F.col("route") == "status")
            .select(F.col("rec.post_id").alias("post_id"),
                    F.col("rec.user_id").alias("user_id"),
                    _utc_timestamp(F.col("rec.ts")).alias("ts"),
                    F.col("rec.text").alias("text"),
                    F.col("rec.hashtags").alias("hashtags"),
                    "received_at", "file_name"))


def feed_notices(lines: DataFrame) -> DataFrame:
    """Control notices, one row per notice line, payload fields where present."""
    return (parse_feed(lines)
            .where(F.col("route") == "notice")
            .select("kind",
                    F.col("rec.status_id").alias("status_id"),
                    F.col("rec.limited").alias("limited"),
                    F.col("rec.user_id").alias("user_id"),
                    F.col("rec.up_to_status_id").alias("up_to_status_id"),
                    F.col("rec.message").alias("message"),
                    "received_at"))


def feed_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not a readable feed record, copied unchanged."""
    return (parse_feed(lines)
            .where(F.col("route") == "reject")
            .select("file_name", "received_at", "line"))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Append rejected lines to a quarantine table for later inspection."""
    feed_rejects(lines).write.mode("append").parquet(path)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its route, its kind (null for rejects) and the typed fields of its record."""
    rec = F.col("rec")
    return parse_feed(lines).select(
        "route", "kind", "file_name", "received_at", "line", rec["post_id"].alias("post_id"),
        rec["user_id"].alias("user_id"), _utc_timestamp(rec["ts"]).alias("ts"), rec["text"].alias("text"),
        rec["hashtags"].alias("hashtags"), rec["geo"]["lat"].alias("lat"), rec["geo"]["lon"].alias("lon"),
        rec["status_id"].alias("status_id"), rec["limited"].alias("limited"),
        rec["up_to_status_id"].alias("up_to_status_id"), rec["message"].alias("message"))


def land_feed(lines: DataFrame, path: str, mode: str = "append") -> None:
    """Parse feed lines once and land every line under ``path/route=<status|notice|reject>``.

    One scan and one parse feed all three outputs; each route folder is then
    a table of its own (see ``read_landed_route``).  Rejected lines keep
    their raw text for inspection.
    """
    raw = F.when(F.col("route") == "reject", F.col("line"))
    typed_lines(lines).withColumn("line", raw).write.mode(mode).partitionBy("route").parquet(path)


_ROUTE_COLUMNS = {
    "status": ["post_id", "user_id", "ts", "text", "hashtags", "received_at", "file_name"],
    "notice": ["kind", "status_id", "limited", "user_id", "up_to_status_id", "message", "received_at"],
    "reject": ["file_name", "received_at", "line"],
}


def read_landed_route(spark, path: str, route: str) -> DataFrame:
    """One route of a landed feed, with the columns of feed_statuses, feed_notices or feed_rejects."""
    return (spark.read.parquet(path).where(F.col("route") == route)
            .select(*_ROUTE_COLUMNS[route]))
