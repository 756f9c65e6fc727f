"""A stored table of the feed's posts that honours the feed's notices.

Notices act on posts already stored and on posts still to come: a deletion removes a
post whenever it arrives, and a geo scrub blanks the locations of a user's posts up
to a given id.  Of several deliveries of a post the first one counts.

Each run adds its lines as they are, typed, in a folder of its own.  Reading folds all
runs together: the least delivery of each post, all deletions, the furthest scrub of each
user.  None of these depends on the order of lines or runs, and a run that is repeated
replaces its own folder, so neither stops nor late files change the table.  A run costs
what its new lines cost.  ``fold_runs`` rewrites the runs so far as one; deleted
posts and scrubbed locations are then no longer stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.dedup import first_delivery
from tagpulse.sources.feed import typed_lines

POST_COLUMNS = ["post_id", "user_id", "ts", "text", "hashtags", "lat", "lon"]

KINDS = ("status", "delete", "scrub_geo")

STORED_SCHEMA = ("post_id bigint, user_id bigint, ts timestamp, text string, hashtags array<string>, lat double, "
                 "lon double, received_at timestamp, line string, status_id bigint, up_to_status_id bigint, "
                 "kind string, run int")


def _write(rows: DataFrame, root: str, run: int) -> None:
    columns = [f.strip().split()[0] for f in STORED_SCHEMA.split(", ")][:-1]
    rows.select(*columns).write.mode("overwrite").partitionBy("kind").parquet(f"{root.rstrip('/')}/run={int(run)}")


def merge_lines(lines: DataFrame, root: str, run: int) -> None:
    """Add raw feed lines to the table at ``root`` as run ``run``; repeating a run replaces it."""
    _write(typed_lines(lines).where(F.col("kind").isin(*KINDS)), root, run)


def _fold(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The posts as notices leave them, the deletions, and each user's furthest scrub."""
    stored = spark.read.schema(STORED_SCHEMA).parquet(root)
    deleted = (stored.where((F.col("kind") == "delete") & F.col("status_id").isNotNull())
               .select(F.col("status_id").alias("post_id")).distinct())
    scrubs = (stored.where((F.col("kind") == "scrub_geo") & F.col("user_id").isNotNull())
              .groupBy("user_id").agg(F.max("up_to_status_id").alias("up_to_status_id")))
    posts = stored.where((F.col("kind") == "status") & F.col("post_id").isNotNull()).select(
        *POST_COLUMNS, "received_at", "line")
    first = first_delivery(posts, time_col="received_at", text="line").join(deleted, "post_id", "left_anti")
    scrubbed = F.coalesce(F.col("post_id") <= F.col("up_to_status_id"), F.lit(False))
    kept = first.join(scrubs, "user_id", "left").withColumns(
        {c: F.when(~scrubbed, F.col(c)) for c in ("lat", "lon", "line")})
    return kept.drop("up_to_status_id"), deleted, scrubs


def current_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per post that is not deleted: post_id, user_id, ts, text, hashtags, lat, lon."""
    return _fold(spark, root)[0].select(*POST_COLUMNS)


def fold_runs(spark: SparkSession, root: str, dest: str) -> None:
    """Write the table at ``root`` to ``dest`` as run 0; later runs go on there.

    A scrubbed post loses its raw line too, as that holds the location.  Should another
    delivery of it turn up that landed in the same microsecond, the stored one stays.
    """
    posts, deleted, scrubs = _fold(spark, root)
    rows = (posts.withColumn("kind", F.lit("status"))
            .unionByName(deleted.select(F.col("post_id").alias("status_id"), F.lit("delete").alias("kind")), True)
            .unionByName(scrubs.withColumn("kind", F.lit("scrub_geo")), True))
    _write(rows, dest, 0)
