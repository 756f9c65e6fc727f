"""Taking in broker topics by repeated batch runs, each storing only records that no earlier run has read.

A run stores its new records and the offsets they had, both in folders of their own.
Offsets are kept as intervals: unbroken runs of them within a block of a partition.  Those
of all earlier runs together say what has been read, also where gaps were filled
later.  A record is looked up among the intervals of its own block, so no task handles a
whole partition.  A failed run is repeated as it was and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.sources.messages import POSITION
from tagpulse.sources.tables import LANDED_MESSAGE_SCHEMA, read_stored

PLACE = ["topic", "partition"]

# Offsets of a partition that are looked up and compared together.
BLOCK = 100_000

OFFSET_SCHEMA = "topic string, partition int, block bigint, first bigint, last bigint, run int"
REPORT_SCHEMA = "topic string, partition int, new_records bigint, repeated bigint, filled bigint, missing bigint, run int"


def read_offsets(spark: SparkSession, root: str) -> DataFrame:
    """The intervals of offsets read so far, with the run that read them; no two overlap."""
    return read_stored(spark, f"{root}/offsets", OFFSET_SCHEMA)


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """Every record once, with the run that took it in."""
    return read_stored(spark, f"{root}/records", f"{LANDED_MESSAGE_SCHEMA}, run int")


def _unread(rows: DataFrame, read: DataFrame) -> DataFrame:
    """The first delivery of each record whose offset is in none of the intervals."""
    columns = ["landed_at", "timestamp", "value", "key"]
    first = (rows.groupBy(*POSITION).agg(F.min(F.struct(*columns)).alias("_first"))
             .select(*POSITION, "_first.*", F.expr(f"offset div {BLOCK}").alias("block")))
    spans = read.groupBy(*PLACE, "block").agg(F.collect_list(F.struct("first", "last")).alias("_spans"))
    known = F.exists("_spans", lambda span: F.col("offset").between(span["first"], span["last"]))
    return first.join(spans, [*PLACE, "block"], "left").where(~F.coalesce(known, F.lit(False))).drop("_spans")


def _intervals(records: DataFrame) -> DataFrame:
    """Unbroken runs of offsets, each within its block."""
    order = F.row_number().over(Window.partitionBy(*PLACE, "block").orderBy("offset"))
    return (records.select(*PLACE, "block", "offset", (F.col("offset") - order).alias("_run"))
            .groupBy(*PLACE, "block", "_run").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            .drop("_run"))


def take_in(rows: DataFrame, root: str, run: int) -> None:
    """Store the records of ``rows`` that no run before ``run`` has read, and report on each partition.

    ``rows`` are broker records with ``landed_at``; of several deliveries in one run the first to
    land is kept.  Runs are taken in ascending order; only the last one may be repeated.
    """
    spark = rows.sparkSession
    earlier = read_offsets(spark, root).where(F.col("run") < run)
    new = _unread(rows, earlier)
    new.write.mode("overwrite").parquet(f"{root}/records/run={int(run)}")
    new = spark.read.schema(f"{LANDED_MESSAGE_SCHEMA}, block bigint").parquet(f"{root}/records/run={int(run)}")
    _intervals(new).write.mode("overwrite").parquet(f"{root}/offsets/run={int(run)}")
    _report(rows, read_offsets(spark, root).where(F.col("run") <= run), run).write.mode("overwrite").parquet(
        f"{root}/reports/run={int(run)}")


def _report(rows: DataFrame, read: DataFrame, run: int) -> DataFrame:
    """Per partition with rows in the run: new and repeated ones, gaps filled, and offsets still missing."""
    size, is_new = F.col("last") - F.col("first") + 1, F.col("run") == run
    reached = read.where(~is_new).groupBy(*PLACE).agg(F.max("last").alias("_reached"))
    filled = F.greatest(F.least("last", "_reached") - F.col("first") + 1, F.lit(0))
    totals = read.join(reached, PLACE, "left").groupBy(*PLACE).agg(
        F.coalesce(F.sum(F.when(is_new, size)), F.lit(0)).alias("new_records"),
        F.coalesce(F.sum(F.when(is_new & F.col("_reached").isNotNull(), filled)), F.lit(0)).alias("filled"),
        (F.max("last") - F.min("first") + 1 - F.sum(size)).alias("missing"))
    return rows.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_rows")).join(totals, PLACE).select(
        *PLACE, "new_records", (F.col("_rows") - F.col("new_records")).alias("repeated"), "filled", "missing")


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, f"{root}/reports", REPORT_SCHEMA)
