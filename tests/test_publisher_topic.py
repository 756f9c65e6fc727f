"""A topic filled in several runs, and the trends read back from it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tagpulse.operators import publish
from tagpulse.operators.keywords import track
from tagpulse.plans import producer_jobs, trends
from tagpulse.sources.feed import feed_statuses
from tagpulse.sources.tables import read_table
from tagpulse.sources.topics import read_topic, write_messages

T = dt.datetime(2026, 5, 4, 12, 0, 0)


def add(spark, root, run, values):
    rows = [(i, v, T + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    messages = spark.createDataFrame(rows, "n int, value string, timestamp timestamp")
    write_messages(messages, root, "posts", run, [F.col("n")], partitions=3)


def test_offsets_run_on_from_run_to_run(spark, scratch):
    runs = [["a", None, "c", "d"], [], ["é", "f", "g", "h", "i", "j"], ["k"]]
    for run, values in enumerate(runs):
        add(spark, scratch, run, values)
    add(spark, scratch, 3, runs[3])  # the last run is repeated
    records = read_topic(spark, scratch).collect()
    assert {r.topic for r in records} == {"posts"}
    by_number = sorted((int(r.key), r.partition, r.offset, r.value and r.value.decode()) for r in records)
    sent = sum(runs, [])
    assert by_number == [(m, m % 3, m // 3, v) for m, v in enumerate(sent)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trends_read_from_the_topic_equal_those_of_the_messages(spark, data_root, scratch, folder):
    folder = f"{data_root}/{folder}"
    producer_jobs.run_publisher_topic(spark, folder, scratch)
    tracked = track(feed_statuses(read_table(spark, folder, "feed_lines")), read_table(spark, folder, "keywords"))
    sent = publish.per_entity(tracked, ["received_at", "text"])
    want = trends.trends(sent, "received_at", (60, 10), 2)
    top = spark.read.parquet(f"{scratch}/top").select(want.columns)
    assert sorted(map(tuple, top.collect())) == sorted(map(tuple, want.collect()))
    ticks = spark.read.parquet(f"{scratch}/volume").orderBy("window_end_s").collect()
    assert sum(r.n for r in ticks) == sent.count()
    assert [b.window_end_s - a.window_end_s for a, b in zip(ticks, ticks[1:])] == [2] * (len(ticks) - 1)
