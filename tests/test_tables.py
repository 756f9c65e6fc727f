"""Stored outputs: routed feed landing, versioned first-delivery merges, top tables."""

import os

from pyspark.sql import functions as F

from tagpulse.operators.dedup import first_delivery, merge_into_versions
from tagpulse.plans import status_jobs, trends as tr
from tagpulse.sources import feed
from tagpulse.sources.tables import read_table


def test_land_feed_routes_equal_the_readers(spark, sf01, scratch):
    lines = read_table(spark, sf01, "feed_lines")
    path = os.path.join(scratch, "feed")
    feed.land_feed(lines, path)
    for route, fn in (("status", feed.feed_statuses), ("notice", feed.feed_notices), ("reject", feed.feed_rejects)):
        got = sorted(map(repr, feed.read_landed_route(spark, path, route).collect()))
        assert got == sorted(map(repr, fn(lines).collect()))


def test_merging_in_batches_equals_one_pass(spark, sf01, scratch):
    statuses = read_table(spark, sf01, "statuses")
    us = F.unix_micros("ingested_at")
    lo, hi = statuses.select(F.min(us), F.max(us)).first()
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    root = os.path.join(scratch, "firsts")
    path, version = None, 0
    for part in (statuses.where(us < cut1), statuses.where((us >= cut1) & (us < cut2)), statuses.where(us >= cut2)):
        path = merge_into_versions(spark, root, part, version)
        version += 1
    got = sorted(map(repr, spark.read.parquet(path).collect()))
    assert got == sorted(map(repr, first_delivery(statuses).collect()))


def test_write_top_partitions_by_horizon(spark, sf01, scratch):
    path = os.path.join(scratch, "top")
    tr.write_top(status_jobs.status_trends(spark, sf01), path)
    stored = spark.read.parquet(path)
    assert sorted(p for p in os.listdir(path) if p.startswith("horizon_s=")) == ["horizon_s=10", "horizon_s=60"]
    assert stored.count() == status_jobs.status_trends(spark, sf01).count()


def test_feed_job_end_to_end(spark, sf01, scratch):
    from tagpulse.plans import feed_jobs
    stored = feed_jobs.run_status_feed_job(spark, sf01, os.path.join(scratch, "feed_job"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, feed_jobs.status_feed_trends(spark, sf01).collect()))
    rejects = feed.read_landed_route(spark, os.path.join(scratch, "feed_job", "feed"), "reject")
    assert rejects.count() == feed_jobs.feed_rejects(spark, sf01).count()
    report = spark.read.parquet(os.path.join(scratch, "feed_job", "report"))
    assert report.count() == feed_jobs.status_feed_report(spark, sf01).count()


def test_envelope_job_end_to_end(spark, sf01, scratch):
    from tagpulse.plans import envelope_jobs
    stored = envelope_jobs.run_envelope_job(spark, sf01, os.path.join(scratch, "env_job"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, envelope_jobs.envelope_trends(spark, sf01).collect()))
    volume = spark.read.parquet(os.path.join(scratch, "env_job", "volume"))
    assert volume.count() == envelope_jobs.envelope_volume(spark, sf01).count()


def test_batch_command_line_writes_the_job(spark, sf01, scratch):
    from tagpulse.__main__ import available_jobs, main
    assert len(available_jobs()) >= 45
    out = os.path.join(scratch, "cli_top")
    main(["top_tags_60s", sf01, "--out", out])
    stored = sorted(map(tuple, spark.read.parquet(out).collect()))
    assert stored == sorted(map(tuple, status_jobs.top_tags_60s(spark, sf01).collect()))
