"""The stored table of posts against a plain-Python reading.  All lines are made up for the test."""

import datetime as dt
import json
import random

import pytest

from tagpulse.operators import post_table
from tagpulse.plans import feed_jobs

T = dt.datetime(2026, 5, 4, 12, 0, 0)


def status(post, user=1, text="x", second=0, **more):
    return second, json.dumps({"kind": "status", "post_id": post, "user_id": user, "ts": "2026-05-04T12:00:00Z",
                               "text": text, "hashtags": ["a"], **more})


def notice(kind, second=0, **more):
    return second, json.dumps({"kind": kind, **more})


GEO = {"geo": {"lat": 1.5, "lon": -2}}


def generated(seed):
    source = random.Random(seed)
    lines = [status(source.randrange(40), source.randrange(5), str(source.randrange(3)), source.randrange(6),
                    **source.choice([{}, GEO, {"geo": None}])) for _ in range(150)]
    lines += [notice("delete", source.randrange(6), status_id=source.randrange(60)) for _ in range(10)]
    lines += [notice("scrub_geo", 3, user_id=user, up_to_status_id=source.randrange(40)) for user in (0, 1, 1, 3)]
    return lines + [notice("delete"), notice("scrub_geo", user_id=2), notice("limit", limited=1),
                    status(None), status(50, None, **GEO), (0, '{"kind": "status", "post_id": 51} and more'), (0, "{")]


def expected(lines):
    found, deleted, scrubs = {}, set(), []
    for second, line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if record["kind"] == "delete":
            deleted.add(record.get("status_id"))
        elif record["kind"] == "scrub_geo" and record.get("up_to_status_id") is not None:
            scrubs.append((record["user_id"], record["up_to_status_id"]))
        elif record["kind"] == "status" and record["post_id"] is not None:
            post = record["post_id"]
            found[post] = min(found.get(post, (9, "")), (second, line))
    rows = {}
    for post, (_, line) in found.items():
        record = json.loads(line)
        geo = record.get("geo") or {}
        if post in deleted:
            continue
        if any(user == record["user_id"] and post <= last for user, last in scrubs):
            geo = {}
        rows[post] = (record["user_id"], record["text"], record["hashtags"], geo.get("lat"), geo.get("lon"))
    return rows


def frame(spark, lines):
    return spark.createDataFrame([("f", T + dt.timedelta(seconds=s), line) for s, line in lines],
                                 "file_name string, received_at timestamp, line string")


def current(spark, root):
    rows = post_table.current_posts(spark, root).collect()
    assert len({r.post_id for r in rows}) == len(rows)
    return {r.post_id: (r.user_id, r.text, r.hashtags, r.lat, r.lon) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_any_runs_give_the_same_table(spark, scratch, seed):
    lines = generated(seed)
    want = expected(lines)
    for runs in (1, 3):
        random.Random(runs).shuffle(lines)
        root = f"{scratch}/{runs}"
        for run in range(runs):
            post_table.merge_lines(frame(spark, lines[run::runs]), root, run)
        post_table.merge_lines(frame(spark, lines[0::runs]), root, 0)  # a run that is repeated
        assert current(spark, root) == want


def test_folded_runs_remember_notices_but_not_what_they_removed(spark, scratch):
    old, new = f"{scratch}/old", f"{scratch}/new"
    first = [status(1, 1, **GEO), status(2, 1, **GEO), status(3, 2, **GEO), notice("delete", status_id=1),
             notice("delete", status_id=7), notice("scrub_geo", user_id=1, up_to_status_id=9)]
    later = [status(1, 1, second=5), status(7, 2, second=5), status(8, 1, second=5, **GEO), status(10, 1, second=5, **GEO)]
    post_table.merge_lines(frame(spark, first), old, 0)
    post_table.fold_runs(spark, old, new)
    stored = spark.read.parquet(new)
    assert stored.where("post_id = 1 or (post_id = 2 and (lat is not null or line is not null))").count() == 0
    post_table.merge_lines(frame(spark, later), new, 1)
    assert current(spark, new) == expected(first + later)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_landed_feed(spark, data_root, folder):
    lines = [(r.received_at, r.line) for r in spark.read.parquet(f"{data_root}/{folder}/feed_lines.parquet").collect()]
    rows = feed_jobs.current_feed_posts(spark, f"{data_root}/{folder}").collect()
    deleted = {json.loads(line).get("status_id") for _, line in lines if '"delete"' in line and line.endswith("}")}
    posts = set()
    for _, line in lines:
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if record.get("kind") == "status":
            posts.add(record.get("post_id"))
    assert sorted(r.post_id for r in rows) == sorted(posts - deleted - {None})
