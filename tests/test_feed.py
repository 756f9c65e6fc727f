"""Feed line routing: statuses, notices and rejects.  All lines are made up for the test."""

import datetime as dt

from tagpulse.sources import feed

LINES = [
    '{"kind": "status", "post_id": 1, "user_id": 2, "ts": "2026-05-04T12:00:00.125Z", "text": "#a caf\\u00e9", "hashtags": ["a"], "geo": {"x": 1}}',
    '{"kind": "status", "post_id": 3, "user_id": 4, "ts": "2026-05-04T12:00:01", "text": null}',
    '{"kind": "status", "post_id": 5, "user_id": 6, "ts": "not a time", "text": "x"}',
    '{"kind": "delete", "status_id": 9}',
    '{"kind": "limit", "limited": 12}',
    '{"kind": "scrub_geo", "user_id": 6, "up_to_status_id": 77}',
    '{"kind": "stall", "message": "falling behind"}',
    '{"kind": "status", "post_id": 8, "user_id"',
    '[1, 2]',
    '"just text"',
    '{"no_kind": 1}',
    '{"kind": null}',
    '{"kind": 5}',
    '',
    '{"kind": "delete", "status_id": "abc"}',
]


def _lines(spark):
    t = dt.datetime(2026, 5, 4, 12, 0, 5)
    return spark.createDataFrame([("f1", t, line) for line in LINES],
                                 "file_name string, received_at timestamp, line string")


def test_every_line_goes_to_exactly_one_route(spark):
    lines = _lines(spark)
    s, n, r = (feed.feed_statuses(lines).count(), feed.feed_notices(lines).count(),
               feed.feed_rejects(lines).count())
    assert (s, n, r) == (3, 5, 7)


def test_status_fields(spark):
    rows = {r["post_id"]: r for r in feed.feed_statuses(_lines(spark)).collect()}
    assert rows[1]["text"] == "#a café" and rows[1]["hashtags"] == ["a"]
    assert rows[1]["ts"] == dt.datetime(2026, 5, 4, 12, 0, 0, 125000)
    assert rows[3]["text"] is None and rows[3]["hashtags"] is None
    assert rows[3]["ts"] == dt.datetime(2026, 5, 4, 12, 0, 1)
    assert rows[5]["ts"] is None


def test_notice_payloads(spark):
    notices = feed.feed_notices(_lines(spark)).collect()
    deletes = sorted((r["status_id"] is None, r["status_id"]) for r in notices if r["kind"] == "delete")
    assert deletes == [(False, 9), (True, None)]
    rows = {r["kind"]: r for r in notices}
    assert rows["limit"]["limited"] == 12
    assert rows["scrub_geo"]["user_id"] == 6 and rows["scrub_geo"]["up_to_status_id"] == 77
    assert rows["stall"]["message"] == "falling behind"


def test_rejects_keep_lines_unchanged(spark):
    rejected = sorted(r["line"] for r in feed.feed_rejects(_lines(spark)).collect())
    assert rejected == sorted([LINES[7], LINES[8], LINES[9], LINES[10], LINES[11], LINES[12], LINES[13]])


def test_text_after_the_object_rejects_the_line(spark):
    first = '{"kind": "status", "post_id": 1}'
    rows = [(first,), (f" {first} ",), (f"{first} junk",), (first + first,), (f"{first}, {first}",), (f"{first}]",)]
    routed = feed.parse_feed(spark.createDataFrame(rows, "line string")).select("line", "route").collect()
    assert [row["line"] for row in routed if row["route"] == "status"] == [first, f" {first} "]
    assert sum(row["route"] == "reject" for row in routed) == 4


def test_keys_may_repeat_and_the_last_value_counts(spark):
    rows = [('{"kind": "delete", "kind": "status", "post_id": 1, "post_id": 2}',),
            ('{"kind": "status", "post_id": 3, "place": {"x": 1, "x": 2}}',),
            ('{"kind": "status", "post_id": 6}, "end of feed line"',), ('{"kind": "status", "post_id": 6}} x',),
            ('{"kind": "status", "post_id": 6}] x',), ("{'kind': 'status'}",)]
    routed = feed.parse_feed(spark.createDataFrame(rows, "line string")).select("route", "rec.post_id").collect()
    assert [tuple(row) for row in routed[:2]] == [("status", 2), ("status", 3)]
    assert {row["route"] for row in routed[2:]} == {"reject"}


def test_a_filter_on_the_route_does_not_parse_again(spark):
    plan = feed.feed_statuses(_lines(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
