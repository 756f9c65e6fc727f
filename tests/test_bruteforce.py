"""Jobs without SQL checked against plain-Python versions over the landed tables (sf0.01 and odd)."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tagpulse.plans import envelope_jobs, feed_jobs, message_jobs, producer_jobs

WORD = re.compile(r"[^\W]+", re.UNICODE)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _utc(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _parse(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("kind"), str):
        return None
    return obj


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _ts(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        return t
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_feed_posts(spark, folder):
    want = []
    for r in _table(folder, "feed_lines"):
        obj = _parse(r["line"])
        if obj is None or obj["kind"] != "status":
            continue
        tags = obj.get("hashtags")
        want.append((_int(obj.get("post_id")), _int(obj.get("user_id")), _ts(obj.get("ts")), obj.get("text"),
                     tuple(tags) if tags is not None else None, _utc(r["received_at"]), r["file_name"]))
    got = [tuple(_utc(x) if not isinstance(x, list) else tuple(x) for x in row)
           for row in feed_jobs.feed_posts(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_feed_notices_and_rejects(spark, folder):
    notices, rejects = [], []
    for r in _table(folder, "feed_lines"):
        obj = _parse(r["line"])
        if obj is None:
            rejects.append((r["file_name"], _utc(r["received_at"]), r["line"]))
        elif obj["kind"] != "status":
            notices.append((obj["kind"], _int(obj.get("status_id")), _int(obj.get("limited")),
                            _int(obj.get("user_id")), _int(obj.get("up_to_status_id")), obj.get("message"),
                            _utc(r["received_at"])))
    got_n = [tuple(_utc(x) for x in row) for row in feed_jobs.feed_notices(spark, folder).collect()]
    got_r = [tuple(_utc(x) for x in row) for row in feed_jobs.feed_rejects(spark, folder).collect()]
    assert sorted(got_n, key=repr) == sorted(notices, key=repr)
    assert sorted(got_r, key=repr) == sorted(rejects, key=repr)


def _dec(b):
    return None if b is None else b.decode("utf-8", "replace")


def test_envelope_text(spark, folder):
    want = [(_utc(r["ts"]), dict(r["headers"] or []).get("host"), _dec(r["body"]))
            for r in _table(folder, "envelopes")]
    got = [(_utc(r["ts"]), r["host"], r["text"]) for r in envelope_jobs.envelope_text(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_message_text_and_offsets(spark, folder):
    rows = _table(folder, "messages")
    want = [(r["topic"], r["partition"], r["offset"], _utc(r["timestamp"]), _dec(r["key"]), _dec(r["value"]))
            for r in rows]
    got = [tuple(_utc(x) for x in row) for row in message_jobs.message_text(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

    chosen = [w for w in want if w[0] in ("posts.tracked", "posts.replay")]
    bounds = {}
    for w in chosen:
        lo, hi = bounds.get(w[:2], (w[2], w[2]))
        bounds[w[:2]] = (min(lo, w[2]), max(hi, w[2]))
    start = {k: (lo + hi) // 2 for k, (lo, hi) in bounds.items()}
    once = {w[:3]: w for w in chosen if w[2] >= start[w[:2]]}
    got = [tuple(_utc(x) for x in row) for row in message_jobs.messages_from_offsets(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(once.values(), key=repr)


def test_publish_tagged_posts(spark, folder):
    phrases = []
    for k in _table(folder, "keywords"):
        if k["active"] and k["phrase"] is not None:
            words = {w.lower() for w in WORD.findall(k["phrase"])}
            if words:
                phrases.append(words)
    msgs = []
    for r in _table(folder, "feed_lines"):
        obj = _parse(r["line"])
        if obj is None or obj["kind"] != "status":
            continue
        text = obj.get("text")
        words = {w.lower() for w in WORD.findall(text)} if isinstance(text, str) else None
        if phrases and (words is None or not any(p <= words for p in phrases)):
            continue
        for pos, _ in enumerate(obj.get("hashtags") or []):
            msgs.append((_utc(r["received_at"]), _int(obj.get("post_id")), pos, text))
    msgs.sort(key=lambda m: (m[0], m[1], m[2]))
    want = [(str(i), m[1], m[2], m[3]) for i, m in enumerate(msgs)]
    got = [tuple(r) for r in producer_jobs.publish_tagged_posts(spark, folder).collect()]
    assert sorted(got, key=lambda g: int(g[0])) == want


def _trends(events, horizons, slide, k=10):
    """events: (epoch microseconds, text). Returns {(horizon, end): [(tag, n), ...]} and totals."""
    counts = {}
    for us, text in events:
        if text is None:
            continue
        first = (us // (slide * 1_000_000) + 1) * slide
        for tok in text.split(" "):
            if not tok.startswith("#"):
                continue
            for h in horizons:
                for end in range(first, first + h, slide):
                    counts.setdefault((h, end), {}).setdefault(tok, 0)
                    counts[(h, end)][tok] += 1
    out = []
    for (h, end), tags in counts.items():
        ranked = sorted(tags.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
        for rnk, (tag, n) in enumerate(ranked, 1):
            out.append((h, end, rnk, tag, n, len(tags)))
    return sorted(out)


def _us(t):
    return int(t.timestamp() * 1_000_000) if t.tzinfo else int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_envelope_trends(spark, folder):
    events = [(_us(r["ts"]), _dec(r["body"])) for r in _table(folder, "envelopes")]
    got = sorted(map(tuple, envelope_jobs.envelope_trends(spark, folder).collect()))
    assert got == _trends(events, (60, 10), 5)


def test_consumer_group_and_message_tops(spark, folder):
    rows = _table(folder, "messages")
    sub = [(_us(r["timestamp"]), _dec(r["value"])) for r in rows if r["topic"] in ("posts.tracked", "posts.tracked.eu")]
    got = sorted(map(tuple, message_jobs.consumer_group_trends(spark, folder).collect()))
    assert got == _trends(sub, (60, 10), 2)
    every = [(_us(r["timestamp"]), _dec(r["value"])) for r in rows]
    want60 = sorted((end, tag, n, rnk) for _, end, rnk, tag, n, _ in _trends(every, (60,), 2))
    got60 = sorted(map(tuple, message_jobs.message_top_tags_60s_2s(spark, folder).collect()))
    assert got60 == want60


def test_previews(spark, folder):
    env = sorted(((_us(r["ts"]), _dec(r["body"])) for r in _table(folder, "envelopes")),
                 key=lambda r: (r[0], (r[1] is not None, (r[1] or "").encode("utf-8"))))
    want, seen = [], {}
    for us, text in env:
        pane = (us // 5_000_000 + 1) * 5
        seen[pane] = seen.get(pane, 0) + 1
        if seen[pane] <= 10:
            want.append((pane, seen[pane], text))
    got = sorted(map(tuple, envelope_jobs.envelope_preview(spark, folder).collect()))
    assert got == sorted(want)

    msgs = sorted(((_us(r["timestamp"]), r["topic"], r["partition"], r["offset"], _dec(r["key"]), _dec(r["value"]))
                   for r in _table(folder, "messages")), key=lambda r: r[:4])
    want, seen = [], {}
    for us, _, _, _, key, value in msgs:
        pane = (us // 2_000_000 + 1) * 2
        seen[pane] = seen.get(pane, 0) + 1
        if seen[pane] <= 10:
            want.append((pane, seen[pane], key, value))
    got = sorted(map(tuple, message_jobs.message_preview(spark, folder).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_status_feed_trends(spark, folder):
    phrases = []
    for k in _table(folder, "keywords"):
        if k["active"] and k["phrase"] is not None:
            words = {w.lower() for w in WORD.findall(k["phrase"])}
            if words:
                phrases.append(words)
    events = []
    for r in _table(folder, "feed_lines"):
        obj = _parse(r["line"])
        if obj is None or obj["kind"] != "status":
            continue
        text = obj.get("text")
        words = {w.lower() for w in WORD.findall(text)} if isinstance(text, str) else None
        if phrases and (words is None or not any(p <= words for p in phrases)):
            continue
        events.append((_us(r["received_at"]), text if isinstance(text, str) else None))
    got = sorted(map(tuple, feed_jobs.status_feed_trends(spark, folder).collect()))
    assert got == _trends(events, (60, 10), 5)


def test_starting_offsets_json(spark, folder):
    from tagpulse.sources import kafka, messages
    from tagpulse.sources.tables import read_table
    starts = messages.midpoint_offsets(messages.subscribe(read_table(spark, folder, "messages"),
                                                          ["posts.tracked", "posts.replay"]))
    spec = json.loads(kafka.starting_offsets_json(starts))
    rows = _table(folder, "messages")
    for topic, parts in spec.items():
        for part, start in parts.items():
            offs = [r["offset"] for r in rows if r["topic"] == topic and r["partition"] == int(part)]
            assert start == (min(offs) + max(offs)) // 2
    assert set(spec) == {"posts.tracked", "posts.replay"}
