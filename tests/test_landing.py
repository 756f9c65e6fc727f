"""Batch runs over landed broker records against plain-Python versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tagpulse.operators import intake, pane_store
from tagpulse.operators.windows import pane_counts
from tagpulse.plans import message_jobs
from tagpulse.plans import trends as tr
from tagpulse.sources.tables import LANDED_MESSAGE_SCHEMA, read_table, time_spans

T = dt.datetime(2026, 5, 4, 12, 0, 0)
EPOCH = int(T.replace(tzinfo=dt.timezone.utc).timestamp())


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def micros(time) -> int:
    return round(time.timestamp() * 1e6)


def landed_rows(folder):
    return pq.read_table(f"{folder}/landed_messages.parquet").to_pylist()


def intake_reports(rows):
    """(run end, topic, partition) -> new, repeated, filled, missing."""
    runs = defaultdict(lambda: defaultdict(list))
    for row in rows:
        end = micros(row["landed_at"]) // 900_000_000 * 900 + 900
        runs[end][row["topic"], row["partition"]].append(row["offset"])
    read, reports = defaultdict(set), {}
    for end in sorted(runs):
        for place, offsets in runs[end].items():
            before, new = read[place], set(offsets) - read[place]
            filled = sum(offset < max(before) for offset in new) if before else 0
            read[place] = before | new
            missing = max(read[place]) - min(read[place]) + 1 - len(read[place])
            reports[end, *place] = (len(new), len(offsets) - len(new), filled, missing)
    return reports


def test_intake_runs(spark, folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in message_jobs.topic_intake_runs(spark, folder).collect()}
    assert got == intake_reports(landed_rows(folder))


def records(spark, rows):
    """(landed seconds, offset, value), all of one partition."""
    return spark.createDataFrame(
        [(T + dt.timedelta(seconds=s), None, v.encode(), "t", 0, o, T + dt.timedelta(seconds=o)) for s, o, v in rows],
        LANDED_MESSAGE_SCHEMA)


def test_a_failed_run_is_repeated_without_loss_or_doubles(spark, scratch, monkeypatch):
    monkeypatch.setattr(intake, "BLOCK", 4)
    first = records(spark, [(0, o, "a") for o in (1, 2, 5, 9)])
    second = records(spark, [(9, o, "b") for o in (2, 3, 4, 4, 12)] + [(8, 4, "least")])
    intake.take_in(first, scratch, 0)
    monkeypatch.setattr(intake, "_intervals", lambda new: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        intake.take_in(second, scratch, 1)
    monkeypatch.undo()
    monkeypatch.setattr(intake, "BLOCK", 4)
    for _ in range(2):
        intake.take_in(second, scratch, 1)
    stored = sorted((r.offset, r.value.decode()) for r in intake.read_records(spark, scratch).collect())
    assert stored == [(1, "a"), (2, "a"), (3, "b"), (4, "least"), (5, "a"), (9, "a"), (12, "b")]
    reports = {r.run: (r.new_records, r.repeated, r.filled, r.missing) for r in intake.read_reports(spark, scratch).collect()}
    assert reports == {0: (4, 0, 0, 5), 1: (3, 3, 2, 5)}


def top(counts):
    ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0].encode()))[:10]
    return {tag: (n, rnk) for rnk, (tag, n) in enumerate(ranked, 1)}


def corrected(rows):
    """(tick, tag) -> published count and rank, count and rank over all records."""
    first = {}
    for row in rows:
        key = (micros(row["landed_at"]), micros(row["timestamp"]), row["value"] is not None, row["value"] or b"")
        place = (row["topic"], row["partition"], row["offset"])
        first[place] = min(first.get(place, (1 << 70,)), key)
    windows = defaultdict(lambda: (Counter(), Counter()))
    for landed, time, _, value in first.values():
        tags = [t for t in value.decode("utf-8", "replace").split(" ") if t.startswith("#")]
        start = time // 2_000_000 * 2 + 2
        for tick in range(start, start + 60, 2):
            for tag in tags:
                windows[tick][1][tag] += 1
                if landed < (tick + 60) * 1_000_000:
                    windows[tick][0][tag] += 1
    out = {}
    for tick, (published, final) in windows.items():
        published, final = top(published), top(final)
        for tag in published | final:
            out[tick, tag] = (*published.get(tag, (None, None)), *final.get(tag, (None, None)))
    return out


@pytest.mark.parametrize("every_s", [3600, 1700])
def test_corrected_trends(spark, folder, every_s):
    rows = message_jobs.corrected_trends(spark, folder, every_s).collect()
    got = {(r.window_end_s, r.tag): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows)
    assert got == corrected(landed_rows(folder))


def test_stored_panes_equal_a_full_count_and_read_the_asked_hours_only(spark, data_root, scratch):
    statuses = read_table(spark, f"{data_root}/sf0.01", "statuses")
    spans = time_spans(statuses, "ingested_at", 3)
    for run, part in [*enumerate(spans), (2, spans[2])]:  # the last run is repeated
        pane_store.add_panes(pane_counts(tr.tag_occurrences(part, "ingested_at"), "t", 5), scratch, run)
    want = pane_counts(tr.tag_occurrences(statuses, "ingested_at"), "t", 5)
    assert sorted(map(tuple, pane_store.stored_panes(spark, scratch).collect())) == sorted(map(tuple, want.collect()))
    until = EPOCH + 1800
    some = pane_store.stored_panes(spark, scratch, EPOCH, until)
    assert sorted(map(tuple, some.collect())) == sorted(map(tuple, want.where(f"pane_end_s <= {until}").collect()))
    assert "PartitionFilters: [isnotnull(hour" in some._jdf.queryExecution().executedPlan().toString()
