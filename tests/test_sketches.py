"""Approximate answers stay inside their stated error against exact counts on the landed data."""


from tagpulse.plans import status_jobs, trends as tr
from tagpulse.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, sf01):
    est = status_jobs.approx_distinct_tags_60s(spark, sf01)
    exact = status_jobs.distinct_tags_60s(spark, sf01)
    rows = est.join(exact, "window_end_s", "full").collect()
    assert rows
    for r in rows:
        assert r["distinct_tags"] is not None and r["distinct_tags_est"] is not None
        assert abs(r["distinct_tags_est"] - r["distinct_tags"]) <= 0.05 * r["distinct_tags"]


def test_approx_top_within_count_error(spark, sf01):
    est = status_jobs.approx_top_tags_60s(spark, sf01).collect()
    counts = tr.tag_counts(read_table(spark, sf01, "statuses"), "ingested_at", 60, 5)
    exact = {}
    for r in counts.collect():
        exact.setdefault(r["window_end_s"], {})[r["tag"]] = r["n"]
    by_tick = {}
    for r in est:
        by_tick.setdefault(r["window_end_s"], []).append(r)
    assert set(by_tick) == set(exact)
    for tick, rows in by_tick.items():
        counts_at = exact[tick]
        total = sum(counts_at.values())
        e = 0.001 * total
        ranked = sorted(counts_at.values(), reverse=True)
        c10 = ranked[9] if len(ranked) >= 10 else 0
        listed = {r["tag"] for r in rows}
        assert [r["rnk"] for r in sorted(rows, key=lambda r: r["rnk"])] == list(range(1, len(rows) + 1))
        for r in rows:
            assert abs(r["n_est"] - counts_at.get(r["tag"], 0)) <= e
            assert counts_at.get(r["tag"], 0) >= c10 - 2 * e
        for tag, n in counts_at.items():
            if n > c10 + 2 * e:
                assert tag in listed
        if len(counts_at) <= 10:
            assert listed == set(counts_at)
