"""Physical plans: partial top-k, pushdown and pruning, no Python in the hot path."""

from tagpulse.plans import message_jobs, status_jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trend_plan_limits_before_shuffle_and_reuses_counts(spark, sf01):
    df = status_jobs.status_trends(spark, sf01)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
    physical = _plan(df)
    assert "ReadSchema: struct<ingested_at:timestamp,text:string>" in physical
    assert "Python" not in physical and "ArrowEval" not in physical


def test_topic_filter_reaches_the_scan(spark, sf01):
    physical = _plan(message_jobs.consumer_group_trends(spark, sf01))
    assert "PushedFilters: [In(topic" in physical or "PushedFilters: [IsNotNull(topic), In(topic" in physical


def test_volume_reads_its_records_once(spark, sf01):
    df = message_jobs.message_volume(spark, sf01)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_no_pairs_python_or_single_task_stages(spark, data_root):
    """No nested-loop or cartesian joins and no Python evaluation anywhere.

    A single-partition exchange appears only where message numbering adds up
    one count per partition, and where the bounds in time get one row per task.
    """
    import os
    from tests.test_odd import JOBS
    folder = os.path.join(data_root, "sf0.001")
    numbering = {"published_messages", "published_messages_once", "publish_tagged_posts"}
    for job in JOBS:
        plan = _plan(job(spark, folder))
        for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
            assert banned not in plan, (job.__name__, banned)
        if job.__name__ not in numbering:
            steps = plan.splitlines()
            for step, below in zip(steps, steps[1:]):
                bounds = "partial_min(unix_micros" in below or "partial_min(((window_end_s" in below
                assert "SinglePartition" not in step or bounds, job.__name__
