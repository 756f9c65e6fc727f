"""Message building: fan-out per entity, once per post, and sequential keys."""

import random

from pyspark.sql import functions as F

from tagpulse.operators import publish
from tagpulse.operators.tags import hashtags
from tests.helpers import GOLDEN, statuses


def test_number_rows_matches_sorted_order(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, s string, i int")
    numbered = publish.number_rows(df, [F.col("k"), F.col("s"), F.col("i")], num_partitions=7)
    got = [(r["k"], r["s"], r["i"]) for r in numbered.orderBy("seq").collect()]
    expected = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    assert got == expected
    assert sorted(r["seq"] for r in numbered.collect()) == list(range(500))


def test_fan_out_over_counts(spark):
    posts = statuses(spark, GOLDEN)
    fanned = publish.per_entity(posts, ["post_id", "text"])
    assert fanned.count() == 9
    recount = dict((r["tag"], r["count"]) for r in hashtags(fanned, keep=[]).groupBy("tag").count().collect())
    assert recount == {"#a": 7, "#b": 4, "#A": 2, "#a,": 2, "#c": 2}
    once = publish.once(posts)
    assert once.count() == 5
    true = dict((r["tag"], r["count"]) for r in hashtags(once, keep=[]).groupBy("tag").count().collect())
    assert true == {"#a": 4, "#b": 2, "#A": 1, "#a,": 1, "#c": 1}


def test_null_entities_still_send(spark):
    df = spark.createDataFrame([(1, "#x", ["x", None]), (2, "#y", None), (3, "#z", [])],
                               "post_id bigint, text string, hashtags array<string>")
    out = publish.per_entity(df, ["post_id", "text"]).collect()
    assert sorted((r["post_id"], r["entity_pos"]) for r in out) == [(1, 0), (1, 1)]


def test_replay_stable_keys(spark):
    df = spark.createDataFrame([(5, 0), (5, 1), (5, 0)], "post_id bigint, entity_pos int")
    assert [r["key"] for r in publish.replay_stable_keys(df).collect()] == ["5:0", "5:1", "5:0"]


def test_round_trip_law(spark, scratch):
    """With exactly one entity per post the published count equals the true count; with more it multiplies."""
    import os
    from tagpulse.plans import producer_jobs
    rows = [(1, 0.0, "#a #b #a", ["a"]), (2, 1.0, "#b", ["b"]), (3, 2.0, "#c x", ["c"]), (4, 3.0, None, ["d"])]
    folder = os.path.join(scratch, "tables")
    statuses(spark, rows).write.parquet(os.path.join(folder, "statuses.parquet"))
    got = {r["tag"]: (r["n_true"], r["n_published"]) for r in producer_jobs.publish_round_trip(spark, folder).collect()}
    assert got == {"#a": (2, 2), "#b": (2, 2), "#c": (1, 1)}
    more = [(1, 0.0, "#a #b", ["a", "b", "x"]), (2, 1.0, "#a", None), (3, 2.0, "#a", [])]
    folder2 = os.path.join(scratch, "tables2")
    statuses(spark, more).write.parquet(os.path.join(folder2, "statuses.parquet"))
    got = {r["tag"]: (r["n_true"], r["n_published"]) for r in producer_jobs.publish_round_trip(spark, folder2).collect()}
    assert got == {"#a": (3, 3), "#b": (1, 3)}


def test_keys_have_no_gaps_or_repeats_when_many_rows_share_the_order(spark):
    # Partition bounds are sampled once tables are large; 200,000 rows are.
    rows = spark.range(200_000).select((F.col("id") % 977).alias("t"), F.rand(1).alias("text"))
    numbered = publish.number_rows(rows, [F.col("t")], num_partitions=8)
    assert numbered.select(F.min("seq"), F.max("seq"), F.countDistinct("seq"), F.count("text")).first() == (
        0, 199_999, 200_000, 200_000)
