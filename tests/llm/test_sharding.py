import zlib
from collections import defaultdict

from tagpulse.llm.sharding import assign_shards, even_tree, with_new_region

from .rows import ODD_TEXTS, frame


def test_slots_are_gapless_and_a_new_shard_only_takes(spark):
    texts = ODD_TEXTS * 200
    docs = frame(spark, texts)
    rows = assign_shards(docs, even_tree(8), with_new_region(even_tree(8))).collect()
    slots = defaultdict(list)
    for row in rows:
        text = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    assert 100 < sum(row.grown_shard == 8 for row in rows) < 300


def test_a_heavier_rack_only_draws_rows_into_its_region(spark):
    docs = frame(spark, ["x"] * 3000)
    tree = even_tree(8)
    heavier = {region: {rack: dict(shards) for rack, shards in racks.items()} for region, racks in tree.items()}
    heavier["region1"]["rack0"] = {4: 3.0, 5: 3.0}
    rows = assign_shards(docs, tree, heavier).collect()
    moved = [row for row in rows if row.shard != row.grown_shard]
    assert moved and all(row.grown_shard in (4, 5, 6, 7) for row in moved)
    assert all(row.grown_shard in (4, 5) for row in moved if row.shard >= 4)


def test_repeated_ids_get_their_own_slots_and_an_empty_table_none(spark):
    docs = frame(spark, ["a", "b"])
    rows = assign_shards(docs.union(docs), even_tree(1)).collect()
    assert sorted(row.slot for row in rows) == [0, 1, 2, 3]
    assert all(row.grown_shard is None for row in rows)
    assert assign_shards(docs.limit(0), even_tree(8)).count() == 0
