import random
import re

from tagpulse.llm.components import connected_components
from tagpulse.llm.near_dedup import near_duplicates

from .rows import ODD_TEXTS, edited, frame, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def least_linked(sets):
    """Each set's least similar-or-reachable index, by comparing all pairs."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [find(i) for i in range(len(sets))]


def test_groups_match_comparing_all_pairs(spark):
    base = prose(1, 150)
    loose = [edited(base, random.Random(i).choice([12, 20, 40, 80]), i) for i in range(60)]
    texts = [*ODD_TEXTS, *ODD_TEXTS, *loose, *(prose(i, 60) for i in range(10, 20)), base, base.upper(), "a b c", "A b\tc"]
    expected = least_linked([shingles(text) for text in texts])
    rows = near_duplicates(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_shingles == len(shingles(texts[row.doc_id]))
        assert row.component_id == expected[row.doc_id]
        assert row.kept == (row.doc_id == expected[row.doc_id])


def test_an_empty_table_and_repeated_rows(spark):
    docs = frame(spark, [prose(1, 40), None])
    assert near_duplicates(docs.limit(0)).count() == 0
    rows = near_duplicates(docs.union(docs)).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == [(0, 0), (0, 0), (1, 1), (1, 1)]


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    edges = spark.createDataFrame([*chain, *star, (120, 110), (7, 7), (200, 200)], "a long, b long")
    found = {row.node: row.component for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200}
