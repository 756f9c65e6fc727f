"""The manifest against one built row by row in plain Python."""

from hashlib import sha256

import pytest

from tagpulse.llm import merkle

from .rows import ODD_TEXTS, prose

FIELDS = ["doc_id", "lang", "text"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The top digest, and for each node its place and siblings on every level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for node, place in enumerate(places):
            run, digit = runs[place // 8], place % 8
            paths[node].append((digit, run[:digit] + run[digit + 1:]))
            places[node] = place // 8
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], paths


def expected(rows) -> list[tuple]:
    """(doc_id, leaf, subroot, root, path, whether the text is unchanged), sorted."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    trees = [(members, *tree([leaf_of(row) for row in members])) for members in groups.values()]
    root, upper = tree([subroot for _, subroot, _ in trees])
    return [(row[0], leaf_of(row), subroot, root, path + above, row[2] == row[3])
            for (members, subroot, paths), above in zip(trees, upper) for row, path in zip(members, paths)]


def found(spark, rows) -> list[tuple]:
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows],
                                 "doc_id long, lang string, text string, text_now string, n int, digest string")
    proved = merkle.prove_rows(docs, FIELDS, seen={"text": "text_now"}).collect()
    return [(row.doc_id, row.leaf.hex(), row.subroot.hex(), row.root.hex(),
             [(s.digit, [s.others[i:i + 32].hex() for i in range(0, len(s.others), 32)]) for s in row.steps],
             row.folded_root == row.root) for row in proved]


def by_leaf(rows):
    return sorted(rows, key=lambda row: (row[1], row[4]))


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9, None: 1, "": 2}, {"en": 65, "de": 64, "é": 3}, {f"l{i:02}": 1 + i % 3 for i in range(11)}])
def test_proofs_equal_a_tree_built_row_by_row(spark, sizes):
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            i = len(rows)
            text = ODD_TEXTS[i % len(ODD_TEXTS)] if i % 2 else prose(i, 30)
            rows.append((1000 - i, lang, text, text if i % 3 else f"{text} changed"))
    assert by_leaf(found(spark, rows)) == by_leaf(expected(rows))


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(7, "en", "same", "same")] * 70 + [(None, "en", None, None)]
    assert by_leaf(found(spark, rows)) == by_leaf(expected(rows))


def test_an_empty_table_proves_nothing(spark):
    assert found(spark, []) == []
