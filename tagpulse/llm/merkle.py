"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows are the leaves.  Those of one group (say a language) stand in the order of
their ids, and eight neighbours at a time are hashed into a node until one is left,
the group's subroot.  The subroots are joined into the root the same way.

Each level is stored as content-addressed records: a node's digest and its
children's.  To prove rows, their requests descend from the root.  At each node the
next digit (base 8) of the rank selects a child, and the children that were not
selected are kept as one segment of the path.  Requests that share a path travel as
one row and part where their digits differ, so a level costs an eighth of the one
below it.  Reversed, the segments lead from the row back to the root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.stored import stored
from tagpulse.operators.publish import number_rows

# Children of a node.
FANOUT = 8

# Bytes of a digest.
SIZE = 32


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row's fields: ``-`` for a null, else its length in bytes, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def node_digest(children: Column) -> Column:
    """SHA-256 of the children's digests, written as hex text one after the other."""
    return F.unhex(F.sha2(hex_text(children), 256))


def _levels(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels above ``nodes``, lowest first, and each tree's top node with its height.

    ``nodes`` has the columns tree, n (the tree's nodes on this level), place and
    digest; ``largest`` is the largest n.
    """
    def tops(level: DataFrame, height: int) -> DataFrame:
        return level.where("n = 1").select("tree", "digest", F.lit(height).alias("height"))

    levels, found = [], tops(nodes, 0)
    while largest > 1:
        ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))
        children = F.unhex(F.array_join(F.transform(ordered, lambda child: F.hex(child["digest"])), ""))
        runs = (nodes.where("n > 1").groupBy("tree", F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"),
                                             F.expr(f"place div {FANOUT}").alias("run"))
                .agg(children.alias("children")).withColumnRenamed("run", "place"))
        nodes = stored(runs.withColumn("digest", node_digest(F.col("children"))), "manifest-level")
        levels.append(nodes)
        found = found.unionByName(tops(nodes, len(levels)))
        largest = -(-largest // FANOUT)
    return levels, found


def _open(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """The nodes with their children, looked up by digest; equal rows of the dataset can give equal records."""
    return nodes.join(level.select("digest", "children").dropDuplicates(["digest"]), "digest")


def _select(digit: Column) -> tuple[Column, Column]:
    """The child at ``digit``, and ``path`` with a segment more: the digit and the children not selected."""
    children, before = F.col("children"), digit * SIZE
    rest = F.concat(F.substr(children, F.lit(1), before), F.substr(children, before + SIZE + 1))
    segment = F.struct(digit.cast("int").alias("digit"), rest.alias("others"))
    return F.substr(children, before + 1, F.lit(SIZE)), F.concat("path", F.array(segment))


def _descend(starts: DataFrame, levels: list[DataFrame], until: int) -> DataFrame:
    """All nodes at height ``until`` below the starts, with their paths.  A start enters at its own height."""
    def entering(height: int) -> DataFrame:
        return starts.where(F.col("height") == height).drop("height")

    nodes = entering(len(levels))
    for height in range(len(levels), until, -1):
        last = F.octet_length("children") / SIZE - 1
        opened = _open(nodes, levels[height - 1]).withColumn("digit", F.explode(F.sequence(F.lit(0), last.cast("int"))))
        child, path = _select(F.col("digit"))
        opened = opened.withColumns({"digest": child, "path": path, "place": F.col("place") * FANOUT + F.col("digit")})
        nodes = opened.select(*nodes.columns).unionByName(entering(height - 1))
    return nodes


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the segments of its path, lowest first, lead to."""
    def parent(below: Column, step: Column) -> Column:
        before = step["digit"] * SIZE
        return node_digest(F.concat(F.substr(step["others"], F.lit(1), before), below,
                                    F.substr(step["others"], before + 1)))
    return F.aggregate(steps, leaf, parent)


def prove_rows(docs: DataFrame, fields: Sequence[str], group_col: str = "lang", id_col: str = "doc_id",
               seen: dict[str, str] | None = None) -> DataFrame:
    """Every row's leaf, subroot, root, path to the root, and the root that its present state leads to.

    Columns: doc_id, leaf, subroot, root and folded_root as binary digests, and
    ``steps``, from the leaf up: digit (the place among the node's children) and
    others (the digests of the other children, in order).

    ``fields`` names the columns that a leaf covers.  ``seen`` names, for some of them,
    a column with the value found now: ``{"text": "text_now"}``.  folded_root differs
    from root just where such a value differs.

    A null is a value of its own, also as a group (the first one).  Rows with equal
    ids are ordered by their digests; repeated rows are leaves of their own.  An
    empty table gives no rows.  Further columns are not read.
    """
    seen = seen or {}
    now = [F.col(f"`{seen.get(name, name)}`") for name in fields]
    leaf = leaf_digest([F.col(f"`{name}`") for name in fields])
    # Texts are read and hashed here only; all that follows moves digests.
    hashed = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(group_col).alias("group"), leaf.alias("leaf"),
                                (leaf_digest(now) if seen else leaf).alias("now")), "manifest-leaves")
    ranked = number_rows(hashed, [F.col("group"), F.col("doc_id"), F.col("leaf"), F.col("now")])
    groups = ranked.groupBy("group").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = stored(number_rows(groups, [F.col("group")], out="tree"), "manifest-groups")
    n_groups, largest = groups.agg(F.count(F.lit(1)), F.coalesce(F.max("n"), F.lit(0))).first()

    leaves = ranked.join(groups.withColumnRenamed("group", "_group"), F.col("group").eqNullSafe(F.col("_group"))).select(
        "doc_id", "leaf", "now", "tree", "n", (F.col("seq") - F.col("first")).alias("place"))
    levels, subroots = _levels(leaves.withColumnRenamed("leaf", "digest"), largest)
    subroots = stored(subroots, "manifest-subroots")
    upper, top = _levels(subroots.select(F.lit(0).alias("tree"), F.lit(n_groups).alias("n"),
                                         F.col("tree").alias("place"), "digest"), n_groups)

    root = top.select(F.lit(0).cast("long").alias("place"), "digest", "height", F.col("digest").alias("root"),
                      F.array().cast("array<struct<digit:int,others:binary>>").alias("path"))
    starts = _descend(root, upper, 0).join(subroots.select("tree", "height"), F.col("place") == F.col("tree"))
    starts = stored(starts.select("tree", F.lit(0).cast("long").alias("place"), "digest", "height", "root",
                                  F.col("digest").alias("subroot"), "path"), "manifest-starts")

    # A group of one row has no nodes: its subroot is the leaf, and its path is complete.
    opened = starts.where("height = 0").withColumn("children", F.lit(None).cast("binary"))
    if levels:
        opened = _open(_descend(starts, levels, 1), levels[0]).unionByName(opened.drop("height"))
    asked = leaves.withColumn("digit", F.col("place") % FANOUT).withColumn("place", F.expr(f"place div {FANOUT}"))
    _, path = _select(F.col("digit"))
    proved = asked.join(opened, ["tree", "place"]).withColumn(
        "steps", F.reverse(F.when(F.col("children").isNull(), F.col("path")).otherwise(path)))
    return proved.select("doc_id", "leaf", "subroot", "root", "steps", fold(F.col("now"), F.col("steps")).alias("folded_root"))
