"""Place rows in shards by descending a weighted tree of regions, racks and shards.

At each level every child draws ln(u) / weight, with u in (0, 1) hashed from
the row's key and the child's path; the largest draw wins.  A child therefore
wins in proportion to its weight, and a draw depends on nothing but the key and
that child.  Raising a weight only pulls rows into the subtree that holds it;
rows elsewhere keep their place.  A shard added as a region of its own takes
rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Region name -> rack name -> shard number -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

# Each shard is numbered in this many independent parts, so no task holds a whole shard.
SLOT_PARTS = 1024


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 2) -> Tree:
    """Shards 0 to shards - 1 of weight 1, filled rack by rack and region by region."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks}", {}).setdefault(f"rack{rack % racks}", {})[shard] = 1.0
    return tree


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree and one more shard, in a region of its own; no weight of an old subtree changes."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return tree | {f"region-of-{shard}": {"rack0": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard below ``node`` that ``key`` reaches, drawing among its children first."""
    drawn = {child: below for child, below in node.items() if _weight(below) > 0}
    if len(drawn) == 1:
        winner = F.lit(0)
    else:
        draws = []
        for place, (child, below) in enumerate(drawn.items()):
            bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{child}")), 11)
            u = (bits.cast("double") + 0.5) / float(2**53)
            draws.append(F.struct((F.log(u) / _weight(below)).alias("draw"), F.lit(place).alias("place")))
        winner = F.array_max(F.array(*draws))["place"]
    branches = [_descend(key, below, f"{path}/{child}") if isinstance(below, dict) else F.lit(child)
                for child, below in drawn.items()]
    out = branches[-1]
    for place in range(len(branches) - 2, -1, -1):
        out = F.when(winner == place, branches[place]).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard number that ``key`` reaches in ``tree``.  A null key counts as a key of its own."""
    return _descend(key, tree, "").cast("int")


def assign_shards(docs: DataFrame, tree: Tree, grown: Tree | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id, size, checksum, shard, and gapless slot within the shard.

    ``size`` is the text's UTF-8 bytes plus 1 and ``text_crc32`` its checksum; a
    null text has no bytes.  ``grown_shard`` is the shard in the ``grown`` tree,
    null without one.  Rows that repeat an id share its shard and get slots of
    their own.  An empty input gives no rows.

    Slots need one shuffle of these narrow rows.  Each shard is numbered in
    SLOT_PARTS parts side by side; a table of one row per part gives where each
    part starts.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.col(id_col)
    rows = docs.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(SLOT_PARTS)).cast("int").alias("part"),
    )
    starts = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part",
        (F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32"))
    return (rows.withColumn("place", place).join(starts, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("start") + F.col("place") - 1).alias("slot"), "grown_shard"))
