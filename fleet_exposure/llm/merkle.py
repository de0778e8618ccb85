"""Merkle manifest of a document table: one root, and a proof for every row.

Each source has a tree of its own. Its leaves are the digests of its rows by
ascending document id; every 16 neighbouring nodes become one, until a single
node, the subroot, remains. The subroots, by source, form a last tree, whose
root stands for the whole table.

The place of a leaf is a rank query. The ids of a source form a bitmap, of
which only the 64-bit words with a member are stored. A directory counts the
rows before each word, so the rank of an id is that count and the bits set
below its own. No leaves are sorted, and a large source spreads over as many
tasks as its ids do. Levels are then reduced by grouping nodes by their
parent's place, at most 16 in a group.

Rows that share an id stand together, ordered by their digests. Rows without
an id stand first in their source, and so do rows without a source among the
sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleet_exposure.operators.ordering import exclusive_running_total, with_position_and_previous
from fleet_exposure.session import ensure_checkpoint_dir

# Nodes of 16 slots: the last four bits of a node's place are its slot in the parent.
SLOT_BITS = 4
NO_ID_WORD = -(1 << 57) - 1  # before the words of all 64-bit ids


def digest(*values: Column) -> Column:
    """SHA-256 of the joined texts, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*values), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _with_places(leaves: DataFrame) -> DataFrame:
    """Add ``pos``, the place of each leaf in its tree, counted from 0."""
    rows = leaves.withColumn("word", F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID_WORD)))
    rows = rows.withColumn("bit", F.coalesce(F.col("doc_id").bitwiseAND(63), F.lit(0)).cast("int"))
    words = rows.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"), F.count("*").alias("n"))
    words = words.withColumn("chunk", F.shiftright("word", 10)).checkpoint()
    # The directory: rows before each chunk of 1,024 words, and before each word within its chunk.
    chunks, _ = exclusive_running_total(words.groupBy("tree", "chunk").agg(F.sum("n").alias("n")), ["tree", "chunk"], "n", "before")
    firsts = chunks.groupBy("tree").agg(F.min("before").alias("first"))
    chunks = chunks.join(firsts, "tree").select("tree", "chunk", (F.col("before") - F.col("first")).cast("long").alias("before"))
    earlier = Window.partitionBy("tree", "chunk").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("within", F.coalesce(F.sum("n").over(earlier), F.lit(0))).join(chunks, ["tree", "chunk"])
    repeats = F.col("n") > F.bit_count("bits")
    words = words.select("tree", "word", "bits", repeats.alias("repeats"), (F.col("before") + F.col("within")).alias("before")).checkpoint()
    found = rows.join(words, ["tree", "word"])
    rank = F.bit_count(F.expr("bits & ~shiftleft(-1L, bit)"))
    placed = found.where("not repeats").withColumn("pos", F.col("before") + rank)
    if not words.where("repeats").isEmpty():
        # A bitmap can't tell rows with equal ids apart, so these are put in order.
        ordered = with_position_and_previous(found.where("repeats"), ["tree", "word", "bit", "leaf", "row"], [])
        first = ordered.groupBy("tree", "word").agg(F.min("_pos").alias("_first"))
        ordered = ordered.join(first, ["tree", "word"]).withColumn("pos", F.col("before") + F.col("_pos") - F.col("_first"))
        placed = placed.unionByName(ordered.select(placed.columns))
    return placed.drop("word", "bit", "bits", "repeats", "before", "row")


def _reduced(nodes: DataFrame, carry: Sequence[str]) -> tuple[list[DataFrame], DataFrame]:
    """The groups of every level from the lowest up, and the top node of each tree with its level.

    ``nodes`` has tree, pos, size (nodes of the tree on this level) and leaf;
    the lowest groups keep the columns ``carry`` of their nodes.
    """
    levels: list[DataFrame] = []
    tops = []
    while True:
        tops.append(nodes.where("size = 1").select("tree", F.lit(len(levels)).alias("level"), "leaf"))
        slot = F.struct(F.expr(f"pos & {(1 << SLOT_BITS) - 1}").alias("slot"), "leaf", *carry)
        groups = nodes.where("size > 1").groupBy("tree", "size", F.shiftright("pos", SLOT_BITS).alias("pos"))
        groups = groups.agg(F.array_sort(F.collect_list(slot)).alias("slots")).checkpoint()
        if groups.isEmpty():
            return levels, reduce(DataFrame.union, tops)
        levels.append(groups)
        joined = F.array_join(F.col("slots.leaf"), "")
        size = F.shiftright(F.col("size") + (1 << SLOT_BITS) - 1, SLOT_BITS)
        nodes, carry = groups.select("tree", "pos", size.alias("size"), digest(joined).alias("leaf")), []


def _with_paths(levels: list[DataFrame], tops: DataFrame, carry: Sequence[str]) -> DataFrame:
    """The lowest nodes of trees of several nodes, with their siblings on the way up.

    ``tops`` has tree, level, subroot and the path from the top node onwards.
    """
    out = None
    for k in reversed(range(len(levels))):
        above = tops.where(F.col("level") == k + 1).select("tree", F.lit(0).cast("long").alias("pos"), "subroot", "path")
        above = above if out is None else above.union(out.select("tree", "pos", "subroot", "path"))
        nodes = levels[k].join(above, ["tree", "pos"]).select("*", F.posexplode("slots").alias("place", "node"))
        leaves = F.col("slots.leaf")
        left = F.array_join(F.slice(leaves, F.lit(1), F.col("place")), "")
        right = F.array_join(F.slice(leaves, F.col("place") + 2, F.lit(1 << SLOT_BITS)), "")
        out = nodes.select(
            "tree",
            (F.shiftleft("pos", SLOT_BITS) + F.col("place")).alias("pos"),
            "subroot",
            F.concat(F.array(F.struct(left.alias("left"), right.alias("right"))), "path").alias("path"),
            "node.leaf",
            *[f"node.{c}" for c in (carry if k == 0 else [])],
        )
    return out


def _proved(nodes: DataFrame, tops: DataFrame, levels: list[DataFrame], carry: Sequence[str]) -> DataFrame:
    """All of ``nodes`` with subroot and path; a node that is its whole tree has the path of the tree."""
    wanted = ["tree", "leaf", *carry, "subroot", "path"]
    alone = nodes.where("size = 1").join(tops.where("level = 0").select("tree", "subroot", "path"), "tree").select(wanted)
    return alone.union(_with_paths(levels, tops, carry).select(wanted)) if levels else alone


def with_proofs(leaves: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rows (doc_id, leaf, *carry, subroot, root, path) for all ``leaves`` (doc_id, source, leaf, *carry).

    ``path`` holds, level by level from the leaf to the root, the joined
    digests left and right of the node, which ``folded`` needs.
    """
    ensure_checkpoint_dir(leaves.sparkSession)
    carry = ["doc_id", *carry]
    tree = F.coalesce(F.concat(F.lit("1"), "source"), F.lit("0"))  # in the order of the sources, null first
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), "leaf", *carry[1:])
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    trees = with_position_and_previous(rows.groupBy("tree").agg(F.count("*").alias("size")), ["tree"], []).checkpoint()
    nodes = _with_places(rows).join(trees.select("tree", "size"), "tree").checkpoint()
    levels, subroots = _reduced(nodes, carry)
    subroots = subroots.checkpoint()
    upper = subroots.join(trees.select("tree", "_pos"), "tree").select(
        F.lit("").alias("tree"), (F.col("_pos") - 1).alias("pos"), F.lit(trees.count()).cast("long").alias("size"),
        "leaf", F.struct(F.col("tree").alias("tree"), "level").alias("top"),
    )
    upper_levels, root = _reduced(upper, ["top"])
    root = root.withColumnRenamed("leaf", "subroot").withColumn("path", F.expr("cast(array() as array<struct<left: string, right: string>>)"))
    tops = _proved(upper, root, upper_levels, ["top"]).select("top.*", F.col("leaf").alias("subroot"), "path")
    top = root.select("subroot").first()
    proved = _proved(nodes, tops.checkpoint(), levels, carry)
    return proved.select("doc_id", "leaf", *carry[1:], "subroot", F.lit(top and top[0]).cast("string").alias("root"), "path")


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings of a path, from the leaf to the root, left to right."""
    return digest(F.array_join(F.transform(path, lambda p: F.concat(p["left"], p["right"])), ""))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives together with its siblings; it differs from the true one if the row has changed."""
    return F.aggregate(path, leaf, lambda node, p: digest(p["left"], node, p["right"]))
