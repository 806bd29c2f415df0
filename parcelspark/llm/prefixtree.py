"""The tree of common beginnings of conversations, with totals over every subtree.

Each distinct sequence of first turns is a node. Totals over subtrees are built by centroid
decomposition: a tree too large for one task is cut at the node that leaves no piece with more
than half of it, the pieces are cut again, and what lies below each cut is added up once and
passed to the nodes between the cut and the top of its tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.storage import store

#: Turn numbers that are ordered together; a longer conversation is spread over several tasks.
_STRETCH = 1000
#: Nodes whose trees are added up in one task.
_TASK_NODES = 4096


def _before_stretch(rows: DataFrame, total: Column, none: int) -> DataFrame:
    """For each stretch of a conversation, ``total`` over the stretches before it, as ``_before``."""
    earlier = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "_stretch").agg(total.alias("_total"))
    gather = F.sum("_total") if none == 0 else F.bit_xor("_total")
    return sums.select("conv_id", "_stretch", F.coalesce(gather.over(earlier), F.lit(0)).alias("_before"))


def number_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, from 0 in each conversation: by turn, nulls first, ties by role and text."""
    rows = turns.withColumn("_stretch", F.coalesce(F.floor(F.col("turn") / _STRETCH), F.lit(-(1 << 60))))
    within = Window.partitionBy("conv_id", "_stretch").orderBy("turn", "role", "text")
    return (rows.join(_before_stretch(rows, F.count(F.lit(1)), 0), ["conv_id", "_stretch"])
            .withColumn("place", F.col("_before") + F.row_number().over(within) - 1).drop("_stretch", "_before"))


def _prefixes(turns: DataFrame) -> DataFrame:
    """A row per conversation and depth from 1, with a 128-bit key of the turns up to there.

    The key combines hashes of all (depth, role, text); each depth occurs once, so it tells sequences apart.
    """
    rows = store(number_turns(turns).select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.length("text").cast("long").alias("chars"),
        *[F.xxhash64(F.lit(salt), "place", "role", "text").alias(k) for salt, k in ((1, "k1"), (2, "k2"))]), "turn-hashes")
    rows = rows.withColumn("_stretch", F.floor(F.col("depth") / _STRETCH))
    along = Window.partitionBy("conv_id", "_stretch").orderBy("depth")
    for k in ("k1", "k2"):
        rows = (rows.join(_before_stretch(rows, F.bit_xor(k), 1), ["conv_id", "_stretch"])
                .withColumn(k, F.col("_before").bitwiseXOR(F.bit_xor(k).over(along))).drop("_before"))
    return rows.drop("_stretch")


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conversations that end at each node; ids stream past, none is held."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha, done = None, None, []
        for batch in batches:
            for owner, depth, member in zip(*(c.to_pylist() for c in batch.columns)):
                if (owner, depth) != node:
                    if node:
                        done.append((*node, sha.hexdigest()))
                    node, sha = (owner, depth), hashlib.sha256(str(member).encode())
                else:
                    sha.update(f",{member}".encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in done], schema=schema)
            done = []
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, sha.hexdigest())))], schema=schema)

    return (ends.select("owner", "depth", "conv_id").repartition("owner", "depth").sortWithinPartitions("owner", "depth", "conv_id")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def _cut(tree: DataFrame, paths: DataFrame, part: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut trees at their centroids until none has more than ``part`` nodes.

    Returns the pieces and the totals that were passed up at the cuts. ``paths`` gives the node of
    each conversation at each depth, so the ancestor of a node at any depth is one lookup by key.
    """
    passed = []
    while True:
        large = store(tree.groupBy("top", "top_depth").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > part), "large-trees")
        if large.isEmpty():
            return tree, passed
        # at most one row per ``part`` nodes, see prefix_tree: small enough to broadcast
        cuts = store(tree.join(F.broadcast(large), ["top", "top_depth"]).filter(2 * F.col("size") >= F.col("n"))
                     .groupBy("top", "top_depth").agg(F.min_by(F.struct("conv_id", "depth", "size", "leaves", "saved"), "size").alias("cut")),
                     "centroids")
        ways = paths.select(F.col("conv_id").alias("_c"), F.col("depth").alias("_d"), "owner", "up")
        below = F.coalesce(F.col("up") == F.col("cut.conv_id"), F.lit(False))
        at_cut = F.coalesce((F.col("conv_id") == F.col("cut.conv_id")) & (F.col("depth") == F.col("cut.depth")), F.lit(False))
        moved = store(
            tree.join(F.broadcast(cuts), ["top", "top_depth"], "left")
            .join(ways, (F.col("conv_id") == F.col("_c")) & (F.col("cut.depth") + 1 == F.col("_d")) & (F.col("depth") > F.col("cut.depth")), "left")
            .select("conv_id", "depth", "parent", "leaves", "saved", F.when(at_cut, 1).otherwise(F.col("size")).alias("size"),
                    F.when(below, F.struct("top", "top_depth")).alias("from"),
                    F.when(below, F.col("owner")).when(at_cut, F.col("conv_id")).otherwise(F.col("top")).alias("top"),
                    F.when(below, F.col("_d")).when(at_cut, F.col("depth")).otherwise(F.col("top_depth")).alias("top_depth")), "pieces")
        under = (moved.filter("from is not null").groupBy(F.col("from.top").alias("top"), F.col("from.top_depth").alias("top_depth"))
                 .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
        totals = store(cuts.join(under, ["top", "top_depth"], "left").select(
            "top_depth", "cut", F.coalesce("leaves", F.lit(0)).alias("leaves"), F.coalesce("saved", F.lit(0)).alias("saved")), "cut-totals")
        above = store(totals.filter("top_depth < cut.depth")
                      .select(F.explode(F.sequence("top_depth", F.col("cut.depth") - 1)).alias("_d"), F.col("cut.conv_id").alias("_c"),
                              F.col("cut.size").alias("less"), (F.col("leaves") + F.col("cut.leaves")).alias("leaves"),
                              (F.col("saved") + F.col("cut.saved")).alias("saved"))
                      .join(ways, ["_c", "_d"]).select(F.col("owner").alias("conv_id"), F.col("_d").alias("depth"), "less", "leaves", "saved"),
                      "centroid-paths")
        passed += [totals.select("cut.conv_id", "cut.depth", "leaves", "saved"), above.drop("less")]
        tree = (moved.drop("from").join(above.select("conv_id", "depth", "less"), ["conv_id", "depth"], "left")
                .withColumn("size", F.col("size") - F.coalesce("less", F.lit(0))).drop("less"))


def _roll_up(piece: pd.DataFrame) -> pd.DataFrame:
    """Totals within whole pieces, from the deepest nodes to the tops."""
    piece = piece.sort_values("depth", ascending=False)
    nodes = list(zip(piece["conv_id"], piece["depth"]))
    place = {node: i for i, node in enumerate(nodes)}
    leaves, saved = piece["leaves"].tolist(), piece["saved"].tolist()
    for i, (node, parent, top) in enumerate(zip(nodes, piece["parent"], zip(piece["top"], piece["top_depth"]))):
        if node != top:
            up = place[parent, node[1] - 1]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    return piece[["conv_id", "depth"]].assign(leaves=leaves, saved=saved)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, part: int = 256) -> DataFrame:
    """One row per node of the tree of common beginnings, the root (no turns) included.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts count as empty.
    ``conversations`` may name further ``conv_id`` that have no turns. A node is known by its smallest
    member ``conv_id`` and its ``depth``. ``saved_tokens`` adds up, over the node's subtree, the
    characters of last turns that all members but one share. Without conversations there are no rows.
    Trees of up to ``part`` nodes are added up as they are; larger ones are cut first.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    prefixes = store(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long"))).distinct()
    ids = store(ids, "conversations")
    root, n_convs = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()

    key = ["depth", "k1", "k2"]
    found = store(prefixes.groupBy(*key).agg(F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars")), "nodes")
    owners = store(prefixes.join(found.select(*key, "owner"), key).select("conv_id", "depth", "owner")
                   .union(ids.select("conv_id", F.lit(0).cast("long"), F.lit(root).cast("long"))), "owners")
    up = owners.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("up"))
    paths = store(owners.join(up, ["conv_id", "depth"], "left"), "paths")

    own = paths.filter("conv_id = owner").groupBy("conv_id").agg(F.count(F.lit(1)).alias("own"), F.min("depth").alias("begins"))
    sizes = (paths.join(own.select("conv_id", "own"), "conv_id").groupBy(F.col("owner").alias("conv_id"), "depth").agg(F.sum("own").alias("size"))
             .join(own, "conv_id").select("conv_id", "depth", (F.col("size") - F.col("depth") + F.col("begins")).alias("size")))
    nodes = (found.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "chars")
             .union(ids.filter(F.col("conv_id") == F.lit(root)).select("conv_id", F.lit(0).cast("long"), F.lit(n_convs).cast("long"), F.lit(0).cast("long")))
             .join(paths.filter("conv_id = owner").select("conv_id", "depth", F.col("up").alias("parent")), ["conv_id", "depth"]))
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = store(nodes.join(children, ["conv_id", "depth"], "left").join(sizes, ["conv_id", "depth"])
                  .withColumn("n_children", F.coalesce("n_children", F.lit(0))), "tree")

    n_nodes = nodes.count()
    tree = nodes.select("conv_id", "depth", "parent", "size", (F.col("n_children") == 0).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"), F.lit(root).cast("long").alias("top"), F.lit(0).cast("long").alias("top_depth"))
    pieces, passed = _cut(tree, paths, max(part, n_nodes // 100_000))
    tasks = max(1, n_nodes // _TASK_NODES)
    totals = (pieces.groupBy(F.pmod(F.xxhash64("top", "top_depth"), F.lit(tasks)))
              .applyInPandas(_roll_up, "conv_id long, depth long, leaves long, saved long"))
    for more in passed:
        totals = totals.unionByName(more)
    totals = totals.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "owner")).alias("last")).select("conv_id", "last.*")
    return (nodes.join(totals, ["conv_id", "depth"]).join(_member_digests(last), ["conv_id", "depth"], "left")
            .select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
