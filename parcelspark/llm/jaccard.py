"""Exact similarity join of documents by the Jaccard distance of their word shingles.

The Jaccard distance is a metric, so a document's distance to a pivot bounds its distance to
every other document. Unrelated texts are all at a distance near 1, though, and no pivot can
tell them apart; two exact filters therefore first keep only documents whose shingles recur
elsewhere. These fall into regions that share a rare shingle; each region gets its most
central document as pivot. Members that the pivot has not linked are divided again by their
differences from it, and only those within the triangle-inequality window of each other are
compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.graphs import components
from parcelspark.llm.storage import store
from parcelspark.llm.words import mix, shingle_sets

#: Shared shingles asked for by the first filter: so many, and one more for every so many of the set.
SHARED, SHARED_PER = 12, 20
#: A list of at most so many document ids is broadcast; a larger one is joined by shuffling.
BROADCAST_ROWS = 2_000_000


def _sets(docs: DataFrame, width: int, keep: Callable[[int], int]) -> DataFrame:
    """``doc_id``, ``n``, ``key`` and the ``keep(n)`` smallest shingle hashes of every whole text."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or b"" for t in part.column(1).cast(pa.binary()).to_pylist()]
                n, keys, kept = [], [], []
                for s in shingle_sets(texts, width):
                    n.append(len(s))
                    keys.append(int(mix(s).sum(dtype=np.uint64).astype(np.int64)) if len(s) else 0)
                    kept.append(s[: keep(len(s))])
                ends = np.append(0, np.cumsum([len(s) for s in kept])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(kept).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int32()), pa.array(keys, pa.int64()), lists],
                                                 names=["doc_id", "n", "key", "shingles"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(shingle, "doc_id long, n int, key long, shingles array<long>"))


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``both`` and ``either``, the sizes of intersection and union, to pairs (``a``, ``b``)."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    both = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(one, "a").join(other, "b").withColumn("both", both)
            .withColumn("either", F.size("_a") + F.size("_b") - F.col("both")).drop("_a", "_b"))


def _pairs_beside_pivots(rest: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets with one pivot that may link although they are in different parts.

    Linked sets of n and m shingles differ in c (n + m) at most, c = (100 - percent) / (100 +
    percent). Sets that differ from the pivot by E and F differ from each other by |E| + |F| - 2
    |E and F|. One of two sets in different parts is not linked with the pivot, which bounds its
    F from below: more than (|E| + c (p - n)) / 2 differences must be the same, for a pivot of p
    shingles. Each set therefore looks for partners under its rarest differences only, and those
    are mostly its own edits, which no other set has.
    """
    c = (100 - percent) / (100 + percent)
    pivot = sets.select(F.col("doc_id").alias("pivot"), F.col("n").alias("p"), F.col("shingles").alias("_p"))
    apart = (rest.join(sets.select("doc_id", F.col("shingles").alias("_s")), "doc_id").join(pivot, "pivot")
             .withColumn("differences", F.concat(F.array_except("_s", "_p"), F.array_except("_p", "_s"))).drop("_s", "_p")
             .withColumn("e", F.size("differences")))
    over = F.col("e") - c * (F.col("n") + F.col("p"))
    # Rounding must not turn an exact bound into a stricter one.
    apart = store(apart.withColumn("outside", over > 1e-9)
                  .withColumn("few", F.col("e") - F.floor((F.col("e") + c * (F.col("p") - F.col("n"))) / 2 - 1e-9))
                  .withColumn("many", F.when(F.col("outside"), F.col("e") - F.floor(over / 2 - 1e-9)).otherwise(F.col("few"))),
                  "pivot-differences")
    single = apart.select("pivot", "doc_id", F.explode("differences").alias("shingle"))
    again = single.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1")
    found = (single.join(again, ["pivot", "shingle"]).groupBy("pivot", "doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("again")))
    alone = F.col("e") - F.size("again")  # differences that no other set has are the rarest
    entries = store(apart.drop("differences").join(found, ["pivot", "doc_id"])
                    .select("pivot", "doc_id", "n", "e", "part", "outside", (F.col("few") - alone).alias("few"),
                            F.posexplode(F.slice("again", F.lit(1), F.greatest(F.col("many") - alone, F.lit(0)).cast("int"))).alias("at", "r"))
                    .select("pivot", "doc_id", "n", "e", "part", "outside", (F.col("at") < F.col("few")).alias("rare"), "r.shingle"),
                    "rare-differences")
    x, y = entries.filter("rare").alias("x"), entries.filter("outside").alias("y")
    return (x.join(y, (F.col("x.pivot") == F.col("y.pivot")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") != F.col("y.part"))
                   & (~F.col("x.outside") | (F.col("y.rare") & (F.col("x.doc_id") < F.col("y.doc_id"))))
                   & (F.abs(F.col("x.e") - F.col("y.e")) <= c * (F.col("x.n") + F.col("y.n")) + 1e-9)
                   & (F.least("x.n", "y.n") * 100 >= percent * F.greatest("x.n", "y.n")))
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())


def link_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when 100 times the common part of their shingle sets is at least
    ``percent`` times their union; ``component_id`` is the smallest document id reachable by
    links. Texts of fewer than ``width`` words are one shingle; null texts and texts without
    words link with nothing. ``doc_id`` must be unique. Copies count as one set throughout.
    """

    def needed(n: Column | int) -> Column | int:
        """Shingles that a set of n has in common with any set it links with, at least."""
        return (percent * n + 99) // 100 if isinstance(n, int) else F.ceil(percent * n / 100).cast("int")

    docs = docs.select("doc_id", "text")
    rows = store(_sets(docs, width, lambda n: min(n, n - needed(n) + SHARED + n // SHARED_PER)), "shingles")
    groups = store(rows.filter("n > 0").groupBy("key", "n")
                   .agg(F.min("doc_id").alias("least"), F.min_by("shingles", "doc_id").alias("shingles")), "shingle-sets")

    # Linked sets have as many of their kept, smallest hashes in common as the smaller set was
    # given beyond n - needed(n), or all that they need. A partner has needed(n) shingles at least.
    single = groups.select("least", "n", F.explode("shingles").alias("shingle"))
    twice = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("shingle")
    near = (single.join(twice, "shingle").groupBy("least", "n").agg(F.count(F.lit(1)).alias("shared"))
            .filter(F.col("shared") >= F.least(F.floor(needed(F.col("n")) / SHARED_PER) + SHARED, needed(F.col("n")))))
    near = store(near.select(F.col("least").alias("doc_id")), "near-ids")
    chosen = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near
    sets = store(_sets(docs.join(chosen, "doc_id"), width, lambda n: n).drop("key"), "near-sets")

    # Of all shingles, a linked set must find enough again. Rare ones come first as regions.
    single = sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count(F.lit(1)).alias("seen")).filter("seen > 1")
    found = (single.join(counts, "shingle").groupBy("doc_id", "n")
             .agg(F.sort_array(F.collect_list(F.struct("seen", "shingle"))).alias("again"), F.sum("seen").alias("central")))
    spare = F.size("again") - needed(F.col("n")) + 1
    regions = store(found.filter(spare > 0).select("doc_id", "n", "central", F.explode(F.slice("again", 1, spare)).alias("r"))
                    .select("doc_id", "n", "central", F.col("r.shingle").alias("region")), "regions")
    pivots = (regions.groupBy("region").agg(F.max(F.struct("central", (-F.col("doc_id")).alias("minus"))).alias("p"), F.count(F.lit(1)).alias("members"))
              .filter("members > 1").select("region", (-F.col("p.minus")).alias("pivot")))
    members = store(regions.join(pivots, "region").select("region", "doc_id", "n", "pivot"), "region-members")
    to_pivot = store(_measure(members.filter("doc_id <> pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), sets),
                     "pivot-distances")
    linked = F.col("both") * 100 >= percent * F.col("either")
    links = to_pivot.filter(linked).select("a", "b")

    # What the pivots have not joined: members of one region but of different components.
    parts = components(links)
    placed = (members.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("part", F.coalesce("component", "doc_id")))
    split = placed.groupBy("region").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).filter("lo < hi").select("region")
    rest = placed.filter("doc_id <> pivot").join(split, "region").select("pivot", "doc_id", "n", "part").distinct()
    pairs = _pairs_beside_pivots(store(rest, "region-rest"), sets, percent)
    links = links.union(_measure(pairs, sets).filter(linked).select("a", "b"))

    parts = components(links).withColumnRenamed("node", "least")
    named = groups.select("key", "n", "least").join(parts, "least", "left").select("key", "n", F.coalesce("component", "least").alias("component_id"))
    return (rows.select("doc_id", "key", "n").join(named, ["key", "n"], "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
