"""Nearest neighbours by Euclidean distance from vantage-point trees, one tree per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_ROWS = 128
#: Distances are computed for so many pairs at a time.
PAIRS = 1 << 15


class VantageTree:
    """A balanced vantage-point tree over the rows of one shard.

    Every inner node ranks its rows by distance to its vantage point, cuts them in half and
    keeps the least and greatest distance of each half. A half is skipped for a query when
    the triangle inequality puts all of it further away than the query's current k-th
    neighbour divided by ``factor``; at factor 1 the search is exact, above it faster.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.order = ids, vectors, np.arange(len(ids))
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int, tuple, tuple]] = {}
        todo = [(0, len(ids))]
        while todo:
            a, b = todo.pop()
            if b - a <= LEAF_ROWS:
                continue
            rows = self.order[a:b]
            point = vectors[rows[len(rows) // 2]]
            for _ in range(2):  # a point far from the others separates them best
                far = distances(point[None], vectors[rows])[0]
                point = vectors[rows[int(far.argmax())]]
            d = distances(point[None], vectors[rows])[0]
            by = np.argsort(d, kind="stable")
            self.order[a:b], d, mid = rows[by], d[by], (b - a) // 2
            self.nodes[a, b] = (point, a + mid, (d[0], d[mid - 1]), (d[mid], d[-1]))
            todo += [(a, a + mid), (a + mid, b)]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the k nearest rows of each query, other than the row ``own`` itself."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)
        # Entries: node, its queries, and the least distance that any of its rows can have.
        todo = [(0, len(self.ids), np.arange(len(queries)), np.zeros(len(queries)))]
        while todo:
            a, b, who, least = todo.pop()
            # A tie at the k-th place can still be decided by the id: only larger bounds are skipped.
            near = least * factor <= best[who, -1] * (1 + 1e-12) + 1e-12
            who = who[near]
            if not len(who) or a == b:
                continue
            if (a, b) not in self.nodes:
                rows = self.order[a:b]
                for part in np.array_split(who, 1 + len(who) * (b - a) // PAIRS):
                    d = distances(queries[part], self.vectors[rows])
                    d[own[part][:, None] == self.ids[rows]] = np.inf
                    d = np.hstack([best[part], d])
                    ids = np.hstack([found[part], np.broadcast_to(self.ids[rows], (len(part), len(rows)))])
                    top = np.lexsort((ids, d), axis=1)[:, :k]
                    best[part], found[part] = np.take_along_axis(d, top, 1), np.take_along_axis(ids, top, 1)
                continue
            point, mid, inner, outer = self.nodes[a, b]
            d = distances(queries[who], point[None])[:, 0]
            bounds = [np.maximum(least[near], np.maximum(low - d, d - high)) for low, high in (inner, outer)]
            first = bounds[0] <= bounds[1]
            # The stack is last in, first out: each query's nearer half comes before its other one.
            for mask, half in ((first, 1), (~first, 0), (~first, 1), (first, 0)):
                if mask.any():
                    todo.append((*((a, mid), (mid, b))[half], who[mask], bounds[half][mask]))
        return best, found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between all rows of two arrays in double precision."""
    gap = a[:, None, :] - b[None, :, :]
    return np.sqrt((gap * gap).sum(axis=2))


def nearest(vectors: DataFrame, every: int = 100, k: int = 10, factor: float = 1.0,
            shard_rows: int = 16384, query_block: int = 1024) -> DataFrame:
    """The ``k`` nearest other rows of each row whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the distance); ties go to
    the smaller id. Rows are hashed into shards of about ``shard_rows``; each task indexes one
    shard and answers the query set in blocks. Vectors that are null, zero or hold a null or
    non-finite component take no part, and only vectors of equal length are compared.
    """
    one = F.col("embedding")
    usable = F.forall(one, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(one, lambda x: x != 0)
    rows = vectors.filter(usable).select("vec_id", "embedding", F.size("embedding").alias("_dim"))
    shards = max(1, -(-rows.count() // shard_rows))
    blocks = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(1, -(-shards * shard_rows // (every * query_block)))))
    candidates = rows.select("_dim", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("_shard"),
                             F.lit(-1).cast("long").alias("_block"), "vec_id", "embedding")
    queries = (rows.filter(F.col("vec_id") % every == 0)
               .select("_dim", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("_shard"),
                       blocks.alias("_block"), "vec_id", "embedding"))

    def answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come by shard: first the shard's own vectors, then the query blocks."""
        tree, own, held = None, [], None
        for frame in frames:
            for (dim, shard, block), part in frame.groupby(["_dim", "_shard", "_block"], sort=True):
                if (dim, shard) != held:
                    tree, own, held = None, [], (dim, shard)
                data = (part["vec_id"].to_numpy(np.int64), np.stack(part["embedding"].to_numpy()).astype(float))
                if block < 0:
                    own.append(data)
                    continue
                if tree is None:
                    if not own:
                        continue
                    tree = VantageTree(np.concatenate([x for x, _ in own]), np.concatenate([x for _, x in own]))
                    own = []
                d, ids = tree.search(*data, k, factor)
                real = np.isfinite(d)
                yield pd.DataFrame({"query_id": np.repeat(data[0], k)[real.ravel()], "vec_id": ids[real], "score": d[real]})

    found = (candidates.unionByName(queries).repartition("_dim", "_shard")
             .sortWithinPartitions("_dim", "_shard", "_block", "vec_id")
             .mapInPandas(answer, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
