"""Spread documents over shards so that bytes, words and rows are balanced together.

Vector bin packing: every group of equal texts is a vector (bytes, words, rows) and goes to
the shard whose residual capacity has the highest dot product with it. Groups are packed in
parallel cells first, then the cells' bins are packed the same way onto the shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.storage import number_rows, store

#: Groups of equal texts above this part of a shard are split; smaller ones stay together.
LARGEST_PART = 1 / 4
_SIZES = ["bytes", "words", "rows"]
#: Bytes count most, since they decide how long a shard takes to read.
WEIGHTS = np.array([1.0, 0.2, 0.2])


def _fullest_dot(loads: np.ndarray, size: np.ndarray) -> int:
    """All shards have the same capacity, so the highest dot product with what is left of it
    is the lowest one with the load."""
    return int((loads @ size).argmin())


def pack_shards(docs: DataFrame, shards: int = 16, cells: int = 256) -> DataFrame:
    """Return ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of each shard from 0. Null and empty texts are equal texts of
    no bytes. The driver sees one row per cell and bin, ``cells * shards`` at most.
    """
    text = F.coalesce("text", F.lit(""))
    rows = store(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "))) + 1).cast("long").alias("words")), "shard-rows")
    total = rows.agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows")).first()
    scale = np.array([1.0 / max(total[c] or 1, 1) for c in _SIZES])
    weighed = scale * WEIGHTS

    key = ["text_key", "size", "text_crc32"]
    groups = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.sum("words").alias("words"))
    share = F.greatest(F.col("rows") * scale[2], F.col("rows") * F.col("size") * scale[0], F.col("words") * scale[1])
    large = (groups.withColumn("parts", F.ceil(share * shards / LARGEST_PART).cast("int"))
             .filter("parts > 1").select(*key, "parts"))
    # No more than shards / LARGEST_PART groups in each measure can be that large.
    salted = (rows.join(F.broadcast(large), key, "left")
              .withColumn("salt", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).cast("int"))
              .drop("parts"))
    key.append("salt")
    items = salted.groupBy(*key).agg(F.sum("size").alias("bytes"), F.sum("words").alias("words"),
                                     F.count(F.lit(1)).alias("rows"))
    items = items.withColumn("cell", F.pmod(F.xxhash64(*key), F.lit(cells)).cast("int"))

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, loads = None, np.zeros((shards, 3))
        for frame in frames:
            sizes = frame[_SIZES].to_numpy(float) * weighed
            bins = np.empty(len(frame), dtype=np.int32)
            for i, (own, size) in enumerate(zip(frame["cell"].tolist(), sizes)):
                if own != cell:
                    cell, loads = own, np.zeros((shards, 3))
                bins[i] = _fullest_dot(loads, size)
                loads[bins[i]] += size
            yield frame.assign(bin=bins)

    ordered = items.repartition("cell").sortWithinPartitions("cell", F.desc("bytes"), *key)
    packed = store(ordered.mapInPandas(
        fill, "text_key long, size long, text_crc32 long, salt int, bytes long, words long, rows long, cell int, bin int"),
        "shard-groups")

    bins = packed.groupBy("cell", "bin").agg(*[F.sum(c).alias(c) for c in _SIZES]).toPandas()
    bins = bins.sort_values(["bytes", "cell", "bin"], ascending=[False, True, True])
    loads, placed = np.zeros((shards, 3)), []
    for cell, own, size in zip(bins["cell"].tolist(), bins["bin"].tolist(), bins[_SIZES].to_numpy(float) * weighed):
        shard = _fullest_dot(loads, size)
        loads[shard] += size
        placed.append((cell, own, shard))
    where = docs.sparkSession.createDataFrame(placed, "cell int, bin int, shard int")
    out = (salted.join(packed.select(*key, "cell", "bin"), key).join(F.broadcast(where), ["cell", "bin"])
           .select("doc_id", "size", "text_crc32", "shard"))
    return number_rows(out, "shard", ["doc_id"], "slot")
