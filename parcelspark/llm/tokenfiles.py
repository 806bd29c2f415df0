"""Token ids as Parquet list columns, laid out for selective reads."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.llm.bpe import text_encoder
from parcelspark.llm.storage import store

TOKENS = "doc_id long, n_tokens long, ids array<int>"


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, files: int | None = None,
                 row_group_bytes: int = 8 << 20, page_bytes: int = 256 << 10) -> None:
    """Encode whole texts and write them in ascending ``doc_id`` order, one row per document.

    Files cover ascending ranges of ``doc_id`` and are named in that order. Ids are
    dictionary-encoded, so a page holds packed dictionary numbers; ids and counts that do
    not repeat fall back to delta encoding. Row groups and pages are small enough for a
    reader that wants a few documents: page indexes carry the ``doc_id`` bounds of each page.
    Null and empty texts are the end id alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [x + end for x in encoder.encode(part.column(1).to_pylist())]
                counts = np.fromiter((len(x) // 4 for x in ids), dtype=np.int64, count=len(ids))
                flat = pa.array(np.frombuffer(b"".join(ids), dtype="<i4"))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), flat)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), lists],
                                                 names=["doc_id", "n_tokens", "ids"])

    parts = files or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(encode, TOKENS).write
     .option("parquet.writer.version", "PARQUET_2_0").option("parquet.enable.dictionary", "true")
     .option("parquet.block.size", str(row_group_bytes)).option("parquet.page.size", str(page_bytes))
     .option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of :func:`write_tokens`: ``doc_id``, ``n_tokens`` and ``ids``."""
    return spark.read.schema(TOKENS).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """For each document in the files: ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32``, the CRC-32 of its ids as little-endian unsigned 32-bit integers.

    File totals are summed up first, so each task runs along one file only.
    """

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            flat = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            at = lists.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.int64()), batch.column(3)],
                                             names=["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = store(read_tokens(spark, path).withColumn("file", F.input_file_name())
                 .mapInArrow(checksums, "doc_id long, n_tokens long, ids_crc32 long, file string"), "token-index")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("_n"), F.min("doc_id").alias("_least"))
    before = Window.orderBy("_least").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    along = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_first") + F.coalesce(F.sum("n_tokens").over(along), F.lit(0))
    return rows.join(first, "file").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
