"""Pack tokenised documents into training sequences of a fixed length by best-two-fit.

Only the number of pieces of each length matters for the packing, so the plan is made from
a histogram of at most ``capacity`` lengths and then applied to all pieces at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.bpe import text_encoder
from parcelspark.llm.storage import number_rows, store

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
               keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only those above ``capacity``.

    A null or empty text is the end id alone. ``keep_ids`` adds the ids themselves.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer).encode
        for batch in batches:
            rows: list[tuple] = []
            kept: list[np.ndarray] = []
            for doc, ids in zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at: at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(own) // 4, zlib.crc32(own)))
                    if keep_ids:
                        kept.append(np.frombuffer(own, dtype="<i4"))
            cols = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            if keep_ids:
                cols.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(cols, names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES + ", ids array<int>" * keep_ids)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Plan sequences for ``counts`` pieces per length.

    Each sequence is filled greedily, longest fitting piece first; then its smallest piece
    gives way to the two unpacked pieces that fill the widened gap best, if two do so more
    tightly. A pattern of lengths is repeated as long as there are pieces for it. Returns
    runs (length, first piece of that length, pieces per sequence, first sequence, offset):
    pieces of one length are taken in the order of their numbers.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    taken = np.zeros_like(left)
    sizes = np.arange(capacity + 1)
    runs, sequence = [], 0
    while left.any():
        items: list[int] = []
        free = left.copy()
        fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))
        gap = capacity
        while size := int(fits[gap]):
            items.append(size)
            free[size] -= 1
            gap -= size
            if not free[size]:
                fits = np.maximum.accumulate(np.where(free > 0, sizes, 0))
        smallest = items[-1]
        if gap:
            room = gap + smallest
            first = np.flatnonzero(free[: room] > 0)
            second = fits[room - first]
            alone = (second == first) & (free[first] < 2)  # a pair needs two pieces of that length
            if alone.any():
                second[alone] = [fits[s - 1] for s in first[alone]]
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                k = int(total.argmax())
                items[-1:] = [int(first[k]), int(second[k])]
        pattern = {s: items.count(s) for s in items}
        times = int(min(left[s] // n for s, n in pattern.items()))
        offset = 0
        for size, n in pattern.items():
            runs.append((size, int(taken[size]), n, sequence, offset))
            offset += size * n
            taken[size] += n * times
            left[size] -= n * times
        sequence += times
    return runs


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
         keep_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` to the columns of :func:`cut_pieces`. Other columns of
    ``docs`` are not carried; an empty table gives an empty result; repeated texts are
    packed each on their own.
    """
    pieces = store(cut_pieces(docs, tokenizer, capacity, end_id, keep_ids), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = np.array(sorted(best_two_fit(counts, capacity)), dtype=np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 48) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        size, n = length.to_numpy(np.int64), number.to_numpy(np.int64)
        run = runs[np.searchsorted(starts, (size << 48) + n, side="right") - 1]
        past = n - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + past // run[:, 2],
                             "offset": run[:, 4] + past % run[:, 2] * size})

    numbered = number_rows(pieces, "length", ["doc_id", "piece"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
