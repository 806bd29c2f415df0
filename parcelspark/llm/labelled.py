"""A bounded, repeatable sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return (F.crc32(F.col(doc_id).cast("string")) % parts).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` documents whose ``label`` is 0 or 1, as ``doc_id``, ``text``, ``label``.

    The rows with the least id hashes are taken, whatever the order of the input. Only ids
    are compared to choose them; the chosen list, bounded by ``max_rows``, is broadcast.
    """
    known = labels.filter(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = (known.join(docs.filter("text is not null").select("doc_id"), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
