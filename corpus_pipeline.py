"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps, with the
columns of ``documents``; the last one returns the place of every piece in the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import decontaminate, jaccard, packing, quality, sanitize
from parcelspark.llm.queries import TOKENIZER_FILE
from parcelspark.llm.storage import store, without


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects. Null and
    empty texts are scored like any other."""
    weights = quality.train_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    poor = quality.score_quality(docs, weights).filter("score < 0.5").select("doc_id")
    return without(docs, poor, "poor-documents")


def keep_one_copy(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word
    shingles. Null and empty texts are copies of nothing and stay."""
    copies = jaccard.link_documents(docs, width=5, percent=80).filter("doc_id <> component_id").select("doc_id")
    return without(docs, copies, "copies")


def drop_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item. Null and empty texts stay."""
    _, passages = decontaminate.find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return without(docs, passages, "leaked-documents")


def hide_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data in the texts by its kind and bring ``n_chars`` up to date. Null and empty
    texts stay as they are."""
    clean = sanitize.sanitize(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; null and empty texts are an end token alone."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_quality),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read back."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = store(stage(spark, docs, base), f"pipeline-stage-{number}", row_group_bytes=16 << 20)
    return docs
