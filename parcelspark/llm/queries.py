"""The corpus operators applied to whole tables, as functions of (spark, folder of tables)."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import decontaminate, jaccard, language, packing, quality, sanitize, secrets, shards, tokenfiles, toxicity, vptree
from parcelspark.llm.labelled import fold
from parcelspark.llm.storage import store
from parcelspark.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _tokenizer(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def shard_documents(spark: SparkSession, base: str, n_shards: int = 16) -> DataFrame:
    """Shards of nearly equal bytes, words and rows for all documents."""
    return (shards.pack_shards(_table(spark, base, "documents"), n_shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth embedding, by Euclidean distance."""
    return vptree.nearest(_table(spark, base, "embeddings"), every=100, k=10)


def shingle_links(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard.link_documents(_table(spark, base, "documents"), width=3, percent=90)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; one document in five is held out of the training."""
    docs, held = _table(spark, base, "documents"), fold(5) == 0
    model = toxicity.train_toxicity(docs.filter(~held), _table(spark, base, "labels").filter(~held))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def write_token_files(spark: SparkSession, base: str, path: str | None = None, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as Parquet and describe each document as read back."""
    path = path or scratch_path(spark, "tokens")
    tokenfiles.write_tokens(_table(spark, base, "documents"), path, _tokenizer(tokenizers))
    return tokenfiles.token_index(spark, path)


def pack_sequences(spark: SparkSession, base: str, capacity: int = 2048, tokenizers: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of ``capacity`` tokens."""
    return packing.pack(_table(spark, base, "documents"), _tokenizer(tokenizers), capacity)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document; one document in three is held out of the training."""
    docs, held = _table(spark, base, "documents"), fold(3) == 1
    weights = quality.train_quality(docs.filter(~held), _table(spark, base, "labels").filter(~held))
    return (quality.score_quality(docs, weights)
            .select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; one document in four is held out of the models.

    ``lang_pred`` is the nearest learned language. ``rejected`` marks texts that fit it worse
    than nearly all texts the models have learned from, and texts without letters.
    """
    docs, held = _table(spark, base, "documents"), fold(4) == 2
    models = language.train_languages(docs.filter(~held))
    found = store(language.identify_language(docs, models), "languages")
    learned = docs.filter(~held & F.col("lang").isNotNull()).select("doc_id")
    limit = language.cost_limit(found.join(learned, "doc_id", "left_semi"))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "cost",
                        ((F.col("lang_pred") == "und") | (F.col("cost") > limit)).alias("rejected"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark, and the items they come from."""
    report = decontaminate.overlap_report(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    return report.select("doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"),
                         F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                         (F.col("n_hit") > 0).alias("contaminated"))


def _span_report(found: DataFrame, kinds: Sequence[str], counted: int) -> DataFrame:
    """Count the spans of the first ``counted`` kinds, digest these, and list all as kind:start:stop."""
    spans, names = F.col("spans"), F.array(*map(F.lit, kinds))

    def joined(some: Column) -> Column:
        return F.concat_ws(",", F.transform(some, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])))

    counts = [F.size(F.filter(spans, lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(kinds[:counted])]
    return found.select("doc_id", *counts, F.sha2(joined(F.filter(spans, lambda s: s["kind"] < counted)), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document: counts per kind, all spans, and a digest of the spans found by pattern."""
    return _span_report(sanitize.find_personal_data(_table(spark, base, "documents")), sanitize.KINDS, 4)


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Passwords, keys and tokens of every document: counts of the general kinds, their digest, and all spans."""
    return _span_report(secrets.find_secrets(_table(spark, base, "documents")), [r.kind for r in secrets.RULES], 3)
