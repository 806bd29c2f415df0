"""All stages of the corpus pipeline on small made-up documents, odd ones included."""

from __future__ import annotations

import tempfile

import pytest

import corpus_pipeline
from parcelspark.llm import decontaminate, sanitize
from tests.llm.test_corpus_operators import sentences

LEAK = "the quick brown fox jumps over one lazy dog near old mill town"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _spans string, spans int, score string, component_id int"


def folder(spark, texts: list[str | None], junk: set[int]) -> str:
    base = tempfile.mkdtemp(prefix="corpus-")
    rows = [(i, t, "en", "web", len(t or ""), "x", 1, "y", 2) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    labels = [(i, int(i not in junk), 0) for i in range(len(texts)) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("a", LEAK), ("b", None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_each_stage_takes_effect(spark):
    plain = sentences(300, 30, 8)
    texts = [f"zz{i} buy now $$$ click click {i}" if i % 5 == 0 else t for i, t in enumerate(plain)]
    texts += [plain[1], plain[1] + " end", f"{plain[2]} {LEAK}", f"{sentences(1, 30, 9)[0]} write to me@mail.example soon", "", None, " ", plain[4] * 300]
    base, seen = folder(spark, texts, {i for i in range(300) if i % 5 == 0}), {}
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        seen[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    good, single, clean, private = seen.values()
    assert not any(i in good for i in range(0, 300, 5)) and sum(i in good for i in range(300)) > 230
    assert 1 in single and 300 not in single and 301 not in single
    assert 302 in single and 302 not in clean
    assert private[303].endswith("write to [EMAIL] soon") and private.keys() == clean.keys()
    places = corpus_pipeline.run(spark, base)
    assert {r["doc_id"] for r in places.select("doc_id").collect()} == set(private)


@pytest.mark.parametrize("texts", [[], [None, None, ""]])
def test_tables_without_texts(spark, texts):
    assert corpus_pipeline.run(spark, folder(spark, texts, set())).select("doc_id").distinct().count() <= len(texts)


def test_capital_sigma_before_a_mark(spark):
    """The sigma ends a word in both texts, but only one of them has a letter right after the mark."""
    words = "alpha beta gamma delta eps zeta eta theta ΑΣ ΒΑ"
    docs = spark.createDataFrame([(1, words.replace("ΑΣ ΒΑ", "ΑΣ'ΒΑ"))], "doc_id long, text string")
    report = decontaminate.overlap_report(docs, spark.createDataFrame([("i", words)], "item_id string, text string"))
    assert report.first()["n_hit"] == 10


def test_sanitiser_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "call +1 555 123 4567", "a", 2)], "doc_id long, text string, _spans string, spans int")
    assert tuple(sanitize.sanitize(docs).first()) == (1, "call [PHONE]", "a", 2)
    assert sanitize.sanitize(docs.limit(0)).count() == 0
