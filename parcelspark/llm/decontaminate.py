"""Find benchmark passages in training documents by winnowed word fingerprints.

A fingerprint is the smallest hash of five consecutive words within six neighbouring such
grams. Two texts that share ten words in a row share one, so a join of fingerprints finds
every document that can hold a benchmark window; only those documents are then compared
window by window, and neighbouring hits grow into whole passages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.storage import store

#: Words of a window; every shared span of this length is found.
SPAN = 10
#: Words of a hashed gram. A window of grams covers exactly SPAN words.
GRAM = 5
#: A table of at most so many rows of two numbers is broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 1_000_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    """Runs of letters and digits; all characters beyond ASCII are letters here."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SEPARATORS), "")


def exact_words(text: Column) -> Column:
    """Words with A to Z in lower case and other letters as they are."""
    return F.transform(_words(text), lambda w: F.translate(w, _UPPER, _LOWER))


def _fingerprints(words: Column) -> Column:
    """Distinct smallest gram hashes of all windows of neighbouring grams."""
    grams = lambda h: F.transform(h, lambda _, i: F.xxhash64(F.slice(h, i + 1, GRAM)))
    least = lambda g: F.array_distinct(F.transform(g, lambda _, i: F.array_min(F.slice(g, i + 1, SPAN - GRAM + 1))))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(grams(h), least))


def _windows(words: Column, length: Column) -> Column:
    """Hash of the ``length`` words from each position on that has so many."""
    return _let(words, lambda w: F.transform(
        F.when(F.size(w) >= length, F.sequence(F.lit(1), F.size(w) - length + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice(w, i, length), length)))


def _bounded(df: DataFrame) -> DataFrame:
    """Broadcast a stored table if it is small."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_passages(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (word counts, passages).

    Word counts: ``doc_id``, ``n_words`` of every document; a null text has none. Passages:
    ``doc_id``, ``item_id``, ``start``, ``stop``: maximal runs of document words (from 0, stop
    exclusive) covered by windows of the item. Windows are ten consecutive item words, or the
    whole item if it has fewer; items without words match nothing. Repeated items and
    documents are reported each on their own.
    """
    items = benchmark.select("item_id", exact_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(SPAN)))
    windows = store(items.select("item_id", "length", F.explode(F.array_distinct(_windows(F.col("words"), F.col("length")))).alias("window")),
                    "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # SPAN at most

    # Full lower case is cheaper than A to Z alone and can only add candidates. Only a capital sigma's
    # lower case depends on what stands around it, so it is replaced first.
    common = _words(F.lower(F.replace("text", F.lit("Σ"), F.lit("σ"))))
    short = [n for n in lengths if n < SPAN]

    def prints(words: Column) -> Column:
        """Items shorter than a window have no guaranteed fingerprint: their lengths are hashed everywhere."""
        return F.concat(_fingerprints(words), *[_windows(words, F.lit(n)) for n in short])

    known = store(benchmark.select(F.explode(prints(common)).alias("print")).distinct(), "benchmark-prints")
    rows = store(docs.select("doc_id", _let(common, lambda w: F.struct(F.size(w).alias("n"), prints(w).alias("prints"))).alias("w"))
                 .select("doc_id", F.col("w.n").cast("long").alias("n_words"), F.explode_outer("w.prints").alias("print"))
                 .join(_bounded(known).withColumn("known", F.lit(True)), "print", "left")
                 .groupBy("doc_id", "n_words").agg(F.coalesce(F.max("known"), F.lit(False)).alias("candidate")), "document-words")

    candidates = rows.filter("candidate").select("doc_id").distinct()
    texts = docs.select("doc_id", "text").join(_bounded(candidates), "doc_id")
    words = texts.select("doc_id", exact_words(F.col("text")).alias("words"))
    hits = None
    for n in lengths:
        own = words.select("doc_id", F.lit(n).alias("length"), F.posexplode(_windows(F.col("words"), F.lit(n))).alias("start", "window"))
        hits = own if hits is None else hits.unionByName(own)
    if hits is None:
        passages = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start int, stop int")
        return rows.select("doc_id", "n_words"), passages
    hits = (hits.join(_bounded(windows), ["length", "window"])
            .select("doc_id", "item_id", "start", (F.col("start") + F.col("length")).alias("stop")))
    return rows.select("doc_id", "n_words"), merge_runs(hits, ["doc_id", "item_id"])


def merge_runs(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping and adjoining (``start``, ``stop``) runs of each key."""
    along = Window.partitionBy(*keys).orderBy("start", "stop")
    before = along.rowsBetween(Window.unboundedPreceding, -1)
    new = F.coalesce(F.col("start") > F.max("stop").over(before), F.lit(True))
    return (spans.withColumn("_new", new.cast("int")).withColumn("_run", F.sum("_new").over(along))
            .groupBy(*keys, "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("_run"))


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside passages), ``item_ids`` found, sorted as text."""
    counts, passages = find_passages(docs, benchmark)
    passages = store(passages, "passages")
    hit = merge_runs(passages, ["doc_id"]).groupBy("doc_id").agg(F.sum(F.col("stop") - F.col("start")).alias("n_hit"))
    found = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return (counts.join(hit, "doc_id", "left").join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
