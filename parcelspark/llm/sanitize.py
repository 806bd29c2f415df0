"""Find personal data, and words that give its owner away, with built-in expressions only.

E-mail, IP, card and phone numbers are matched by pattern. Beyond these, words that keep
company with one such value are judged by information: if knowing the word tells most of
what there is to know about which value a text is about, it discloses the value and is
hidden as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.storage import store

KINDS = ["email", "ip", "card", "phone", "term"]
#: Patterns whose runs cannot start in the middle of a run or give back characters, so that
#: long runs of letters or digits are read once.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A cheap sign without which a pattern cannot match.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
#: Different texts in which a word must have met a value before it is judged.
LEAST_MEETINGS = 3
#: Part of a value's information that a word may tell.
DISCLOSURE = 0.8
#: Tables of at most so many documents with a few terms each are broadcast; larger ones are joined by shuffling.
BROADCAST_ROWS = 100_000
_GAPS = r"[^\p{L}\p{N}]+"


def _spans(text: Column, pattern: Column | str, kind: int) -> Column:
    """Matches of a pattern as structs of start, kind number, stop and value; in code points."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>").alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.length(pair["between"])
        stop = at + F.length(pair["found"])
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), pair["found"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.filter(F.arrays_zip(found.alias("found"), between.alias("between")), lambda p: p["found"].isNotNull())
    return F.aggregate(pairs, start, add, lambda state: state["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled and cast out by nines, adds up to tens."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0


_CHECKS = {
    "email": None,
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: part.cast("double") <= 255),
    "card": _luhn,
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def hide(text: Column, spans: Column, label: str | None = None) -> Column:
    """The text with each span replaced by ``label`` or its kind in brackets; overlapping spans merge into the first."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    labels = F.array(*[F.lit(f"[{k.upper()}]" if label is None else label) for k in KINDS])

    def cut(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.get(labels, span["kind"]))).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def find_values(docs: DataFrame) -> DataFrame:
    """Documents that hold e-mail, IP, card or phone numbers: ``doc_id`` and ``spans``.

    ``words`` are the different words outside of these; ``copy`` is the same for equal texts.
    """
    text, columns = F.col("text"), []
    for kind, pattern in PATTERNS.items():
        check, spans = _CHECKS[kind], _spans(text, pattern, KINDS.index(kind))
        if check:
            spans = F.filter(spans, lambda s: check(s["value"]))
        columns.append(F.when(text.rlike(SIGNS[kind]), spans).otherwise(F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>")))
    return (docs.select("doc_id", "text", F.array_sort(F.concat(*columns)).alias("spans")).filter(F.size("spans") > 0)
            .select("doc_id", "spans", F.xxhash64(text).alias("copy"), F.array_distinct(F.split(hide(text, F.col("spans"), " "), _GAPS)).alias("words")))


def disclosing_terms(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs (``value``, ``term``) in which the term tells too much about the value.

    With N texts, a value in n(v) of them, a term in n(t) and both in n(v, t), the term tells
    log(N n(v,t) / (n(v) n(t))) of the log(N / n(v)) that there is to know. All words of a text
    count as met, wherever they stand. Copies of one text prove nothing, so a pair must meet
    in several different texts; values that are in fewer are left out before words are paired.
    """
    met = values.select("copy", "words", F.explode(F.array_distinct("spans.value")).alias("value"))
    known_values = store(met.groupBy("value", "copy").agg(F.count(F.lit(1)).alias("n"))
                         .groupBy("value").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("with_value"))
                         .filter(F.col("texts") >= LEAST_MEETINGS).drop("texts"), "value-counts")
    pairs = (met.join(known_values.select("value"), "value").select("value", "copy", F.explode("words").alias("term"))
             .filter("term <> ''").groupBy("value", "term", "copy").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("value", "term").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("both"))
             .filter(F.col("texts") >= LEAST_MEETINGS))
    pairs = store(pairs, "value-terms")
    with_term = (docs.select(F.explode(F.array_distinct(F.transform(F.split("text", _GAPS), lambda w: F.xxhash64(w)))).alias("key"))
                 .groupBy("key").agg(F.count(F.lit(1)).alias("with_term")))
    texts = F.lit(float(docs.count()))
    known = F.log(texts / F.col("with_value"))
    told = F.log(texts * F.col("both") / (F.col("with_value") * F.col("with_term")))
    return (pairs.withColumn("key", F.xxhash64("term")).join(with_term, "key").join(known_values, "value")
            .filter((known > 0) & (told >= DISCLOSURE * known)).select("value", "term"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All documents as ``doc_id`` and ``spans`` (start, kind, stop, value), in order of start and kind.

    Kinds number the entries of ``KINDS``; positions are code points from 0, stop exclusive.
    Null and empty texts have no spans. ``doc_id`` must be unique.
    """
    values = store(find_values(docs), "personal-values")
    terms = disclosing_terms(docs, values)
    told = store(values.select("doc_id", F.explode("spans.value").alias("value")).join(terms, "value")
                 .groupBy("doc_id").agg(F.collect_set("term").alias("terms")), "told-terms")
    told = F.broadcast(told) if told.count() <= BROADCAST_ROWS else told
    words = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.concat_ws("|", "terms"), F.lit(r")(?![\p{L}\p{N}])"))
    more = docs.join(told, "doc_id").select("doc_id", _spans(F.col("text"), words, KINDS.index("term")).alias("more"))
    none = F.array().cast("array<struct<start:int,kind:int,stop:int,value:string>>")
    return (docs.select("doc_id").join(values.select("doc_id", "spans"), "doc_id", "left").join(more, "doc_id", "left")
            .select("doc_id", F.array_sort(F.concat(F.coalesce("spans", none), F.coalesce("more", none))).alias("spans")))


def sanitize(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; other columns and rows stay."""
    spans = max(docs.columns, key=len) + "_spans"  # a name that no column has
    found = find_personal_data(docs).filter(F.size("spans") > 0).withColumnRenamed("spans", spans)
    return (docs.join(found, "doc_id", "left")
            .withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(hide(F.col("text"), F.col(spans))))
            .select(*docs.columns))
