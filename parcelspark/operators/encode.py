"""Fitted encoders: label dictionaries, multi-hot tokens through a synonym table,
rarest-token categories, one-hot preparation, per-segment standardisation and street
positions. Fitted state and the synonym table are joined by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.numbers import int_from_text, nan_null, strip_ws
from parcelspark.operators.filters import null_safe_join
from parcelspark.operators.prepare import SEGMENT
from parcelspark.operators.profile import to_long
from parcelspark.operators.windows import chunked_previous
from parcelspark.session import cut_lineage

LABEL_COLUMNS = ["lst", "prov", "area", "city", "cmty", "st", "zip", "rltr", "type", "pstyl",
                 "ptp", "zone"]
UNKNOWN_LABEL = "unknown"


def labels_long(distinct_basics: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """(``_id``, ``col``, ``label``) with the exact text of each label column."""
    return to_long(distinct_basics, cols, value="label", as_number=False)


def frequency_codes(counts: DataFrame) -> DataFrame:
    """Codes from 0 by descending ``cnt`` per ``col`` (ties by label, binary order). A column with very
    many labels is ranked in stretches of equal counts and first letters, not in one task."""
    stretch = F.struct((-F.col("cnt")).alias("cnt"), F.substring("label", 1, 2).alias("first"))
    ranked = chunked_previous(counts.withColumns({"_stretch": stretch, "_least": -F.col("cnt")}), ["col"], "_stretch", ["_least", "label"], F.lit(True))
    return ranked.select("col", "label", (F.col("_pos") - 1).cast("int").alias("i"), "cnt")


def label_dictionary(distinct_basics: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """Codes from 0 by descending frequency per column (ties by label, binary order);
    NULLs are not counted."""
    return frequency_codes(labels_long(distinct_basics, cols).where(F.col("label").isNotNull())
                           .groupBy("col", "label").agg(F.count("*").alias("cnt")))


def extend_codes(state: DataFrame, seen: DataFrame) -> DataFrame:
    """The saved codes plus new ones for the labels of ``seen`` (``col``, ``label``, ``cnt``) without any:
    max(i) + 1, + 2, … in ascending label order. Saved codes never change; a column without any starts at 0."""
    new = seen.join(state.select("col", "label"), ["col", "label"], "left_anti").withColumn("_first", F.substring("label", 1, 3))
    top = state.groupBy("col").agg(F.max("i").alias("_top"))
    codes = (chunked_previous(new, ["col"], "_first", ["label"], F.lit(True)).join(top, "col", "left")
             .select("col", "label", (F.coalesce("_top", F.lit(-1)) + F.col("_pos")).cast("int").alias("i"), "cnt"))
    return state.select("col", "label", "i", "cnt").unionByName(codes)


def extend_dictionary(state: DataFrame, distinct_basics: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """The saved dictionary plus new codes for unseen labels (NULL read as 'unknown')."""
    long = labels_long(distinct_basics, cols).withColumn("label", F.coalesce("label", F.lit(UNKNOWN_LABEL)))
    return extend_codes(state, long.groupBy("col", "label").agg(F.count("*").alias("cnt")))


def label_encode(distinct_basics: DataFrame, dictionary: DataFrame, cols=LABEL_COLUMNS) -> DataFrame:
    """(``_id``, ``col``, ``code``): the code of each listing's exact label."""
    long = labels_long(distinct_basics, cols).withColumn(
        "label", F.coalesce("label", F.lit(UNKNOWN_LABEL)))
    return long.join(dictionary.select("col", "label", F.col("i").alias("code")),
                     ["col", "label"], "left").select("_id", "col", "code")


def write_label_state(state: DataFrame, path: str) -> DataFrame:
    """Write label dictionaries partitioned by column and return all that ``path`` then holds;
    only the columns present in ``state`` are replaced."""
    (state.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("col").parquet(path))
    return state.sparkSession.read.schema(state.schema).parquet(path).select(*state.columns)


def street_position(codes: DataFrame, distinct: DataFrame) -> DataFrame:
    """``street code · 100000 + street number`` as a 64-bit integer; NULL if either part
    is missing. ``codes`` holds the ``st`` codes from ``label_encode``."""
    st = codes.where(F.col("col") == "st").select("_id", "code")
    num = distinct.select("_id", int_from_text("st_num").alias("n"))
    pos = F.try_add(F.try_multiply(F.col("code").cast("bigint"), F.lit(100000).cast("bigint")), F.col("n"))
    return num.join(st, "_id", "left").select("_id", pos.alias("pos"))


# --- multi-hot vocabulary --------------------------------------------------------

class Vocabulary:
    """A synonym table ``(col, raw, token)`` for the featuriser, which gives every token a column of
    its own: as the tokens are columns of a plan, the table is part of the plan too."""

    def __init__(self, vocab: DataFrame):
        raw_map: dict[str, dict[str, list[str]]] = {}
        for r in vocab.select("col", "raw", "token").distinct().collect():
            raw_map.setdefault(r["col"], {}).setdefault(r["raw"], []).append(r["token"])
        self.columns = sorted(raw_map)
        self.raw = {c: {k: sorted(v) for k, v in m.items()} for c, m in raw_map.items()}
        self.defaults = {c: self.raw[c].get("-", []) for c in self.columns}
        self.tokens = {c: sorted({t for v in self.raw[c].values() for t in v}) for c in self.columns}

    def elements(self, df: DataFrame, c: str) -> Column:
        if isinstance(df.schema[c].dataType, T.ArrayType):
            return F.col(c)
        return F.when(F.col(c).isNotNull(), F.array(c))

    def carried(self, df: DataFrame, c: str) -> Column:
        """Distinct canonical tokens of column ``c`` for each row (empty when none)."""
        m = F.create_map(*[x for raw, toks in self.raw[c].items()
                           for x in (F.lit(raw), F.array(*[F.lit(t) for t in toks]))])
        default = F.array(*[F.lit(t) for t in self.defaults[c]]).cast("array<string>")
        elems = F.filter(self.elements(df, c), lambda e: e.isNotNull())
        mapped = F.transform(elems, lambda e: F.coalesce(F.try_element_at(m, e), default))
        return F.coalesce(F.array_distinct(F.flatten(mapped)), F.array().cast("array<string>"))


#: A column with at most so many synonyms or codes is searched within the row; larger ones are joined.
SEARCHED = 200


def listing_tokens(distinct: DataFrame, vocab: DataFrame) -> DataFrame:
    """(``_id``, ``col``, ``tokens``) for every listing and vocabulary column: the canonical tokens of its
    values, the column's default ones for unknown values, none for missing ones.

    The synonym table may have any size: columns with very many synonyms are joined by value."""
    sizes = {r["col"]: r["count"] for r in vocab.groupBy("col").count().collect() if r["col"] in distinct.columns}
    if not sizes:
        return distinct.select("_id", F.lit("").alias("col"), F.array().cast("array<string>").alias("tokens")).limit(0)

    def values(c: str) -> Column:
        return F.col(c) if isinstance(distinct.schema[c].dataType, T.ArrayType) else F.array(c)

    synonyms = vocab.groupBy("col", "raw").agg(F.collect_set("token").alias("known"))
    few = sorted(c for c, n in sizes.items() if n <= SEARCHED)
    parts = []
    for cols, tokens in ((few, _tokens_in_row), (sorted(sizes.keys() - set(few)), _tokens_by_join)):
        if cols:
            lists = F.array(*[F.struct(F.lit(c).alias("col"), values(c).alias("raws")) for c in cols])
            parts.append(tokens(distinct.select("_id", F.inline(lists)), synonyms.where(F.col("col").isin(cols))))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _tokens_in_row(lists: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Every list meets all synonyms of its column at once, so that it need not be split up and collected again."""
    words = (synonyms.where(F.col("raw").isNotNull()).groupBy("col")
             .agg(F.map_from_entries(F.collect_list(F.struct("raw", "known"))).alias("words")))
    known = F.transform(F.filter("raws", lambda raw: raw.isNotNull()), lambda raw: F.coalesce(
        F.try_element_at("words", raw), F.try_element_at("words", F.lit("-")), F.array().cast("array<string>")))
    return lists.join(F.broadcast(words), "col", "left").select(
        "_id", "col", F.coalesce(F.array_distinct(F.flatten(known)), F.array().cast("array<string>")).alias("tokens"))


def _tokens_by_join(lists: DataFrame, synonyms: DataFrame) -> DataFrame:
    defaults = synonyms.where(F.col("raw") == "-").select("col", F.col("known").alias("default"))
    each = lists.select("_id", "col", F.explode_outer("raws").alias("raw"))
    known = each.join(synonyms, ["col", "raw"], "left").join(defaults, "col", "left")
    tokens = F.when(F.col("raw").isNotNull(), F.coalesce("known", "default"))
    return (known.select("_id", "col", F.explode_outer(tokens).alias("token"))
            .groupBy("_id", "col").agg(F.collect_set("token").alias("tokens")))


def multi_hot(distinct: DataFrame, vocab: DataFrame) -> DataFrame:
    """One 0/1 row per listing, vocabulary column and token of that column."""
    every = vocab.groupBy("col").agg(F.collect_set("token").alias("every"))
    cells = F.transform("every", lambda t: F.struct(t.alias("token"), F.array_contains("tokens", t).cast("int").alias("value")))
    return listing_tokens(distinct, vocab).join(every, "col").select("_id", "col", F.inline(cells))


def token_codes(tokens: DataFrame) -> DataFrame:
    """Codes of the tokens that listings carry, by descending number of listings (ties by token)."""
    return frequency_codes(tokens.select("col", F.explode("tokens").alias("label")).groupBy("col", "label").agg(F.count("*").alias("cnt")))


def rarest_token(tokens: DataFrame, codes: DataFrame) -> DataFrame:
    """Per listing and column, the largest code among its tokens; NULL when it carries none.

    Like synonyms, the codes of a column are searched within the row unless they are very many."""
    many = [r["col"] for r in codes.groupBy("col").count().where(F.col("count") > SEARCHED).collect()]
    joined = F.col("col").isin(many)
    ranks = (codes.where(~joined & F.col("label").isNotNull()).groupBy("col", "label").agg(F.max("i").alias("i"))
             .groupBy("col").agg(F.map_from_entries(F.collect_list(F.struct("label", "i"))).alias("ranks")))
    rarest = (tokens.where(~joined).join(F.broadcast(ranks), "col", "left")
              .select("_id", "col", F.array_max(F.transform("tokens", lambda t: F.try_element_at("ranks", t))).alias("category")))
    if not many:
        return rarest
    flat = tokens.where(joined).select("_id", "col", F.explode_outer("tokens").alias("label"))
    return rarest.unionByName(flat.join(codes.select("col", "label", "i"), ["col", "label"], "left").groupBy("_id", "col")
                              .agg(F.max("i").alias("category")))


def token_category(distinct: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per listing and column, the code of its rarest token; NULL when it carries none."""
    tokens = cut_lineage(listing_tokens(distinct, vocab))
    return rarest_token(tokens, cut_lineage(token_codes(tokens)))


def one_hot_category(distinct: DataFrame, col: str = "pstyl") -> DataFrame:
    """The value, or the column's mode when NULL or integer-looking (mode over
    non-integer-looking values, ties to the smallest). The mode is one fitted scalar."""
    integer_like = F.coalesce(strip_ws(col).rlike(r"^[0-9]+$"), F.lit(False))
    usable = distinct.where(F.col(col).isNotNull() & ~integer_like)
    row = usable.groupBy(col).count().agg(
        F.min_by(col, F.struct(-F.col("count"), F.col(col))).alias("_mode")).first()
    mode = row["_mode"] if row else None
    keep = F.col(col).isNotNull() & ~integer_like
    return distinct.select("_id", F.when(keep, F.col(col)).otherwise(F.lit(mode)).alias("category"))


def one_hot(categories: DataFrame, values: list[str]) -> DataFrame:
    """Indicator columns ``<value>_b`` for a fixed list of category values."""
    return categories.select("_id", *[
        (F.col("category") == v).cast("int").alias(f"{v}_b") for v in values])


def standardize(distinct_basics: DataFrame, features=("bdrms", "bthrms", "gr", "lat", "lng"),
                keys=SEGMENT) -> DataFrame:
    """z = (x − segment mean) / segment population std; 0 for a constant segment; NULL
    stays NULL. Segment statistics come from one aggregation joined back by key."""
    long = distinct_basics.select("_id", *keys, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), nan_null(f).alias("x")) for f in features])))
    stats = long.groupBy(*keys, "feature").agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_s"))
    j = null_safe_join(long, stats, [*keys, "feature"], "left")
    z = F.when(F.col("x").isNull(), F.lit(None).cast("double")).when(
        F.col("_s") == 0, F.lit(0.0)).otherwise((F.col("x") - F.col("_m")) / F.col("_s"))
    return j.select("_id", "feature", z.alias("z"))
