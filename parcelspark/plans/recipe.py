"""A saved feature recipe: fitted once, kept as tables under a version, and applied without a new fit.

Codes of labels and tokens and the means that fill gaps stay as they were saved, so a listing gets the same
features whenever it is coded, alone or among others. Labels that the recipe has not seen get new codes,
which are saved with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import encode as en
from parcelspark.operators.impute import FILL_COLUMNS, column_stats, numeric_frame
from parcelspark.operators.profile import to_long
from parcelspark.session import cut_lineage, path_exists

_TABLES = {"codes": "col string, label string, i int, cnt long", "means": "col string, mean double",
           "vocabulary": "col string, raw string, token string"}


class SavedRecipe:
    """The tables of one version of the recipe, below ``root``/``version``."""

    def __init__(self, spark: SparkSession, root: str, version: str):
        self.spark, self.path = spark, f"{root}/{version}"

    def saved(self) -> bool:
        """Whether this version has been fitted and written as a whole."""
        return path_exists(self.spark, f"{self.path}/codes/_SUCCESS")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_TABLES[name]).parquet(f"{self.path}/{name}")

    def fit(self, listings: DataFrame, vocab: DataFrame) -> SavedRecipe:
        """Fit codes and means on ``listings`` (distinct, with basics) and save them; a version is fitted once."""
        tokens = cut_lineage(en.listing_tokens(listings, vocab))
        codes = en.label_dictionary(listings).unionByName(en.token_codes(tokens))
        means = column_stats(to_long(numeric_frame(listings), FILL_COLUMNS)).select("col", "mean")
        for name, table in (("vocabulary", vocab.select("col", "raw", "token")), ("means", means), ("codes", codes)):
            table.write.parquet(f"{self.path}/{name}")
        return self

    def apply(self, listings: DataFrame) -> DataFrame:
        """``_id``, ``feature`` and ``value`` of distinct listings with basics.

        Labels are coded by their exact text, a missing one as 'unknown'; a list by its rarest token, NULL
        without any; numbers take the saved mean where they are missing."""
        labels = cut_lineage(en.labels_long(listings).withColumn("label", F.coalesce("label", F.lit(en.UNKNOWN_LABEL))))
        tokens = cut_lineage(en.listing_tokens(listings, self.table("vocabulary")))
        seen = (labels.select("col", "label").unionByName(tokens.select("col", F.explode("tokens").alias("label")))
                .groupBy("col", "label").agg(F.count("*").alias("cnt")))
        saved = self.table("codes")
        new = cut_lineage(en.extend_codes(saved, seen).join(saved.select("col", "label"), ["col", "label"], "left_anti"))
        new.write.mode("append").parquet(f"{self.path}/codes")
        codes = self.table("codes")
        coded = labels.join(codes.select("col", "label", "i"), ["col", "label"]).select("_id", "col", F.col("i").cast("double").alias("value"))
        rare = en.rarest_token(tokens, codes).select("_id", "col", F.col("category").cast("double").alias("value"))
        numbers = (to_long(numeric_frame(listings), FILL_COLUMNS).join(self.table("means"), "col")
                   .select("_id", "col", F.coalesce("x", "mean").alias("value")))
        return coded.unionByName(rare).unionByName(numbers).withColumnRenamed("col", "feature")
