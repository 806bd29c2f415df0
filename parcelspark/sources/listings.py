"""Listing ingest: explicit schema, missing-value normalisation, de-duplication and a
quarantine side table for unusable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.functions.numbers import blank_null, is_blank, nan_null


def normalise_missing(df: DataFrame) -> DataFrame:
    """NaN in double columns and empty or all-blank text become NULL; arrays, structs,
    text case and spacing are kept as they are."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(nan_null(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(blank_null(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def ingest(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(clean, quarantined)``.

    ``clean`` has one row per distinct non-blank ``_id`` (copies of one document share
    the id, so the de-duplication shuffles on the id alone). ``quarantined`` holds the
    rows without an id and a ``reason``. Running it on its own output changes nothing."""
    no_id = is_blank("_id")
    quarantined = raw.where(no_id).withColumn(
        "reason", F.when(F.col("_id").isNull(), F.lit("null _id")).otherwise(F.lit("blank _id")))
    clean = normalise_missing(raw.where(~no_id)).dropDuplicates(["_id"])
    return clean, quarantined
