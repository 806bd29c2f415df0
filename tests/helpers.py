"""Builders of tiny listing tables for hand-worked cases."""

from __future__ import annotations

from pyspark.sql import Row

from parcelspark.schema import LISTINGS


def listings(spark, rows: list[dict]):
    """A listings table with the full schema; unspecified fields are NULL.
    The listings passed in are made up for the tests."""
    names = [f.name for f in LISTINGS.fields]
    full = [Row(**{n: r.get(n) for n in names}) for r in rows]
    return spark.createDataFrame(full, LISTINGS)
