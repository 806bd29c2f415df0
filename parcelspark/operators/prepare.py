"""Derived listing columns shared by most operators: deal, type and repaired dates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelspark.functions.categories import deal_type, property_type
from parcelspark.functions.dates import repair_date

SEGMENT = ["deal", "type", "prov", "area", "city"]
MARKET = ["deal", "prov", "city", "type"]


def with_basics(df: DataFrame) -> DataFrame:
    """Add ``deal`` (0 sale, 1 lease), ``type`` and the repaired ``listed``, ``delisted``
    and ``sold`` dates. Unused columns are pruned away by the optimizer."""
    return df.withColumns({
        "deal": deal_type(),
        "type": property_type(),
        "listed": repair_date("onD"),
        "delisted": repair_date("offD"),
        "sold": repair_date("sldd"),
    })
