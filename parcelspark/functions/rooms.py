"""Room and bath lists: sizes of bedrooms and bath counts per floor level."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.categories import level_of
from parcelspark.functions.numbers import col, nan_null

# Lower-case names of the primary bedroom: whole names, and beginnings of longer ones.
PRIMARY_NAMES = ["master", "primary", "mbr", "prim bdrm"]
PRIMARY_STARTS = ["master b", "primary b"]
# Words that make a bedroom after a number ("2nd Br"), and before an optional one ("Bedroom 3").
AFTER_NUMBER = ["br", "bedroom", "b/r", "bedro"]
BEFORE_NUMBER = ["bed", "bedrom", "bedroom", "br"]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def is_primary(name: Column) -> Column:
    name = F.lower(name)
    return name.isin(PRIMARY_NAMES) | name.startswith(PRIMARY_STARTS[0]) | name.startswith(PRIMARY_STARTS[1])


def is_bedroom(name: Column) -> Column:
    name = F.lower(name)
    after = F.regexp_replace(name, "^[0-9]+(nd|rd|th)?", "")
    before = F.regexp_replace(name, " ?[0-9]$", "")
    return ((after != name) & F.trim(after).isin(AFTER_NUMBER)) | before.isin(BEFORE_NUMBER)


def room_sizes(rms="rms", all_rooms: bool = False) -> Column:
    """Struct ``(p_size, p_area, t_size, t_area)``.

    ``p_*`` are w + h and w·h of the last primary bedroom; ``t_*`` sum them over primary
    bedrooms and bedrooms on level 1 or above. Missing dimensions count as 0. With
    ``all_rooms`` every named room counts as primary."""

    def room(r):
        w = F.coalesce(nan_null(r["w"]), F.lit(0.0))
        h = F.coalesce(nan_null(r["h"]), F.lit(0.0))
        if all_rooms:
            primary = r["t"].isNotNull()
        else:
            primary = F.coalesce(is_primary(r["t"]), F.lit(False))
        bedroom = F.coalesce(is_bedroom(r["t"]), F.lit(False)) & (level_of(r["l"]) >= 1)
        return F.struct(primary.alias("primary"), (primary | bedroom).alias("counted"),
                        (w + h).alias("size"), (w * h).alias("area"))

    def sizes(rooms):
        last = F.try_element_at(F.filter(rooms, lambda r: r["primary"]), F.lit(-1))
        zero = F.lit(0.0)

        def total(part):
            return F.aggregate(rooms, zero, lambda a, r: F.when(r["counted"], a + r[part]).otherwise(a))

        return F.struct(
            F.coalesce(last["size"], zero).alias("p_size"),
            F.coalesce(last["area"], zero).alias("p_area"),
            F.coalesce(total("size"), zero).alias("t_size"),
            F.coalesce(total("area"), zero).alias("t_area"),
        )

    return bound(F.transform(col(rms), room), sizes)


def bath_level(l) -> Column:
    """Level 0–3 of a bath entry: its floor level + 0.01, rounded and clamped."""
    lv = F.round(level_of(l) + 0.01)
    return F.least(F.greatest(lv, F.lit(0.0)), F.lit(3.0)).cast("int")


def baths_by_level(bths="bths") -> Column:
    """Struct of ``baths_0..3`` (Σ t) and ``pieces_0..3`` (Σ t·p) per bath level."""
    levelled = F.transform(col(bths), lambda e: F.struct(
        bath_level(e["l"]).alias("k"),
        F.coalesce(e["t"], F.lit(0)).alias("t"),
        F.coalesce(e["t"] * e["p"], F.lit(0)).alias("tp")))

    def sums(levelled):
        fields = []
        for part, name in (("t", "baths"), ("tp", "pieces")):
            for k in range(4):
                s = F.aggregate(F.filter(levelled, on_level(k)), F.lit(0), add(part))
                fields.append(F.coalesce(s, F.lit(0)).cast("int").alias(f"{name}_{k}"))
        return F.struct(*fields)

    def on_level(k):
        return lambda e: e["k"] == k

    def add(part):
        return lambda a, e: a + e[part]

    return bound(levelled, sums)
