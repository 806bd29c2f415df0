"""Deal and property type, yes/no flags and ordinal codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.numbers import col, int_from_text, nan_null

# Property types and the prefixes (case-insensitive) that identify them in a type word.
# The order matters: an element is tried against the types in this order.
TYPE_PATTERNS = [
    ("Semi-Detached", ["Semi-"]),
    ("Detached", ["Det", "Cottage", "Link", "Rural Resid"]),
    ("Townhouse", ["Att", "Townhouse"]),
    ("Condo", ["Apartment", "Condo Apt", "Co-Op Apt", "Co-Ownership Apt",
               "Comm Element Condo", "Leasehold Condo"]),
]
PROPERTY_TYPES = ["Detached", "Semi-Detached", "Townhouse", "Condo"]
TYPE_INITIAL = {"Detached": "D", "Semi-Detached": "S", "Townhouse": "T", "Condo": "C"}

# Yes/no listing fields and the text that means yes.
FLAG_TOKENS = {
    "cac_inc": "Y", "comel_inc": "Y", "heat_inc": "Y", "prkg_inc": "Y", "hydro_inc": "Y",
    "water_inc": "Y", "all_inc": "Y", "pvt_ent": "Y", "insur_bldg": "Y", "tv": "Y",
    "den_fr": "Y", "ens_lndry": "Y", "status": "A",
}

# Balcony words and their ordinal codes; anything else is 0.
BALCONY_CODES = {"None": 0, "Open": 1, "Terr": 2, "Jlte": 3, "Encl": 4}

# Floor-level words and their numeric level; other text falls back to its number, else 1.
LEVELS = {
    "Bsmt": 0, "Basement": 0, "Bsmnt": 0, "Sub-Bsmt": 0,
    "Lower": 0.5,
    "Main": 1, "Flat": 1, "Ground": 1, "Loft": 1, "M": 1, "U": 1, "Other": 1,
    "Unknown": 1, "Laundry": 1,
    "Upper": 1.5, "In Betwn": 1.5, "In-Betwn": 1.5, "Above": 1.5,
    "2nd": 2, "2Nd": 2, "Second": 2,
    "3rd": 3, "3Rd": 3, "Third": 3,
    "4th": 4, "4Rd": 4, "Fourth": 4,
    "5th": 5, "Fihth": 5,
    "Sixth": 6,
}


def literal_map(d: dict, value_type: str = "double") -> Column:
    return F.create_map(*chain.from_iterable(
        (F.lit(k), F.lit(v).cast(value_type)) for k, v in d.items()))


def deal_type(saletp="saletp", lp="lp", lpr="lpr") -> Column:
    """0 for a sale, 1 for a lease, NULL when undecidable.

    One element: exactly 'Sale' → 0, 'Lease' or 'Rent' → 1. An empty list is a sale.
    Several elements: no rent price → sale; else no list price → lease; else NULL."""
    arr = col(saletp)
    one = F.try_element_at(arr, F.lit(1))
    no_rent = F.coalesce(nan_null(lpr), F.lit(0.0)) == 0
    no_price = F.coalesce(nan_null(lp), F.lit(0.0)) == 0
    return (F.when(arr.isNull(), F.lit(None))
            .when(F.size(arr) == 0, 0)
            .when(F.size(arr) == 1, F.when(one == "Sale", 0).when(one.isin("Lease", "Rent"), 1))
            .when(no_rent, 0)
            .when(no_price, 1)).cast("int")


def _type_of_word(lx: Column) -> Column:
    expr = None
    for name, prefixes in TYPE_PATTERNS:
        cond = None
        for p in prefixes:
            c = F.startswith(lx, F.lit(p.lower()))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def property_type(ptype2="ptype2") -> Column:
    """The type of the first element of the type list that starts with a known prefix."""
    types = F.filter(F.transform(F.transform(col(ptype2), F.lower), _type_of_word), lambda t: t.isNotNull())
    return F.try_element_at(types, F.lit(1))


def type_contains(ptype2, type_name: str) -> Column:
    """Some element contains, anywhere and case-insensitively, one of the type's
    patterns (the looser test used to select training scopes)."""
    prefixes = dict(TYPE_PATTERNS)[type_name]

    def hit(x):
        cond = None
        for p in prefixes:
            c = F.instr(F.lower(x), p.lower()) > 0
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))

    return F.coalesce(F.exists(col(ptype2), hit), F.lit(False))


def flag(c, token: str) -> Column:
    """1 when the text equals the positive token exactly, else 0 (NULL too)."""
    return F.coalesce((col(c) == F.lit(token)).cast("int"), F.lit(0))


def pets_code(c="pets") -> Column:
    first = F.substring(F.coalesce(col(c), F.lit("None")), 1, 1)
    return F.when(first == "N", 0).when(first == "R", 1).otherwise(2).cast("int")


def balcony_code(c="balcony") -> Column:
    return F.coalesce(F.try_element_at(literal_map(BALCONY_CODES, "int"), col(c)), F.lit(0))



def level_of(c) -> Column:
    """Numeric floor level of a level word; other text gives its number, else 1."""
    c = col(c)
    known = F.when(c.isNotNull(), F.try_element_at(literal_map(LEVELS), c))
    return F.coalesce(known, int_from_text(c).cast("double"), F.lit(1.0))
