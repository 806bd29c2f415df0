"""Numbers hidden in text fields, and missing-value normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An unsigned digit run with an optional decimal part; signs and separators are not kept.
NUMBER_TOKEN = r"[0-9]+(?:\.[0-9]+)?"
PLAIN_INT = r"^[0-9]+$"
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing white space (any kind, not only blanks)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def nan_null(c) -> Column:
    """NaN becomes NULL; everything else is unchanged."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def blank_null(c) -> Column:
    """Empty or all-blank text becomes NULL; other text keeps its case and spacing."""
    c = col(c)
    return F.when(F.length(strip_ws(c)) > 0, c)


def is_blank(c) -> Column:
    """True when the text is NULL, empty or only white space."""
    return F.coalesce(F.length(strip_ws(col(c))) == 0, F.lit(True))


def number_tokens(c, strip_thousands: bool = False) -> Column:
    c = col(c)
    if strip_thousands:
        c = F.regexp_replace(c, ",", "")
    return F.regexp_extract_all(c, F.lit(NUMBER_TOKEN), 0)


def float_from_text(c, strip_thousands: bool = False) -> Column:
    """Float reading of a text field: the tokens joined without separators if that is
    all digits, else the first token. No token gives NULL.

    '$3,456' → 3456; '3,456.78' → 3 (3456.78 with ``strip_thousands``); '-5' → 5."""
    c = col(c)
    tokens = number_tokens(c, strip_thousands)
    joined = F.array_join(tokens, "")
    return (F.when(c.isNull() | (F.size(tokens) == 0), F.lit(None).cast("double"))
            .when(joined.rlike(PLAIN_INT), joined.try_cast("double"))
            .otherwise(F.try_element_at(tokens, F.lit(1)).try_cast("double")))


def int_from_text(c) -> Column:
    """Integer reading of a text field: all tokens joined and read as one number,
    truncated; NULL when the join is not a number. '12-14' → 1214, '3,456.78' → 3456."""
    c = col(c)
    joined = F.array_join(number_tokens(c), "")
    return (F.when(joined.rlike(PLAIN_INT), joined.try_cast("bigint"))
            .when(joined.rlike(r"^[0-9]+\.[0-9]+$"),
                  F.substring_index(joined, ".", 1).try_cast("bigint")))


def plain_int(c) -> Column:
    """Text that is only digits (after trimming) read as an int, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_INT), t.try_cast("int"))


def plain_number(c) -> Column:
    """Digits with at most one decimal point between digits, read as a double, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


_N = r"([0-9]+(?:\.[0-9]+)?)"


def resolve_range(c) -> Column:
    """One number from floor-area text: 'a-b' → midpoint, 'n+' → n, '<n' → 0.75·n,
    a plain number → itself, anything else → NULL."""
    t = strip_ws(c)
    rng = rf"^{_N}\s*-\s*{_N}$"
    plus = rf"^{_N}\s*\+$"
    below = rf"^<\s*{_N}$"
    a = F.regexp_extract(t, rng, 1).try_cast("double")
    b = F.regexp_extract(t, rng, 2).try_cast("double")
    return (F.when(t.rlike(rng), (a + b) / 2)
            .when(t.rlike(plus), F.regexp_extract(t, plus, 1).try_cast("double"))
            .when(t.rlike(below), F.regexp_extract(t, below, 1).try_cast("double") * 0.75)
            .otherwise(plain_number(t)))
