"""The five valuation targets: labels, training deals, hard ranges and rounding steps."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.dates import DEFAULT_AS_OF, as_date
from parcelspark.functions.numbers import col, nan_null, plain_int, plain_number


@dataclass(frozen=True)
class Target:
    """One valuation target.

    ``train_deal``: the deal whose rows train it (None: each deal trains its own model).
    ``score_deals``: deals its models score; None means the deal they were trained on.
    """

    name: str
    stored: str
    step: float
    lo: float
    hi: float
    train_deal: int | None
    score_deals: tuple | None

    def label(self) -> Column:
        if self.name == "bltYr":
            return F.coalesce(plain_int("bltYr"), plain_int("rmBltYr")).cast("double")
        if self.name == "sqft":
            return F.coalesce(plain_number("sqft"), plain_number("rmSqft"))
        return nan_null("sp")

    def label_ok(self, label: Column) -> Column:
        """Row predicate of the target on its label (before the hard range)."""
        if self.name == "rent":
            return (label > 0) & (label < 100_000)
        if self.name in ("value", "sp"):
            return label > 200_000
        return label.isNotNull()


def targets(as_of=DEFAULT_AS_OF) -> dict[str, Target]:
    """Targets in training order: built year and floor area first, as later models may
    use their estimates."""
    year = as_date(as_of).year
    return {
        "bltYr": Target("bltYr", "bltYr_m1", 1, 1800, year, None, None),
        "sqft": Target("sqft", "sqft_m1", 1, 150, 100_000, None, None),
        "rent": Target("rent", "rent_m1", 100, 100, 100_000, 1, (0, 1)),
        "value": Target("value", "value_m1", 1000, 20_000, 10_000_000, 0, (0,)),
        "sp": Target("sp", "sp_m1", 1000, 20_000, 10_000_000, 0, (0,)),
    }


TARGET_ORDER = ["bltYr", "sqft", "rent", "value", "sp"]
STORED_TARGETS = ["value_m1", "sp_m1", "rent_m1", "bltYr_m1", "sqft_m1"]


def rounding_rules(as_of=DEFAULT_AS_OF) -> dict[str, tuple[float, float, float]]:
    """``stored name → (step, lo, hi)`` for estimate rounding."""
    return {t.stored: (t.step, t.lo, t.hi) for t in targets(as_of).values()}


def round_to_step(value, step, lo, hi) -> Column:
    """Round half to even to a multiple of ``step``; a result outside [lo, hi] becomes 0
    (it is not clamped). NULL or NaN stays NULL."""
    v = nan_null(col(value))
    step, lo, hi = (F.lit(x) if not isinstance(x, Column) else x for x in (step, lo, hi))
    r = F.bround(v / step, 0) * step
    return F.when(v.isNull(), F.lit(None).cast("double")).when(
        r.between(lo, hi), r.cast("double")).otherwise(F.lit(0.0))


def round_estimate(value, stored_target, as_of=DEFAULT_AS_OF) -> Column:
    """Round by the rule of the stored target named in column ``stored_target``."""
    rules = rounding_rules(as_of)
    t = col(stored_target)
    step = lo = hi = None
    for name, (s, a, b) in rules.items():
        step = F.when(t == name, s) if step is None else step.when(t == name, s)
        lo = F.when(t == name, a) if lo is None else lo.when(t == name, a)
        hi = F.when(t == name, b) if hi is None else hi.when(t == name, b)
    return F.when(step.isNotNull(), round_to_step(value, step, lo, hi))
