"""User-defined column derivations applied in order, skipping steps whose sources are
absent; each step is a Column-building function, so it runs in the JVM.

``derive_columns`` runs plain steps. ``fit_steps`` and ``apply_steps`` run steps that may also be fitted
on the data, give several columns, and read the whole row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.numbers import nan_null, plain_number, resolve_range


@dataclass(frozen=True)
class Step:
    """``target = func(*sources)``; skipped when a source column is absent."""

    name: str
    func: Callable[..., Column]
    sources: Sequence[str]
    target: str


def derive_columns(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply ``steps`` in order; later steps may read earlier targets. All applicable
    steps are folded into one projection."""
    cols: dict[str, Column] = {}
    present = set(df.columns)
    for s in steps:
        if not all(src in present for src in s.sources):
            continue
        args = [cols.get(src, F.col(src)) for src in s.sources]
        cols[s.target] = s.func(*args)
        present.add(s.target)
    return df.withColumns(cols) if cols else df


# A small default set of derivations used by the listing presets.
DEFAULT_STEPS = [
    Step("floor_area", lambda sqft: F.coalesce(plain_number(sqft), resolve_range(sqft)), ["sqft"], "floor_area"),
    Step("price_per_area", lambda lp, a: F.try_divide(nan_null(lp), a), ["lp", "floor_area"], "price_per_area"),
    Step("rooms_total", lambda b, p: F.coalesce(nan_null(b), F.lit(0.0)) + F.coalesce(nan_null(p), F.lit(0.0)),
         ["bdrms", "br_plus"], "rooms_total"),
    Step("fee_share", lambda fee, lp: F.try_divide(nan_null(fee) * 12, nan_null(lp)), ["mfee", "lp"], "fee_share"),
    Step("missing_source", lambda x: x, ["not_a_column"], "never_built"),
]


class _NotYet(Exception):
    """A step has read a column that waits for a fit."""


class RowColumns:
    """The columns of a row as the steps so far have left them, by name."""

    def __init__(self, present: set[str]):
        self._present, self._made, self._waiting = present, {}, set()

    def __contains__(self, name: str) -> bool:
        return name in self._present or name in self._made or name in self._waiting

    def __getitem__(self, name: str) -> Column:
        if name in self._waiting:
            raise _NotYet(name)
        return self._made.get(name, F.col(name))


Fitted = dict[str, dict[str, float | None]]


@dataclass(frozen=True)
class FittedStep:
    """A step that gives the columns ``gives``.

    ``make(row, fitted)`` returns them by name. With ``fit``, ``fit(row)`` names aggregates over all rows,
    whose values ``make`` gets as literals in ``fitted``. A step with a ``source`` is skipped where
    that column is absent."""

    name: str
    gives: Sequence[str]
    make: Callable[[RowColumns, Mapping[str, Column]], Mapping[str, Column]]
    source: str | None = None
    fit: Callable[[RowColumns], Mapping[str, Column]] | None = None


def _run(df: DataFrame, steps: Sequence[FittedStep], fitted: Fitted) -> tuple[RowColumns, dict[tuple[str, str], Column]]:
    """Go through the steps as far as ``fitted`` allows; returns the columns and the fits that can be made next."""
    row, fits = RowColumns(set(df.columns)), {}
    for step in steps:
        if step.source is not None and step.source not in row:
            continue
        try:
            if step.fit and step.name not in fitted:
                fits |= {(step.name, key): value for key, value in step.fit(row).items()}
                row._waiting |= set(step.gives)
                continue
            values = {k: F.lit(v).cast("double") for k, v in fitted.get(step.name, {}).items()}
            made = step.make(row, values)
            row._made |= made
            row._waiting -= set(made)
        except _NotYet:
            row._waiting |= set(step.gives)
    return row, fits


def fit_steps(df: DataFrame, steps: Sequence[FittedStep]) -> Fitted:
    """Fit the steps on all rows as earlier steps leave them. Fits that do not depend on each other
    share one pass over the rows."""
    if len({s.name for s in steps}) < len(steps):
        raise ValueError("steps need names of their own")
    fitted: Fitted = {}
    while True:
        _, fits = _run(df, steps, fitted)
        if not fits:
            return fitted
        values = df.agg(*[value.cast("double").alias(f"v{i}") for i, value in enumerate(fits.values())]).first()
        for (name, key), value in zip(fits, values):
            fitted.setdefault(name, {})[key] = value


def apply_steps(df: DataFrame, steps: Sequence[FittedStep], fitted: Fitted) -> DataFrame:
    """``df`` with the columns that the steps give, without a new fit, in one projection."""
    row, missing = _run(df, steps, fitted)
    if missing:
        raise ValueError(f"steps without a fit: {sorted({name for name, _ in missing})}")
    return df.withColumns(row._made) if row._made else df


_FIT = "step string, key string, value double"


def save_fit(spark: SparkSession, fitted: Fitted, path: str) -> None:
    """Write fitted values as a table at ``path``, which must not exist."""
    spark.createDataFrame([(s, k, v) for s, values in fitted.items() for k, v in values.items()], _FIT).coalesce(1).write.parquet(path)


def load_fit(spark: SparkSession, path: str) -> Fitted:
    fitted: Fitted = {}
    for r in spark.read.schema(_FIT).parquet(path).collect():
        fitted.setdefault(r["step"], {})[r["key"]] = r["value"]
    return fitted


def _area_bounds(row: RowColumns, _: Mapping[str, Column]) -> dict[str, Column]:
    """The ends of 'a-b'; a plain number is both of them."""
    bounds, text = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*-\s*([0-9]+(?:\.[0-9]+)?)\s*$", row["sqft"]
    return {name: F.coalesce(plain_number(text), F.regexp_extract(text, bounds, i).try_cast("double"))
            for i, name in ((1, "area_lo"), (2, "area_hi"))}


def _span(row: RowColumns) -> Column:
    return row["area_hi"] - row["area_lo"]


#: Asking price and width of the floor-area range relative to their means, and the ends of the range.
LISTING_STEPS = [
    FittedStep("ask", ["ask_c"], lambda row, f: {"ask_c": nan_null(row["lp"]) - f["mean"]}, source="lp", fit=lambda row: {"mean": F.avg(nan_null(row["lp"]))}),
    FittedStep("area", ["area_lo", "area_hi"], _area_bounds, source="sqft"),
    FittedStep("fuel", ["fuel_c"], lambda row, _: {"fuel_c": F.length(row["fuel"])}, source="fuel"),
    FittedStep("span", ["span_c"], lambda row, f: {"span_c": _span(row) - f["mean"]}, fit=lambda row: {"mean": F.avg(_span(row))}),
]
