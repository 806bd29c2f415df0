"""Price index and salability against plain Python over small made-up listings."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from parcelspark.operators.filters import baseline_rows, usable_listings
from parcelspark.plans import sales
from tests.helpers import listings

TODAY = date(2024, 7, 1)


def home(i, **fields):
    return {"_id": f"H{i}", "prov": "ON", "city": "Town", "ptype2": ["Detached"], "saletp": ["Sale"], "lat": 1.0, "lng": 1.0, "lp": 100_000.0, **fields}


def sold_homes(factor=1.0):
    r, rows = random.Random(1), []
    for i in range(120):
        month = r.choice([1, 2, 3, 5])
        beds, size = float(r.randint(1, 5)), r.choice([None, "1000-1400", "900", "2000+"])
        rows.append(home(i, city=r.choice(["Town", "Mill"]), lst="Sld", sp=factor * 200_000 * (1 + 0.1 * beds) * r.uniform(0.9, 1.1), sldd=20240000 + month * 100 + 5,
                         bdrms=beds, bthrms=2 * beds, gr=r.choice([1.0, float("nan")]), sqft=size))
    return rows


def test_price_index_equals_least_squares(spark):
    """Baths are twice the bedrooms, so many weights fit equally well; the index is the same for all."""
    rows = sold_homes()
    size = {None: None, "1000-1400": 1200.0, "900": 900.0, "2000+": 2000.0}
    x = [[r["bdrms"], r["bthrms"], None if math.isnan(r["gr"]) else r["gr"], size[r["sqft"]]] for r in rows]
    y, city = np.log([r["sp"] for r in rows]), np.array([r["city"] for r in rows])
    a = np.array(x, dtype=float)
    for c in set(city):
        y[city == c] -= y[city == c].mean()
        a[city == c] -= np.nanmean(a[city == c], axis=0)
    a = np.nan_to_num(a)
    rest, want = y - a @ np.linalg.lstsq(a, y, rcond=None)[0], defaultdict(list)
    for r, e in zip(rows, rest):
        want[r["city"], f"2024-{r['sldd'] // 100 % 100:02d}"].append(e)
    got = {(r["city"], r["month"]): r for r in sales.price_index(baseline_rows(listings(spark, rows))).collect()}
    assert set(got) == set(want)
    for key, values in want.items():
        assert got[key]["n"] == len(values) and got[key]["index"] == pytest.approx(100 * math.exp(np.mean(values)))
    assert got["Town", "2024-01"]["chg_1m"] is None and got["Town", "2024-05"]["chg_1m"] is None
    assert got["Town", "2024-05"]["chg_2m"] == pytest.approx(got["Town", "2024-05"]["index"] / got["Town", "2024-03"]["index"] - 1)
    again = {(r["city"], r["month"]): r["index"] for r in sales.price_index(baseline_rows(listings(spark, sold_homes(3.0)))).collect()}
    assert all(again[key] == pytest.approx(got[key]["index"]) for key in want)


def day(d):
    return int(d.strftime("%Y%m%d"))


def test_salability_counts_open_and_withdrawn_listings(spark):
    r, rows, seen = random.Random(2), [], []
    for i in range(300):
        listed, days = TODAY - timedelta(days=r.randint(0, 150)), r.randint(-2, 120)
        end, kind = listed + timedelta(days=days), r.choice(["Sld", "Exp", "New", "Old"])
        field = {"Sld": {"sldd": day(end), "sp": 5.0}, "Exp": {"offD": day(end)}}.get(kind, {})
        rows.append(home(i, onD=day(listed), lst=kind, status="U" if kind == "Old" else "A", **field))
        if kind == "New" or kind in ("Sld", "Exp") and end > TODAY:
            seen.append(((TODAY - listed).days, "open"))
        elif kind != "Old" and days >= 0:
            seen.append((days, kind))
    rows += [home("x", onD=None, lst="New", status="A"), home("y", onD=20240101, lst="Sld", sp=5.0, status="A")]
    got = sales.salability(usable_listings(listings(spark, rows))).collect()
    assert len(got) == 1 and (got[0]["level"], got[0]["n"]) == (1.0, len(seen))
    for horizon in (30, 60, 90):
        still, share = 1.0, 0.0
        for t in range(horizon + 1):
            left = sum(d >= t for d, _ in seen)
            sold, gone = (sum(x == (t, k) for x in seen) for k in ("Sld", "Exp"))
            share += still * sold / left
            still *= 1 - (sold + gone) / left
        assert got[0][f"sold_{horizon}"] == pytest.approx(share)


def test_without_open_listings_salability_is_a_share(spark):
    rows = [home(i, onD=20240101, lst="Sld", sp=5.0, sldd=20240101 + d) for i, d in enumerate([3, 5, 5, 20])]
    rows += [home(9, onD=20240101, lst="Sld", sp=5.0, sldd=20240301)]
    got = sales.salability(usable_listings(listings(spark, rows))).first()
    assert [round(got[f"sold_{h}"], 9) for h in (30, 60, 90)] == [0.8, 1.0, 1.0]


def test_nothing_sold(spark):
    none = listings(spark, [])
    assert sales.price_index(baseline_rows(none)).count() == 0 and sales.salability(usable_listings(none)).count() == 0
