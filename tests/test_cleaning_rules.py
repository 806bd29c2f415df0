"""Hand-worked cases of the listing cleaning rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelspark.functions import categories as cat
from parcelspark.functions import dates, numbers
from parcelspark.functions.rooms import baths_by_level, room_sizes
from parcelspark.targets import round_to_step
from tests.helpers import listings


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_float_from_text(spark):
    got = one_col(spark, ["$3,456", "3,456.78", "-5", "n/a", "72.37 58.5", None], "string", numbers.float_from_text)
    assert got == [3456.0, 3.0, 5.0, None, 72.37, None]
    assert one_col(spark, ["3,456.78"], "string", lambda c: numbers.float_from_text(c, True)) == [3456.78]


def test_int_from_text(spark):
    got = one_col(spark, ["12A", "12-14", "3,456.78", "72.37 58.5", None], "string", numbers.int_from_text)
    assert got == [12, 1214, 3456, None, None]


def test_plain_numbers(spark):
    assert one_col(spark, [" 1999 ", "1500-1999", "5000+", "0-5", "New", "1,420"], "string",
                   numbers.plain_int) == [1999, None, None, None, None, None]
    assert one_col(spark, ["12.5", "1.2.3", " 7 "], "string", numbers.plain_number) == [12.5, None, 7.0]


def test_resolve_range(spark):
    got = one_col(spark, ["1500-2000", "5000+", "< 700", "<700", "900", "abc", None], "string", numbers.resolve_range)
    assert got == [1750.0, 5000.0, 525.0, 525.0, 900.0, None, None]


def test_deal_type(spark):
    df = listings(spark, [
        {"_id": "a", "saletp": []}, {"_id": "b", "saletp": ["Lease"]},
        {"_id": "c", "saletp": ["Sale", "Lease"], "lpr": 2000.0},
        {"_id": "d", "saletp": ["Sale", "Lease"], "lpr": 2000.0, "lp": 500000.0},
        {"_id": "e", "saletp": ["sale"]}, {"_id": "f", "saletp": ["Rent"]}, {"_id": "g"},
        {"_id": "h", "saletp": ["Sale", "Lease"], "lpr": float("nan")},
    ])
    got = {r["_id"]: r["deal"] for r in df.select("_id", cat.deal_type().alias("deal")).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": None, "e": None, "f": 1, "g": None, "h": 0}


def test_property_type(spark):
    df = listings(spark, [
        {"_id": "a", "ptype2": ["Semi-Detached"]}, {"_id": "b", "ptype2": ["House", "Link"]},
        {"_id": "c", "ptype2": ["Condo Apt"]}, {"_id": "d", "ptype2": ["Condo Townhouse"]},
        {"_id": "e", "ptype2": ["detached"]}, {"_id": "f", "ptype2": []}, {"_id": "g"},
        {"_id": "h", "ptype2": [None, "Att/Row/Twnhouse"]},
    ])
    got = {r["_id"]: r["t"] for r in df.select("_id", cat.property_type().alias("t")).collect()}
    assert got == {"a": "Semi-Detached", "b": "Detached", "c": "Condo", "d": None, "e": "Detached",
                   "f": None, "g": None, "h": "Townhouse"}


def test_levels(spark):
    got = one_col(spark, ["Bsmt", "Lower", "Upper", "7th", "Roof", None, "2nd"], "string", cat.level_of)
    assert got == [0.0, 0.5, 1.5, 7.0, 1.0, 1.0, 2.0]


def test_ordinal_codes(spark):
    assert one_col(spark, ["No", "Restrict", "Yes", None, "x"], "string", cat.pets_code) == [0, 1, 2, 0, 2]
    assert one_col(spark, ["None", "Open", "Terr", "Jlte", "Encl", "Juliette", None], "string",
                   cat.balcony_code) == [0, 1, 2, 3, 4, 0, 0]


def test_repair_date(spark):
    got = one_col(spark, [20221315, 20220015, 2017125, 20210230, 123, None], "int", dates.repair_date)
    assert got == [dt.date(2022, 12, 15), dt.date(2022, 1, 15), dt.date(2017, 1, 25), None, None, None]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2022, 12, 15),)], "d date")
    as_of = dt.date(2023, 1, 1)
    got = df.select(dates.season("d"), dates.month_index("d", as_of), F.weekofyear("d")).collect()
    assert [tuple(r) for r in got] == [(0, 1, 53), (4, 24, 50)]


def test_tax_year(spark):
    df = spark.createDataFrame([(t, dt.date(2022, 3, 1)) for t in ["21", "219", "1985", None]], "t string, d date")
    got = [r[0] for r in df.select(dates.repair_tax_year("t", "d", dt.date(2024, 7, 1))).collect()]
    assert got == [2021, 2019, 2021, 2021]


def test_room_sizes(spark):
    rooms = [{"t": "Master", "l": "Main", "w": 4.0, "h": 5.0}, {"t": "Br", "l": "Main", "w": 3.0, "h": 3.0},
             {"t": "Kitchen", "l": "Main", "w": 2.0, "h": 3.0}]
    df = listings(spark, [{"_id": "a", "rms": rooms}, {"_id": "b"}])
    got = {r["_id"]: tuple(r["s"]) for r in df.select("_id", room_sizes("rms").alias("s")).collect()}
    assert got == {"a": (9.0, 20.0, 15.0, 29.0), "b": (0.0, 0.0, 0.0, 0.0)}
    lit = df.where("_id = 'a'").select(room_sizes("rms", all_rooms=True).alias("s")).first()["s"]
    assert tuple(lit) == (5.0, 6.0, 20.0, 35.0)


def test_bedroom_below_ground_not_counted(spark):
    rooms = [{"t": "2nd Br", "l": "Bsmt", "w": 3.0, "h": 3.0}, {"t": "Bedroom", "l": None, "w": 2.0, "h": float("nan")}]
    df = listings(spark, [{"_id": "a", "rms": rooms}])
    s = df.select(room_sizes("rms").alias("s")).first()["s"]
    assert tuple(s) == (0.0, 0.0, 2.0, 0.0)


def test_baths_by_level(spark):
    baths = [{"l": "Bsmt", "t": 1, "p": 3}, {"l": "Lower", "t": 1, "p": 2}, {"l": "Upper", "t": 2, "p": 4},
             {"l": "5th", "t": 1, "p": 3}]
    df = listings(spark, [{"_id": "a", "bths": baths}, {"_id": "b", "bths": []}])
    got = {r["_id"]: tuple(r["b"]) for r in df.select("_id", baths_by_level("bths").alias("b")).collect()}
    assert got == {"a": (1, 1, 2, 1, 3, 2, 8, 3), "b": (0,) * 8}


def test_round_to_step(spark):
    got = one_col(spark, [512500.0, 513500.0, 19400.0, 19600.0, None, float("nan")], "double",
                  lambda c: round_to_step(c, 1000, 20000, 10_000_000))
    assert got == [512000.0, 514000.0, 0.0, 20000.0, None, None]
    pts = one_col(spark, [14.0, 19.0, 9.0, 21.0, 25.0, 29.0, 20.0, 0.0, 11.0], "double",
                  lambda c: round_to_step(c, 5, 0, 1000))
    assert pts == [15.0, 20.0, 10.0, 20.0, 25.0, 30.0, 20.0, 0.0, 10.0]


def test_flags(spark):
    assert one_col(spark, ["Y", "y", "Yes", None, "N"], "string", lambda c: cat.flag(c, "Y")) == [1, 0, 0, 0, 0]


def test_timestamps(spark):
    got = one_col(spark, ["2024-02-02T22:00:00Z", "2024-02-02 22:00:00+01:00", "2024-02-02", "2024-02-02 05:00:00", "junk"],
                  "string", lambda c: F.unix_seconds(dates.parse_utc_timestamp(c)))
    base = int(dt.datetime(2024, 2, 2, tzinfo=dt.timezone.utc).timestamp())
    assert got == [base + 22 * 3600, base + 21 * 3600, base, base + 5 * 3600, None]


def test_room_and_bath_lists_are_read_once_per_row(spark):
    """Every size and count comes from one reading of the list, not from one each."""
    assert str(room_sizes("the_rooms")).count("the_rooms") == 1
    assert str(baths_by_level("the_baths")).count("the_baths") == 1
