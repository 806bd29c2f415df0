"""Ordered fills per key that stay balanced when one key holds a large share of rows.

A plain window partitioned by the key would put every row of a hot key in one task.
Here each key's rows are cut into chunks of a coarse ordering column; windows run per
(key, chunk), and what crosses chunk borders (the last / first known value, row counts)
comes from a per-chunk summary whose own window is one row per chunk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_fill(df: DataFrame, keys: list[str], chunk: str | None, order: list[str], value: str,
                 positions: bool = False) -> DataFrame:
    """Add ``_prev`` (latest non-null ``value`` at or before the row), ``_next`` (earliest
    non-null at or after it) and, with ``positions``, ``_pos`` (1-based row number per key
    in ``order``). ``chunk`` must be non-decreasing in ``order`` within a key; without one, each
    key is taken whole, which suits keys of few rows and moves these only once."""
    part = [*keys, chunk] if chunk else keys
    o = [F.col(c) for c in order]
    w_f = Window.partitionBy(*part).orderBy(*o).rowsBetween(Window.unboundedPreceding, 0)
    w_b = Window.partitionBy(*part).orderBy(*o).rowsBetween(0, Window.unboundedFollowing)
    v = F.col(value)
    has = F.when(v.isNotNull(), F.struct(*o))
    out = df.withColumns({"_ff": F.last(v, ignorenulls=True).over(w_f),
                          "_bf": F.first(v, ignorenulls=True).over(w_b)})
    if positions:
        out = out.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(*o)))
    if not chunk:
        return out.withColumnsRenamed({"_ff": "_prev", "_bf": "_next", "_rn": "_pos"})
    summary = df.groupBy(*part).agg(F.max_by(v, has).alias("_last"), F.min_by(v, has).alias("_first"),
                                    F.count("*").alias("_n"))
    ws = Window.partitionBy(*keys).orderBy(chunk)
    summary = summary.select(
        *part,
        F.last("_last", ignorenulls=True).over(ws.rowsBetween(Window.unboundedPreceding, -1)).alias("_cin"),
        F.first("_first", ignorenulls=True).over(ws.rowsBetween(1, Window.unboundedFollowing)).alias("_cout"),
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    j = out.join(summary, part, "left")
    cols = {"_prev": F.coalesce("_ff", "_cin"), "_next": F.coalesce("_bf", "_cout")}
    if positions:
        cols["_pos"] = F.col("_off") + F.col("_rn")
    return j.withColumns(cols).drop("_ff", "_bf", "_cin", "_cout", "_off", "_rn")


def chunked_previous(df: DataFrame, keys: list[str], chunk: str | None, order: list[str], value: Column) -> DataFrame:
    """Add ``_pos`` (1-based row number per key in ``order``) and ``_before`` (``value`` of the row
    before, NULL for a key's first row). ``value`` must not be NULL; keys must not be NULL.
    Without a ``chunk``, each key is taken whole."""
    part = [*keys, chunk] if chunk else keys
    within = Window.partitionBy(*part).orderBy(*order)
    out = df.withColumns({"_own": value, "_rn": F.row_number().over(within)}).withColumn("_lag", F.lag("_own").over(within))
    if not chunk:
        return out.drop("_own").withColumnsRenamed({"_rn": "_pos", "_lag": "_before"})
    summary = df.groupBy(*part).agg(F.max_by(value, F.struct(*order)).alias("_last"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(chunk)
    summary = summary.select(*part, F.lag("_last").over(earlier).alias("_in"),
                             F.coalesce(F.sum("_n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (out.join(summary, part).withColumns({"_pos": F.col("_off") + F.col("_rn"), "_before": F.coalesce("_lag", "_in")})
            .drop("_own", "_rn", "_lag", "_in", "_off"))


def fill_timestamps(events: DataFrame, chunk_tokens: int = 1 << 20) -> DataFrame:
    """Per listing, in token order: a missing event time takes the latest earlier one,
    else the earliest later one; then whole epoch seconds. ``events`` has ``token``,
    ``_id`` and ``clusterTime``, one row per token."""
    e = events.withColumn("_chunk", F.floor(F.col("token") / chunk_tokens))
    f = chunked_fill(e, ["_id"], "_chunk", ["token"], "clusterTime")
    ts = F.coalesce("_prev", "_next")
    return f.select("token", "_id", F.unix_seconds(ts).alias("ts_s"))


def interpolate_linear(writes: DataFrame, keys=("_id", "target"), chunk: Column | None = None) -> DataFrame:
    """Fill gaps (NULL or NaN ``value``) per key by straight lines over row positions
    (order: ``written_at`` then ``write_id``), rounded half to even; leading gaps take
    the first known value and trailing gaps the last; known values are unchanged."""
    keys = list(keys)
    chunk = chunk if chunk is not None else F.date_trunc("hour", "written_at")
    w = writes.withColumns({"_chunk": chunk, "_v": F.nanvl("value", F.lit(None).cast("double"))})
    # carry (position, value) of known rows; positions first need the row numbers
    pos = chunked_fill(w, keys, "_chunk", ["written_at", "write_id"], "_v", positions=True)
    pos = pos.withColumn("_known", F.when(F.col("_v").isNotNull(), F.struct(F.col("_pos").alias("p"),
                                                                            F.col("_v").alias("v"))))
    k = chunked_fill(pos.drop("_prev", "_next"), keys, "_chunk", ["written_at", "write_id"], "_known")
    p, n = F.col("_prev"), F.col("_next")
    line = p["v"] + (n["v"] - p["v"]) * (F.col("_pos") - p["p"]) / (n["p"] - p["p"])
    value = (F.when(F.col("_v").isNotNull(), F.col("_v"))
             .when(p.isNotNull() & n.isNotNull(), F.bround(line, 0))
             .otherwise(F.coalesce(p["v"], n["v"])))
    return k.select("write_id", *keys, value.alias("value_i"))
