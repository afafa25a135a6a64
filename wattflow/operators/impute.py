"""Filling null values per series.

Every fill follows the series' period order.  Forward fills are running
frames; backward fills read the series in descending order so that they are
running frames too, instead of a frame to the end that would be recomputed
for every row.  Interpolation takes the previous and next known points as
(time, value) structs in one pass, then weights by elapsed time.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattflow.operators import blocks
from wattflow.operators.windows import SERIES_KEYS, TABLE_ORDER, micros_since_epoch, past, reverse_past

try:
    from pyspark import cloudpickle

    # Ship the per-series fill to Python workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

STRATEGIES = ("interpolate", "forward_fill", "backward_fill", "mean")


def _known(c: str, t: Column) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(t.alias("t"), F.col(c).alias("v")))


def _nearest_known(c: str, keys: Sequence[str]) -> tuple[Column, Column]:
    """The known points of ``c`` before and after each row, both from one pass in period order."""
    by = ", ".join(f"`{k}`" for k in keys)
    order = f"OVER ({f'PARTITION BY {by} ' if by else ''}ORDER BY period)"
    point = f"_known_{c}"
    return tuple(F.expr(f"{f}(`{point}`) IGNORE NULLS {order}") for f in ("lag", "lead"))


def _between(c: str, t: Column, prev: Column, nxt: Column) -> Column:
    """The value of ``c`` at time ``t`` on the line between two known points."""
    span = (nxt["t"] - prev["t"]).cast("double")
    line = prev["v"] + (nxt["v"] - prev["v"]) * F.try_divide((t - prev["t"]).cast("double"), span)
    return F.when(F.col(c).isNotNull(), F.col(c)).when(nxt.isNull() | (span == 0), prev["v"]).otherwise(line)


def fills_in_parts(df: DataFrame, column: str = "value", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """All three ordered fills of ``column`` for series that are too long for one task.

    Adds ``<column>_interpolated``, ``<column>_ffill`` and ``<column>_bfill``.
    Without ``keys`` the whole table is one sequence, in ``TABLE_ORDER``.
    """
    order = ("period",) if keys else TABLE_ORDER
    t = micros_since_epoch("period")
    parts = blocks.ordered_parts(df, keys, order)
    known = blocks.nearest_known(parts, {"point": _known(column, t)}, keys, order)
    before, after = F.col("_before_point"), F.col("_after_point")
    return known.select(*[F.col(f"`{c}`") for c in df.columns], _between(column, t, before, after).alias(f"{column}_interpolated"),
                        before["v"].alias(f"{column}_ffill"), after["v"].alias(f"{column}_bfill"))


def interpolate(df: DataFrame, columns: Sequence[str] = ("value",), keys: Sequence[str] = SERIES_KEYS, flag: str | None = None) -> DataFrame:
    """Time-weighted linear fill of each column; leading nulls stay, trailing take the last value."""
    t = micros_since_epoch("period")
    points = df.select("*", *[_known(c, t).alias(f"_known_{c}") for c in columns])
    # The two points of a row are columns of their own: written into the formula, each mention would be one more window.
    near = {c: _nearest_known(c, keys) for c in columns}
    known = points.select(*[F.col(f"`{c}`") for c in df.columns], *[x.alias(f"_{end}_{c}") for c in columns for end, x in zip(("before", "after"), near[c])])
    by_name = {c: _between(c, t, F.col(f"_before_{c}"), F.col(f"_after_{c}")).alias(c) for c in columns}
    sel = [by_name.get(c, F.col(f"`{c}`")) for c in df.columns]
    if flag:
        first = columns[0]
        sel.append((F.col(first).isNull() & by_name[first].isNotNull()).alias(flag))
    return known.select(*sel)


def forward_fill(df: DataFrame, columns: Sequence[str] = ("value",), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    cols = set(columns)
    sel = [F.last(c, ignorenulls=True).over(past(keys)).alias(c) if c in cols else F.col(c) for c in df.columns]
    return df.select(*sel)


def backward_fill(df: DataFrame, columns: Sequence[str] = ("value",), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    cols = set(columns)
    sel = [F.last(c, ignorenulls=True).over(reverse_past(keys)).alias(c) if c in cols else F.col(c) for c in df.columns]
    return df.select(*sel)


def mean_fill(df: DataFrame, columns: Sequence[str] = ("value",)) -> DataFrame:
    """Fills each column with its whole-table mean (one small aggregate)."""
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    cols = set(columns)
    sel = [F.coalesce(F.col(c), F.lit(means[c])).alias(c) if c in cols and means[c] is not None else F.col(c) for c in df.columns]
    return df.select(*sel)


def impute(df: DataFrame, strategy: str = "interpolate", columns: Sequence[str] = ("value",), keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "interpolate":
        return interpolate(df, columns, keys)
    if strategy == "forward_fill":
        return forward_fill(df, columns, keys)
    if strategy == "backward_fill":
        return backward_fill(df, columns, keys)
    return mean_fill(df, columns)


def _interpolate_frame(pdf, columns: Sequence[str]):
    """Time-weighted fill of ``columns`` in one series, already sorted by period."""
    import numpy as np

    t = pdf["period"].to_numpy(dtype="datetime64[us]").astype("int64").astype(float)
    for c in columns:
        v = pdf[c].to_numpy(dtype=float, na_value=np.nan)
        known = ~np.isnan(v)
        if known.all() or not known.any():
            continue
        filled = np.interp(t, t[known], v[known])
        filled[: int(np.argmax(known))] = np.nan  # leading nulls stay
        pdf[c] = np.where(known, v, filled)
    return pdf


def interpolate_wide(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``interpolate`` for many columns at once, one series per pandas batch.

    Interpolating dozens of columns with window expressions makes Spark
    compile a projection whose size grows with every column; a grouped
    Pandas UDF fills all columns of a series with vectorised ``np.interp``
    instead.  A series holds at most one row per hour of its span, so each
    group stays bounded.
    """
    cols = list(columns)
    schema = df.schema

    def fill(pdf):
        return _interpolate_frame(pdf.sort_values("period", kind="stable").reset_index(drop=True), cols)

    return df.groupBy(*keys).applyInPandas(fill, schema)
