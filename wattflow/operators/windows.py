"""Ordered per-series features: lags, rolling frames, differences, changes.

A series is one (respondent, series) pair in period order.  Offsets and
frames count rows, not hours, as the features are documented to do; only
``rolling_hours`` measures clock time.  All features of one ordering share a
single shuffle on the series key and a single sort, because Catalyst puts
window expressions with the same specification in one Window operator.  A
series holds at most one row per hour, so each window partition is bounded
by the covered time span, however many times the raw rows were refetched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from wattflow.operators import blocks

SERIES_KEYS = ("respondent", "series")
#: Order of the rows where features run over the whole table (``keys=()``) instead of one series.
TABLE_ORDER = ("period", *SERIES_KEYS)

# Default offsets and frame sizes of the feature set, in rows.
LAGS = (1, 2, 3, 6, 12, 24, 48, 168)
ROLLING_WINDOWS = (3, 6, 12, 24, 48, 168)
ROLLING_STATS = ("mean", "std", "min", "max")
DIFF_LAGS = (1, 24, 168)
PCT_CHANGE_LAGS = (1, 24)
CLOCK_WINDOWS_HOURS = (24, 168)

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def series_window(keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = ("period",)) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order)


def past(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def reverse_past(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Rows from the current one to the end, expressed as a running frame.

    An unbounded-following frame is recomputed for every row; the same rows
    read in descending order form a running frame that costs one pass.
    """
    return (
        Window.partitionBy(*keys)
        .orderBy(F.col("period").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def micros_since_epoch(c: str | Column = "period") -> Column:
    """Microseconds of a wall-clock timestamp since 1970-01-01 00:00."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), col)


def lag_columns(value: str = "value", lags: Sequence[int] = LAGS, keys: Sequence[str] = SERIES_KEYS,
                order: Sequence[str] = ("period",)) -> list[Column]:
    w = series_window(keys, order)
    return [F.lag(value, k).over(w).alias(f"{value}_lag_{k}") for k in lags]


def rolling_columns(
    value: str = "value",
    windows: Sequence[int] = ROLLING_WINDOWS,
    stats: Sequence[str] = ROLLING_STATS,
    keys: Sequence[str] = SERIES_KEYS,
) -> list[Column]:
    """Trailing frames of n rows, current row included.

    A statistic is null unless all n rows exist and hold a value, matching a
    rolling window with ``min_periods = n``.
    """
    fns = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    out = []
    for n in windows:
        f = series_window(keys).rowsBetween(1 - n, 0)
        full = F.count(value).over(f) == n
        for s in stats:
            out.append(F.when(full, fns[s](value).over(f)).alias(f"{value}_rolling_{s}_{n}"))
    return out


def diff_columns(value: str = "value", lags: Sequence[int] = DIFF_LAGS, keys: Sequence[str] = SERIES_KEYS,
                 order: Sequence[str] = ("period",)) -> list[Column]:
    w = series_window(keys, order)
    return [(F.col(value) - F.lag(value, k).over(w)).alias(f"{value}_diff_{k}") for k in lags]


def with_carried(df: DataFrame, value: str = "value", keys: Sequence[str] = SERIES_KEYS, name: str = "_carried") -> DataFrame:
    """Adds the latest non-null value at or before each row."""
    return df.withColumn(name, F.last(value, ignorenulls=True).over(past(keys)))


def pct_change_columns(
    value: str = "value", lags: Sequence[int] = PCT_CHANGE_LAGS, keys: Sequence[str] = SERIES_KEYS, carried: str = "_carried",
    order: Sequence[str] = ("period",)
) -> list[Column]:
    """Fractional change of the carried-forward value; null on a zero base."""
    w = series_window(keys, order)
    g = F.col(carried)
    return [(F.try_divide(g, F.lag(g, k).over(w)) - 1).alias(f"{value}_pct_change_{k}") for k in lags]


def _over_table(df: DataFrame, compute, reach: int, carry: str | None = None) -> DataFrame:
    """Trailing features over all rows as one sequence, in ``TABLE_ORDER``; ``carry`` names a column to have as ``_carried``."""
    parts = blocks.ordered_parts(df, (), TABLE_ORDER)
    if carry:
        known = blocks.nearest_known(parts, {"value": F.col(carry)}, (), TABLE_ORDER)
        parts = known.withColumnRenamed("_before_value", "_carried").drop("_after_value")
    return blocks.in_blocks(parts, compute, reach, order=TABLE_ORDER).drop("_carried")


def table_features(df: DataFrame, value: str = "value") -> DataFrame:
    """Lags, rolling frames, differences and changes over all series interleaved, in ``TABLE_ORDER``.

    Offsets count rows of the whole table.  Rows are dealt to tasks in blocks,
    so no task holds the table.
    """
    def compute(d: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
        return rolling_features(d, value, keys=keys, order=order).select(
            "*", *lag_columns(value, keys=keys, order=order), *diff_columns(value, keys=keys, order=order),
            *pct_change_columns(value, keys=keys, order=order))

    return _over_table(df, compute, max(*LAGS, *ROLLING_WINDOWS, *DIFF_LAGS, *PCT_CHANGE_LAGS), carry=value)


def lag_features(df: DataFrame, value: str = "value", lags: Sequence[int] = LAGS, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    if not keys:
        return _over_table(df, lambda d, k, o: d.select("*", *lag_columns(value, lags, k, o)), max(lags))
    return df.select("*", *lag_columns(value, lags, keys))


def rolling_features(
    df: DataFrame,
    value: str = "value",
    windows: Sequence[int] = ROLLING_WINDOWS,
    stats: Sequence[str] = ROLLING_STATS,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = ("period",),
) -> DataFrame:
    """Trailing n-row mean, sample deviation, min and max, in O(log n) per row.

    A sliding window frame is re-aggregated for every row, costing n updates
    per row and statistic.  Here level k holds the count-free summary
    (mean, sum of squared deviations, min, max) of the 2^k rows ending at
    each row, built from level k-1 and its lag by 2^(k-1).  A frame of n
    rows is the union of the blocks of n's binary digits, merged with the
    parallel variance formula (Chan, Golub and LeVeque), which is exact for
    min and max and numerically stable for the deviation.  A statistic is
    null unless all n rows exist and hold a value: a missing row or a null
    propagates through every block that covers it.  All lags share one
    window specification, so the series is shuffled and sorted once.
    """
    if not keys:
        return _over_table(df, lambda d, k, o: rolling_features(d, value, windows, stats, k, o), max(windows))
    w = series_window(keys, order)
    top = max(windows).bit_length() - 1
    v = F.col(value)
    base = df.columns
    cur = df.select("*", v.alias("_m0"), F.when(v.isNotNull(), F.lit(0.0)).alias("_q0"), v.alias("_lo0"), v.alias("_hi0"))

    def level(k: int, lag: int = 0) -> tuple:
        names = [f"_{x}{k}" for x in ("m", "q", "lo", "hi")]
        return tuple(F.col(c) if lag == 0 else F.lag(c, lag).over(w) for c in names)

    def pair(a: tuple, b: tuple, h: int) -> tuple:
        """Two adjacent blocks of h rows each into one block of 2h rows."""
        (ma, qa, loa, hia), (mb, qb, lob, hib) = a, b
        both = loa.isNotNull() & lob.isNotNull()
        return (
            (ma + mb) / 2,
            qa + qb + (ma - mb) * (ma - mb) * (h / 2.0),
            F.when(both, F.least(loa, lob)),
            F.when(both, F.greatest(hia, hib)),
        )

    def named(block: tuple, k: int) -> list[Column]:
        return [c.alias(f"_{x}{k}") for c, x in zip(block, ("m", "q", "lo", "hi"))]

    # Each Window operator buffers its partition once, so two levels are
    # built per operator from three lags of the level below.
    k = 0
    while k < top:
        h = 2 ** k
        up = pair(level(k), level(k, h), h)
        if k + 2 <= top:
            up_before = pair(level(k, 2 * h), level(k, 3 * h), h)
            cur = cur.select("*", *named(up, k + 1), *named(pair(up, up_before, 2 * h), k + 2))
            k += 2
        else:
            cur = cur.select("*", *named(up, k + 1))
            k += 1
    out = []
    for n in windows:
        blocks = []
        offset = 0
        for k in range(n.bit_length() - 1, -1, -1):
            if n & (1 << k):
                def at(x: str, k=k, offset=offset) -> Column:
                    c = f"_{x}{k}"
                    return F.col(c) if offset == 0 else F.lag(c, offset).over(w)
                blocks.append((2 ** k, at("m"), at("q"), at("lo"), at("hi")))
                offset += 2 ** k
        size, m, q, lo, hi = blocks[0]
        for bsize, bm, bq, blo, bhi in blocks[1:]:
            total = size + bsize
            d = bm - m
            m = m + d * (bsize / total)
            q = q + bq + d * d * (size * bsize / total)
            ok = lo.isNotNull() & blo.isNotNull()
            lo = F.when(ok, F.least(lo, blo))
            hi = F.when(ok, F.greatest(hi, bhi))
            size = total
        exprs = {
            "mean": m,
            "std": F.when(m.isNotNull(), F.sqrt(q / (n - 1)) if n > 1 else F.lit(None).cast("double")),
            "min": lo,
            "max": hi,
        }
        out += [exprs[s].alias(f"{value}_rolling_{s}_{n}") for s in stats]
    return cur.select(*[F.col(f"`{c}`") for c in base], *out)


def sliding_rolling_features(
    df: DataFrame,
    value: str = "value",
    windows: Sequence[int] = ROLLING_WINDOWS,
    stats: Sequence[str] = ROLLING_STATS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """The same statistics from plain sliding frames, for checking ``rolling_features``."""
    return df.select("*", *rolling_columns(value, windows, stats, keys))


def diff_features(df: DataFrame, value: str = "value", lags: Sequence[int] = DIFF_LAGS, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    if not keys:
        return _over_table(df, lambda d, k, o: d.select("*", *diff_columns(value, lags, k, o)), max(lags))
    return df.select("*", *diff_columns(value, lags, keys))


def pct_change_features(
    df: DataFrame, value: str = "value", lags: Sequence[int] = PCT_CHANGE_LAGS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    if not keys:
        return _over_table(df, lambda d, k, o: d.select("*", *pct_change_columns(value, lags, k, order=o)), max(lags), carry=value)
    c = with_carried(df, value, keys)
    return c.select(*df.columns, *pct_change_columns(value, lags, keys)).drop("_carried")


def clock_rolling_features(
    df: DataFrame, value: str = "value", hours: Sequence[int] = CLOCK_WINDOWS_HOURS, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Mean and count of non-null values in the trailing ``h`` clock hours.

    The frame is (period - h, period] in elapsed time, so missing hours shrink
    the window's content instead of stretching it.  All frames of a series are
    added up together: first their first values, then their second ones, and so on.
    """
    out = df.select("*", F.col(value).cast("double").alias("_v"), micros_since_epoch("period").alias("_t"))
    schema = StructType([*df.schema.fields, *[f for h in hours for f in (
        StructField(f"{value}_mean_{h}h", DoubleType()), StructField(f"{value}_count_{h}h", LongType()))]])

    def frames(series):
        import numpy as np
        import pyarrow as pa

        series = series.sort_by("_t")
        t, known = series["_t"].to_numpy(), series["_v"].is_valid().to_numpy()
        v = series["_v"].fill_null(0.0).to_numpy()
        seen = np.concatenate([[0], np.cumsum(known)])
        end = np.searchsorted(t, t, "right")
        series = series.drop_columns(["_v", "_t"])
        for h in hours:
            start = np.searchsorted(t, t - h * 3600 * 1_000_000, "right")
            total = np.zeros(len(t))
            for k in range((end - start).max()):
                total += np.where(start + k < end, v[np.minimum(start + k, end - 1)], 0.0)
            n = seen[end] - seen[start]
            series = series.append_column(f"{value}_mean_{h}h", pa.array(total / np.maximum(n, 1), mask=n == 0))
            series = series.append_column(f"{value}_count_{h}h", pa.array(n, pa.int64()))
        return series

    return out.groupBy(*keys).applyInArrow(frames, schema)


def trim_leading_nulls(df: DataFrame, value: str = "value", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Drops each series' rows before its first non-null value.

    A series whose values are all null is kept whole.
    """
    seen = F.count(value).over(past(keys))
    total = F.count(value).over(Window.partitionBy(*keys))
    marked = df.select("*", ((seen > 0) | (total == 0)).alias("_keep"))
    return marked.where("_keep").drop("_keep")


def table_order_lags(df: DataFrame, value: str = "value", by: Sequence[str] = ("respondent",)) -> DataFrame:
    """Lags over all fuels interleaved, in (period, series) order per respondent.

    This is the literal row-offset behaviour of a feature table sorted by
    period with every fuel in it.  One respondent's current observations hold
    at most one row per fuel and hour, so a partition stays bounded.
    """
    w = Window.partitionBy(*by).orderBy("period", "series")
    lag1 = F.lag(value, 1).over(w)
    return df.select(
        "*",
        lag1.alias(f"{value}_lag_1"),
        F.lag(value, 24).over(w).alias(f"{value}_lag_24"),
        (F.col(value) - lag1).alias(f"{value}_diff_1"),
    )
