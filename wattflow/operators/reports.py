"""Reporting queries: dashboard bounds and profile, previews, top hours."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_bounds(obs: DataFrame, by: Sequence[str] = ("respondent",)) -> DataFrame:
    """First and last calendar date with a row, per group."""
    return obs.groupBy(*by).agg(
        F.to_date(F.min("period")).alias("first_date"), F.to_date(F.max("period")).alias("last_date")
    )


def date_range_filter(df: DataFrame, start: dt.date | str | None, end: dt.date | str | None, period: str = "period") -> DataFrame:
    """Rows whose calendar date lies in [start, end], both inclusive.

    Expressed as ``period >= start AND period < end + 1 day`` on the raw
    column so the comparison can reach the scan as a pushed filter.
    """
    out = df
    if start is not None:
        s = dt.date.fromisoformat(str(start))
        out = out.where(F.col(period) >= F.lit(dt.datetime(s.year, s.month, s.day)).cast("timestamp_ntz"))
    if end is not None:
        e = dt.date.fromisoformat(str(end)) + dt.timedelta(days=1)
        out = out.where(F.col(period) < F.lit(dt.datetime(e.year, e.month, e.day)).cast("timestamp_ntz"))
    return out


def hourly_profile(cleaned: DataFrame, start=None, end=None, by: Sequence[str] = ("respondent",)) -> DataFrame:
    """Mean value by hour of day and fuel over an inclusive date range."""
    f = date_range_filter(cleaned, start, end)
    return f.groupBy(*by, "hour", "series").agg(F.avg("value").alias("avg_value"))


def first_rows(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank (a top-n sort)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def newest_per_group(df: DataFrame, n: int, by: Sequence[str] = ("respondent",)) -> DataFrame:
    """Per group, the ``n`` newest rows by period (series breaks ties), ranked.

    Rows per day tell from which day on a group's newest ``n`` rows lie, so only
    ``n`` rows and the rest of one day are ranked in a group, however long its
    history is.
    """
    day, newest_first = F.to_date("period"), Window.partitionBy(*by).orderBy(F.col("_day").desc_nulls_last())
    days = df.groupBy(*by, day.alias("_day")).agg(F.count(F.lit(1)).alias("_rows"))
    newer = F.sum("_rows").over(newest_first) - F.col("_rows")
    wanted = days.select(*by, "_day", newer.alias("_newer")).where(F.col("_newer") < n)
    since = wanted.groupBy(*[F.col(c).alias(f"_of_{c}") for c in by]).agg(F.min("_day").alias("_since"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
    recent = df.join(since, [*same, day >= F.col("_since")]).select(*df.columns)
    w = Window.partitionBy(*by).orderBy(F.col("period").desc(), F.col("series").asc())
    return recent.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= n)


def peak_periods(mix: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` hours with the highest total generation per respondent."""
    w = Window.partitionBy("respondent").orderBy(F.col("total_generation").desc(), F.col("period").asc())
    r = mix.select("*", F.row_number().over(w).cast("int").alias("rank")).where(F.col("rank") <= n)
    return r.select("respondent", "rank", "period", "total_generation", "dominant_fuel")


def dashboard_points(stacked: DataFrame, profile: DataFrame) -> DataFrame:
    """Every point of the dashboard's two charts: ``mix`` (bands per hour) and ``profile`` (means by hour of day)."""
    bands = stacked.select(F.lit("mix").alias("chart"), "respondent", "series", "period", F.lit(None).cast("int").alias("hour"),
                           "value", "band_low", "band_high")
    none = F.lit(None).cast("double")
    means = profile.select(F.lit("profile").alias("chart"), "respondent", "series", F.lit(None).cast("timestamp_ntz").alias("period"),
                           F.col("hour").cast("int").alias("hour"), F.col("avg_value").alias("value"),
                           none.alias("band_low"), none.alias("band_high"))
    return bands.unionByName(means)
