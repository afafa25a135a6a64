"""Raw readings to current observations.

Fetch runs overlap, so one (respondent, fuel, hour) is landed many times,
often with a revised value.  The current observation is the reading of the
latest fetch.  The merge is a single hash aggregation on the key: Spark
combines repeats map-side before the shuffle, so a hot key or a page landed
many times costs one row per map task, not one row per copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.parsing import coerce_value, parse_period, parse_series

KEY = ("respondent", "series", "period")
OBSERVATION_COLUMNS = ("respondent", "series", "period", "value", "fueltype", "run_id", "fetched_at")


def parse_readings(raw: DataFrame) -> DataFrame:
    """Raw readings with typed ``period_ts``, ``series`` and ``value_num`` added."""
    return raw.select(
        "*",
        parse_period("period").alias("period_ts"),
        parse_series("type_name").alias("series"),
        coerce_value("value").alias("value_num"),
    )


def usable_readings(raw: DataFrame) -> DataFrame:
    """Readings with a real period and a fuel name, as typed key columns.

    Columns: respondent, series, period, value (double or null), fueltype,
    run_id, fetched_at.  Null values stay; they are observations of "no value".
    """
    p = parse_readings(raw)
    return p.where(F.col("period_ts").isNotNull() & F.col("series").isNotNull()).select(
        "respondent",
        "series",
        F.col("period_ts").alias("period"),
        F.col("value_num").alias("value"),
        "fueltype",
        "run_id",
        "fetched_at",
    )


def winner_struct(value: str = "value") -> Column:
    """Preference order of competing readings of one key, as a struct.

    Later fetch first, then the larger run id, then a non-null value over a
    null one, then the larger value; the fuel code only breaks exact ties so
    the result never depends on row order.
    """
    v = F.col(value)
    return F.struct(
        F.col("fetched_at").alias("fetched_at"),
        F.col("run_id").alias("run_id"),
        v.isNotNull().alias("has_value"),
        v.alias("value"),
        F.col("fueltype").alias("fueltype"),
    )


def merge_winners(readings: DataFrame, *keep: str) -> DataFrame:
    """One row per key: the preferred reading among typed readings.

    ``keep`` names columns that follow from the key and stay with it.
    """
    w = readings.groupBy(*keep, *KEY).agg(F.max(winner_struct()).alias("w"))
    return w.select(
        *KEY,
        F.col("w.value").alias("value"),
        F.col("w.fueltype").alias("fueltype"),
        F.col("w.run_id").alias("run_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        *keep,
    )


def current_observations(raw: DataFrame) -> DataFrame:
    """Current observation per (respondent, series, period), latest fetch winning."""
    return merge_winners(usable_readings(raw))


def series_values(raw: DataFrame) -> DataFrame:
    """Key and value of the current observations, with all rows of a series in one partition.

    Readings are dealt by series before they are merged, so the merge and the
    windows over a series that follow share one shuffle and one sort.
    """
    fields = usable_readings(raw).repartition("respondent", "series")
    return merge_winners(fields).select(*KEY, "value")


def observation_values(raw: DataFrame) -> DataFrame:
    """Current observations narrowed to the key and the value."""
    return current_observations(raw).select(*KEY, "value")


def value_revisions(raw: DataFrame) -> DataFrame:
    """Keys that landed with two or more distinct non-null values.

    ``first_value``/``last_value`` are the values of the earliest and the
    latest landing by (fetched_at, run_id, value).
    """
    r = usable_readings(raw).where(F.col("value").isNotNull())
    order = F.struct("fetched_at", "run_id", "value")
    g = r.groupBy(*KEY).agg(
        F.count_distinct("value").alias("versions"),
        F.count(F.lit(1)).alias("landings"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    return g.where(F.col("versions") >= 2).select(
        *KEY,
        "versions",
        "landings",
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
    )


def observation_history(raw: DataFrame) -> DataFrame:
    """Every value that a key was known to have, with the span of fetch times in which it held.

    Equal values of successive fetches form one version.  ``valid_to`` is null
    for the version that still holds.  The rows valid at a time are the current
    observations as of that time.
    """
    fetched = usable_readings(raw).groupBy(*KEY, "fetched_at").agg(F.max(winner_struct())["value"].alias("value"))
    by_fetch = Window.partitionBy(*KEY).orderBy("fetched_at")
    first = F.row_number().over(by_fetch) == 1
    changed = first | ~F.col("value").eqNullSafe(F.lag("value").over(by_fetch))
    versions = fetched.select("*", changed.alias("changed")).where("changed")
    return versions.select(*KEY, F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_fetch).alias("valid_to"), "value")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows landed two or more times, identical in every column.

    Equal rows are of one run and fuel.  Dealt by these, neighbours of a run stay
    together, and their names and times compress well on the way.  There they
    are counted in sorted order, by fetch time first, as few rows share one.
    """
    near = raw.repartition("run_id", "fueltype")
    same = Window.partitionBy("fetched_at", *[c for c in raw.columns if c != "fetched_at"])
    return near.select("*", F.count(F.lit(1)).over(same).alias("copies")).where(F.col("copies") >= 2).distinct()
