"""Data-quality jobs over the raw zone and the current observations.

Validation rules, per-run audits, coverage, gaps, null stretches, late
arrivals and merge audits.  Everything is a grouping or a per-series window;
the catalogs (respondents, fuel types) are small dimension
tables joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattflow.functions.parsing import coerce_value, is_bad_value, parse_period, parse_series, trimmed
from wattflow.operators.observations import KEY, usable_readings, winner_struct
from wattflow.operators.windows import SERIES_KEYS, micros_since_epoch, series_window

# Validation rules in the order they are checked; a row reports the first it breaks.
RULES = ("bad_period", "missing_series", "unknown_respondent", "unknown_fuel", "bad_value")

_HOUR_MICROS = 3600 * 1_000_000


def with_reason(raw: DataFrame, respondents: DataFrame, fuel_types: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: the first validation rule broken, or null."""
    known = respondents.select(F.col("respondent").alias("_r")).distinct()
    fuels = fuel_types.select(F.col("fueltype").alias("_f"), F.col("type_name").alias("_fname"))
    j = (
        raw.join(known, raw["respondent"] == known["_r"], "left")
        # The fuel catalog is a fixed dozen rows.
        .join(fuels, raw["fueltype"] == fuels["_f"], "left")
    )
    series = parse_series("type_name")
    reason = (
        F.when(parse_period("period").isNull(), F.lit("bad_period"))
        .when(series.isNull(), F.lit("missing_series"))
        .when(F.col("_r").isNull(), F.lit("unknown_respondent"))
        .when(F.col("_f").isNull() | (trimmed("type_name") != F.col("_fname")), F.lit("unknown_fuel"))
        .when(is_bad_value("value"), F.lit("bad_value"))
    )
    return j.select(*[raw[c] for c in raw.columns], reason.alias("reason"))


def reading_quarantine(raw: DataFrame, respondents: DataFrame, fuel_types: DataFrame) -> DataFrame:
    """Every raw row that breaks a rule, with the first rule it breaks."""
    return with_reason(raw, respondents, fuel_types).where(F.col("reason").isNotNull())


def quality_audit(raw: DataFrame) -> DataFrame:
    """Per landing run: rows, rows kept by the cleaner, null values, bad periods, distinct keys."""
    p = parse_period("period")
    s = parse_series("type_name")
    v = coerce_value("value")
    x = raw.select("run_id", "respondent", p.alias("p"), s.alias("s"), v.alias("v"))
    keyed = F.when(F.col("p").isNotNull() & F.col("s").isNotNull(), F.struct("respondent", "s", "p"))
    return x.groupBy("run_id").agg(
        F.min("respondent").alias("respondent"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("p").isNotNull() & F.col("s").isNotNull() & F.col("v").isNotNull()).alias("usable_rows"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(F.col("p").isNull()).alias("bad_periods"),
        F.count_distinct(keyed).alias("distinct_keys"),
    )


def _hours_between(a, b):
    return F.timestamp_diff("HOUR", a, b)


def _hour_index(c):
    """Whole hours since 1970-01-01 00:00 of a wall-clock timestamp."""
    return F.floor(micros_since_epoch(c) / _HOUR_MICROS)


def _hour_up(c):
    """The first whole hour that is not before a timestamp."""
    return F.date_trunc("HOUR", c + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND")).cast("timestamp_ntz")


def _hour_down(c):
    return F.date_trunc("HOUR", c).cast("timestamp_ntz")


def _is_whole_hour(c):
    return c == _hour_down(c)


def series_coverage(obs: DataFrame) -> DataFrame:
    """First and last hour, rows, null values and missing hours per series."""
    g = obs.groupBy(*SERIES_KEYS).agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("observations"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct(F.when(_is_whole_hour(F.col("period")), F.col("period"))).alias("_hours"),
    )
    span = _hours_between(_hour_up(F.col("first_period")), _hour_down(F.col("last_period"))) + 1
    return g.select(
        *SERIES_KEYS, "first_period", "last_period", "observations", "null_values",
        (span - F.col("_hours")).cast("long").alias("missing_hours"),
    )


def hour_gaps(obs: DataFrame) -> DataFrame:
    """Maximal runs of missing hours inside each series."""
    w = series_window()
    # Rows off the whole hour fill none; only as the first or last row do they bound the series.
    ends = F.lag("period", 1).over(w).isNull() | F.lead("period", 1).over(w).isNull()
    x = obs.select(*SERIES_KEYS, "period", ends.alias("ends")).where(F.col("ends") | _is_whole_hour(F.col("period")))
    x = x.select(*SERIES_KEYS, _hour_up(F.col("period")).alias("period"),
                 F.lag(_hour_down(F.col("period")), 1).over(w).alias("prev"))
    x = x.where(F.col("prev").isNotNull()).withColumn("step", _hours_between(F.col("prev"), F.col("period")))
    gaps = x.where(F.col("step") > 1)
    return gaps.select(
        *SERIES_KEYS,
        (F.col("prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("period") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.col("step") - 1).cast("long").alias("hours"),
    )


def hour_grid(obs: DataFrame) -> DataFrame:
    """Every whole hour of each respondent's span for each of its fuels.

    The grid is generated per series from the respondent's span and joined
    back to the observations on the full key, both sides partitioned by it.
    """
    span = obs.groupBy("respondent").agg(_hour_up(F.min("period")).alias("lo"), _hour_down(F.max("period")).alias("hi")).where("lo <= hi")
    series = obs.select(*SERIES_KEYS).distinct()
    grid = series.join(span, "respondent").select(
        *SERIES_KEYS, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("period")
    )
    o = obs.select(*KEY, "value", F.lit(True).alias("observed"))
    return grid.join(o, list(KEY), "left").select(
        *KEY, "value", F.coalesce(F.col("observed"), F.lit(False)).alias("observed")
    )


def null_stretches(obs: DataFrame) -> DataFrame:
    """Maximal runs of consecutive null values per series, in row order.

    Rows are numbered within the series and among its null rows; the
    difference is constant along a run, which makes it a grouping key.
    """
    w = series_window()
    x = obs.select(
        *SERIES_KEYS, "period", "value",
        F.row_number().over(w).alias("rn"),
        F.count("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("seen"),
    )
    nulls = x.where(F.col("value").isNull())
    run_id = F.col("rn") - F.row_number().over(series_window())
    n = nulls.select("*", run_id.alias("grp"))
    return n.groupBy(*SERIES_KEYS, "grp").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count(F.lit(1)).alias("rows"),
        (F.max("seen") == 0).alias("leading"),
    ).drop("grp")


def late_arrivals(raw: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Keys that first arrived more than a day after a newer hour was known.

    ``known_since`` is the earliest first arrival among later hours of the
    series: a running minimum over the series in descending period order.
    """
    first = usable_readings(raw).groupBy(*KEY).agg(F.min("fetched_at").alias("first_fetched_at"))
    later = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("period").desc()).rowsBetween(Window.unboundedPreceding, -1)
    x = first.select("*", F.min("first_fetched_at").over(later).alias("known_since"))
    delay = F.timestamp_diff("MICROSECOND", F.col("known_since"), F.col("first_fetched_at")) / float(_HOUR_MICROS)
    x = x.select("*", delay.alias("delay_hours"))
    return x.where(F.col("delay_hours") > max_delay_hours).select(*KEY, "first_fetched_at", "known_since", "delay_hours")


def merge_audit(raw: DataFrame) -> DataFrame:
    """Keys inserted, updated or unchanged by each landed run, merged in fetch order.

    Each run's best reading per key is compared with the best reading of
    all earlier runs (a running maximum of the preference struct over runs
    in fetch order), so no run-by-run loop is needed.
    """
    runs = raw.groupBy("run_id").agg(
        F.min("fetched_at").alias("run_first"),
        F.min("respondent").alias("respondent"),
        F.count(F.lit(1)).alias("rows"),
    )
    best = usable_readings(raw).groupBy(*KEY, "run_id").agg(F.max(winner_struct()).alias("best"))
    b = best.join(runs.select("run_id", "run_first"), "run_id")
    order = Window.partitionBy(*KEY).orderBy("run_first", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    b = b.select("*", F.max("best").over(order).alias("before"))
    after = F.greatest(F.col("before"), F.col("best"))
    status = (
        F.when(F.col("before").isNull(), F.lit("inserted"))
        .when(~F.col("before.value").eqNullSafe(after["value"]), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    counts = b.select("run_id", status.alias("s")).groupBy("run_id").agg(
        F.count_if(F.col("s") == "inserted").alias("inserted"),
        F.count_if(F.col("s") == "updated").alias("updated"),
        F.count_if(F.col("s") == "unchanged").alias("unchanged"),
    )
    return runs.join(counts, "run_id", "left").select(
        "run_id", "respondent", "rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
    )


def daily_completeness(obs: DataFrame) -> DataFrame:
    """Per series and calendar day: rows, rows with a value, and the share of the day's 24 hours reported."""
    d = obs.withColumn("day", F.to_date("period"))
    g = d.groupBy(*SERIES_KEYS, "day").agg(
        F.count(F.lit(1)).alias("hours_observed"),
        F.count("value").alias("hours_with_value"),
    )
    return g.withColumn("completeness", F.col("hours_with_value") / F.lit(24.0))
