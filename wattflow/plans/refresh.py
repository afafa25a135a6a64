"""Feature rows for newly fetched records, without computing the whole table again.

``fit_history`` runs when the history is landed: it stores the current
observations by month, the rows of each series per month, and the scaler
fitted on the history's features.  ``refresh_features`` then runs for every
fetch: it reads only the months that the new keys and the longest lag before
them reach into, computes the features of the merged series there, and scales
them with the stored scaler.  New records never change the scaler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattflow.functions.calendar import CALENDAR_COLUMNS, CALENDAR_NUMERIC, calendar_columns
from wattflow.operators.observations import KEY, OBSERVATION_COLUMNS, current_observations, merge_winners, usable_readings, winner_struct
from wattflow.operators.scale import apply_scaler, fit_scaler, load_scaler, save_scaler
from wattflow.operators.windows import (
    DIFF_LAGS, LAGS, ROLLING_STATS, ROLLING_WINDOWS, SERIES_KEYS, diff_columns, lag_columns, rolling_features,
)
from wattflow.plans.features import UNSCALED
from wattflow.session import reliable_checkpoint
from wattflow.sources import versions
from wattflow.sources.pages import accepted_pages, accepted_records
from wattflow.streaming.store import OBSERVATION_SCHEMA

ROLLING = tuple(f"value_rolling_{s}_{n}" for n in ROLLING_WINDOWS for s in ROLLING_STATS)
MODEL_COLUMNS = ("value", *CALENDAR_NUMERIC, *[f"value_lag_{k}" for k in LAGS], *ROLLING, *[f"value_diff_{k}" for k in DIFF_LAGS])
SCALED = tuple(c for c in MODEL_COLUMNS if c not in UNSCALED)

#: Rows before a row that its features look at.
REACH = max(*LAGS, *DIFF_LAGS, *ROLLING_WINDOWS)

INPUTS = {
    "readings": ("period", "respondent", "fueltype", "type_name", "value", "run_id", "fetched_at"),
    "pages": ("page_id", "run_id", "page_no", "fetched_at", "http_status", "body"),
    "runs": ("run_id", "page_size", "max_pages", "landed"),
}


def check_inputs(**tables: DataFrame) -> None:
    """Raises ``ValueError`` naming every column that any of ``readings``, ``pages`` and ``runs`` lacks."""
    missing = [f"{name}.{c}" for name, table in tables.items() for c in INPUTS[name] if c not in table.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def model_features(obs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Calendar, lag, rolling and difference columns of each row; ``keep`` names further columns to carry along."""
    rolled = rolling_features(obs.select(*KEY, "value", *keep))
    wide = rolled.select("*", *lag_columns(), *diff_columns(), *calendar_columns("period", weekend_start=5))
    lags, diffs = [f"value_lag_{k}" for k in LAGS], [f"value_diff_{k}" for k in DIFF_LAGS]
    return wide.select(*KEY, "value", *CALENDAR_COLUMNS, *lags, *ROLLING, *diffs, *keep)


def _month(period: str = "period") -> Column:
    return F.trunc(period, "month")


def stored_history(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(OBSERVATION_SCHEMA + ", month date").parquet(f"{folder}/observations")


def fit_history(spark: SparkSession, readings: DataFrame, root: str) -> str:
    """Stores the history of ``readings`` and the scaler of its features as a new version under ``root``."""
    check_inputs(readings=readings)
    folder = versions.new_folder(root)
    current = current_observations(readings).select(*OBSERVATION_COLUMNS, _month().alias("month"))
    current.repartitionByRange("month", "respondent", "series").write.partitionBy("month").parquet(f"{folder}/observations")
    history = stored_history(spark, folder)
    history.groupBy(*SERIES_KEYS, "month").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/month_rows")
    features = model_features(history).select(*SCALED)
    # The row of nulls gives every column an entry, even where the history is empty.
    nothing = spark.range(1).select(*[F.lit(None).cast("double").alias(c) for c in SCALED])
    save_scaler(fit_scaler(features.union(nothing), SCALED), f"{folder}/scaler")
    versions.commit(spark, root, folder)
    return folder


def new_readings(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Usable records on the accepted pages of runs that were not landed yet."""
    check_inputs(pages=pages, runs=runs)
    return usable_readings(accepted_records(pages, accepted_pages(pages, runs.where(~F.col("landed")))))


def reached_months(new: DataFrame, month_rows: DataFrame) -> DataFrame:
    """Per series of ``new``, the months from which its features can be computed: ``since`` to ``until``.

    They start at the latest month that leaves ``REACH`` rows or more before the
    month of the first new key, or at the series' first month.
    """
    touched = new.groupBy(*SERIES_KEYS).agg(_month(F.min("period")).alias("first"), _month(F.max("period")).alias("until"))
    h, t = month_rows.alias("h"), touched.alias("t")
    same = F.col("h.respondent").eqNullSafe(F.col("t.respondent")) & F.col("h.series").eqNullSafe(F.col("t.series"))
    before = t.join(h, same & (F.col("h.month") < F.col("t.first")), "left").select("t.*", "h.month", "h.rows")
    later = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("month").desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = before.select("*", F.coalesce(F.sum("rows").over(later), F.lit(0)).alias("between")).where(F.col("between") < REACH)
    return needed.groupBy(*SERIES_KEYS, "until").agg(F.coalesce(F.min("month"), F.min("first")).alias("since"))


def refresh_features(spark: SparkSession, new: DataFrame, root: str, out: str) -> None:
    """Writes one scaled feature row per key among the typed readings ``new`` to ``out``.

    Values are those of the series merged from the history under ``root`` and
    ``new``.  A feature is 0 where the history has only one value of it, and
    null where it has none.
    """
    folder = versions.current_folder(spark, root)
    if folder is None:
        raise ValueError(f"no history was fitted under {root}")
    new = reliable_checkpoint(merge_winners(new))
    reached = reliable_checkpoint(reached_months(new, spark.read.parquet(f"{folder}/month_rows")))
    span = reached.agg(F.min("since").alias("since"), F.max("until").alias("until")).first()
    # The literal months prune the history's folders; the join then takes each series' own months.
    h, r = stored_history(spark, folder).where(F.col("month").between(*span)).alias("h"), reached.alias("r")
    same = F.col("h.respondent").eqNullSafe(F.col("r.respondent")) & F.col("h.series").eqNullSafe(F.col("r.series"))
    context = h.join(r, same & F.col("h.month").between(F.col("r.since"), F.col("r.until")), "left_semi")
    both = context.select(*OBSERVATION_COLUMNS, F.lit(False).alias("is_new")).unionByName(
        new.select(*OBSERVATION_COLUMNS, F.lit(True).alias("is_new")))
    merged = both.groupBy(*KEY).agg(F.max(winner_struct())["value"].alias("value"), F.max("is_new").alias("is_new"))
    fresh = model_features(merged, keep=("is_new",)).where("is_new").drop("is_new")
    typed = fresh.select(*[F.col(c).cast("double").alias(c) if c in SCALED else F.col(c) for c in fresh.columns])
    apply_scaler(typed, load_scaler(spark, f"{folder}/scaler"), "standard", SCALED).write.parquet(out)
