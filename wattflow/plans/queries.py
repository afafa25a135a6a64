"""Named queries over a data set folder.

Each function takes a session and the folder holding the data set's tables
and returns a DataFrame.  Queries that are jobs (cleaning, ETL, stores,
streams) also write their outputs under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattflow import tables
from wattflow.operators import arima, forecast, impute, observations, quality, reports, windows
from wattflow.plans import clean as clean_plan
from wattflow.plans import etl as etl_plan
from wattflow.plans import refresh as refresh_plan
from wattflow.plans.forecast import forecast_report
from wattflow.session import job_dir, reliable_checkpoint

OBS = ("respondent", "series", "period", "value")


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_readings(spark, base)


def _obs(spark: SparkSession, base: str) -> DataFrame:
    return observations.current_observations(_raw(spark, base))


def _values(spark: SparkSession, base: str) -> DataFrame:
    return _obs(spark, base).select(*OBS)


def _series(spark: SparkSession, base: str) -> DataFrame:
    """``_values`` for features over each series: every series lies in one partition."""
    return observations.series_values(_raw(spark, base))


def _cleaned(spark: SparkSession, base: str) -> DataFrame:
    return clean_plan.clean_readings(_raw(spark, base))


# ------------------------------------------------------------ observations

def observation_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges all landed readings into the current observation table and reads it back."""
    from wattflow.streaming.store import ObservationTable

    table = ObservationTable(spark, job_dir(spark, "observations"))
    table.merge(observations.usable_readings(_raw(spark, base)), batch=0)
    return table.read()


def value_revisions(spark: SparkSession, base: str) -> DataFrame:
    return observations.value_revisions(_raw(spark, base))


def duplicate_rows(spark: SparkSession, base: str) -> DataFrame:
    return observations.duplicate_rows(_raw(spark, base))


def observation_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every observation with the span in which it was the known value."""
    out = job_dir(spark, "observation_history") + "/versions"
    observations.observation_history(_raw(spark, base)).write.parquet(out)
    return spark.read.parquet(out)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return quality.late_arrivals(_raw(spark, base))


def merge_audit(spark: SparkSession, base: str) -> DataFrame:
    """Counts of keys each landed run inserted, updated or left unchanged, recorded as a table."""
    out = job_dir(spark, "merge_audit") + "/audit"
    quality.merge_audit(_raw(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ calendar and mix


# ------------------------------------------------------------ reports

def period_bounds(spark: SparkSession, base: str) -> DataFrame:
    return reports.period_bounds(_values(spark, base))


def latest_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.newest_per_group(reliable_checkpoint(_values(spark, base)), n=10 * 5000).select(*OBS, "rank")


def earliest_rows(spark: SparkSession, base: str) -> DataFrame:
    c = _cleaned(spark, base)
    return reports.first_rows(c, ["period", "respondent", "series", "value"], n=5)


def dashboard_profile(spark: SparkSession, base: str, start_date=None, end_date=None) -> DataFrame:
    """Mean value by hour and fuel per respondent over an inclusive date range.

    Without dates the range is the cleaned table's own first and last date.
    """
    c = _cleaned(spark, base)
    return reports.hourly_profile(c, start_date, end_date).select("respondent", "hour", "series", "avg_value")


def clean_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "clean")
    paths = clean_plan.run_clean_job(spark, _raw(spark, base), out)
    return clean_plan.read_cleaned(spark, paths["table"])


def quality_audit(spark: SparkSession, base: str) -> DataFrame:
    return quality.quality_audit(_raw(spark, base))


def reading_quarantine(spark: SparkSession, base: str) -> DataFrame:
    q = quality.reading_quarantine(
        _raw(spark, base), tables.read_table(spark, base, "respondents"), tables.read_table(spark, base, "fuel_types")
    )
    out = job_dir(spark, "quarantine") + "/rejected"
    q.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ coverage

def series_coverage(spark: SparkSession, base: str) -> DataFrame:
    return quality.series_coverage(_values(spark, base))


def hour_gaps(spark: SparkSession, base: str) -> DataFrame:
    return quality.hour_gaps(_values(spark, base))


def hour_grid(spark: SparkSession, base: str) -> DataFrame:
    return quality.hour_grid(reliable_checkpoint(_values(spark, base)))


def daily_completeness(spark: SparkSession, base: str) -> DataFrame:
    return quality.daily_completeness(_values(spark, base))


def null_stretches(spark: SparkSession, base: str) -> DataFrame:
    return quality.null_stretches(_values(spark, base))


# ------------------------------------------------------------ per-series windows

def trim_leading_nulls(spark: SparkSession, base: str) -> DataFrame:
    return windows.trim_leading_nulls(_values(spark, base))


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    return windows.lag_features(_values(spark, base))


def rolling_stats(spark: SparkSession, base: str) -> DataFrame:
    return windows.rolling_features(_series(spark, base))


def rolling_hours(spark: SparkSession, base: str) -> DataFrame:
    return windows.clock_rolling_features(_series(spark, base))


def diff_features(spark: SparkSession, base: str) -> DataFrame:
    return windows.diff_features(_values(spark, base))


def pct_change(spark: SparkSession, base: str) -> DataFrame:
    return windows.pct_change_features(_values(spark, base))


def table_order_lags(spark: SparkSession, base: str) -> DataFrame:
    return windows.table_order_lags(_values(spark, base))


def table_features(spark: SparkSession, base: str) -> DataFrame:
    """Lags, rolling statistics, differences and changes over the whole table in period order."""
    return windows.table_features(_values(spark, base))


def table_fills(spark: SparkSession, base: str) -> DataFrame:
    """Interpolated and carried values over the whole table in period order."""
    return impute.fills_in_parts(_values(spark, base), keys=())


# ------------------------------------------------------------ whole-table statistics


# ------------------------------------------------------------ imputation and scaling

def impute_interpolate(spark: SparkSession, base: str) -> DataFrame:
    return impute.interpolate(_values(spark, base), flag="filled")


def impute_ffill(spark: SparkSession, base: str) -> DataFrame:
    return impute.forward_fill(_values(spark, base))


def impute_bfill(spark: SparkSession, base: str) -> DataFrame:
    return impute.backward_fill(_values(spark, base))


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    return impute.mean_fill(_values(spark, base))


# ------------------------------------------------------------ sequences and features


def _fuel_names(spark: SparkSession, base: str) -> list[str]:
    # The fuel catalog is a fixed dozen rows.
    return [r["type_name"] for r in tables.read_table(spark, base, "fuel_types").select("type_name").collect()]


def feature_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Feature rows of the newly fetched records, scaled with the scaler stored for the landed history."""
    readings, pages, runs = tables.read_table(spark, base, "fuel_readings"), _pages(spark, base), _runs(spark, base)
    refresh_plan.check_inputs(readings=readings, pages=pages, runs=runs)
    root = job_dir(spark, "feature_history", base)
    refresh_plan.fit_history(spark, readings, root)
    out = job_dir(spark, "feature_refresh") + "/features"
    refresh_plan.refresh_features(spark, refresh_plan.new_readings(pages, runs), root, out)
    return spark.read.parquet(out)


# ------------------------------------------------------------ forecasting

def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return forecast.chronological_split(_values(spark, base))


def random_walk_backtest(spark: SparkSession, base: str) -> DataFrame:
    return forecast.random_walk_backtest(train_test_split(spark, base))


def arima_fit(spark: SparkSession, base: str) -> DataFrame:
    return forecast.arima_fit(train_test_split(spark, base))


def arima_forecast(spark: SparkSession, base: str) -> DataFrame:
    split = reliable_checkpoint(train_test_split(spark, base))
    return forecast.arima_forecast(split, forecast.arima_fit(split))


def forecast_rmse(spark: SparkSession, base: str) -> DataFrame:
    split = reliable_checkpoint(train_test_split(spark, base))
    return forecast.forecast_rmse(forecast.arima_forecast(split, forecast.arima_fit(split)))


def forecast_ahead(spark: SparkSession, base: str) -> DataFrame:
    """The 24 hours after each series' last value, by a model of all its values."""
    return forecast.forecast_ahead(_values(spark, base))


def forecast_job(spark: SparkSession, base: str) -> DataFrame:
    return forecast_report(_values(spark, base))


def forecast_backtest_rolling(spark: SparkSession, base: str) -> DataFrame:
    """Scores one-step and multi-step forecasts per series; every test row's forecast is written beside them."""
    out = job_dir(spark, "rolling_backtest") + "/forecasts"
    forecast.rolling_backtest(train_test_split(spark, base)).write.parquet(out)
    return forecast.backtest_scores(spark.read.parquet(out))


def order_search(spark: SparkSession, base: str) -> DataFrame:
    """The ARIMA order with the smallest test error for each series, beside those it beat."""
    return forecast.order_search(train_test_split(spark, base))


# ------------------------------------------------------------ stored pages

def _pages(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "api_pages")


def _runs(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_table(spark, base, "fetch_runs")


def etl_run(spark: SparkSession, base: str) -> DataFrame:
    root = job_dir(spark, "etl", base)
    etl_plan.run_etl(spark, _pages(spark, base), _runs(spark, base), root)
    return spark.read.parquet(etl_plan.current_run(spark, root)["model_ready"])


# ------------------------------------------------------------ streams

def _stream_dir(spark: SparkSession, job: str, base: str) -> str:
    """A stream's folder: the same as long as the readings are only added to."""
    from wattflow.streaming.observations import input_version

    return job_dir(spark, job, input_version(spark, tables.table_path(base, "fuel_readings")))


def observation_stream(spark: SparkSession, base: str) -> DataFrame:
    from wattflow.streaming import observations as stream

    return stream.run_until_caught_up(spark, tables.table_path(base, "fuel_readings"), _stream_dir(spark, "observation_stream", base))


def stream_period_totals(spark: SparkSession, base: str) -> DataFrame:
    from wattflow.streaming import observations as stream

    return stream.run_totals_until_caught_up(spark, tables.table_path(base, "fuel_readings"), _stream_dir(spark, "stream_totals", base))


def stream_quarantine(spark: SparkSession, base: str) -> DataFrame:
    from wattflow.streaming import quarantine as stream

    return stream.run_until_caught_up(
        spark, tables.table_path(base, "fuel_readings"), tables.read_table(spark, base, "respondents"),
        tables.read_table(spark, base, "fuel_types"), _stream_dir(spark, "stream_quarantine", base),
    )
