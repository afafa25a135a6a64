"""The feature, sequence and cleaning jobs: shapes, counts and stored side files."""

import datetime as dt
import math
import tempfile

import pytest

from wattflow import tables
from wattflow.operators import reports
from wattflow.plans import clean, queries
from wattflow.streaming import store


def hours(spark, values, respondent="R", series="Gas"):
    start = dt.datetime(2024, 1, 5, 22)  # a Friday evening
    rows = [(respondent, series, start + dt.timedelta(hours=k), v) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "respondent string, series string, period timestamp_ntz, value double")


def test_newest_rows_of_long_and_short_histories(spark):
    obs = hours(spark, [float(k) for k in range(100)]).union(hours(spark, [1.0, 2.0], "S"))
    found = reports.newest_per_group(obs, 30).orderBy("respondent", "rank").collect()
    assert [(r.respondent, r.value, r["rank"]) for r in found] == [
        *[("R", 99.0 - k, k + 1) for k in range(30)], ("S", 2.0, 1), ("S", 1.0, 2)]


def test_snapshot_starts_a_store_with_the_current_table(spark, tmp_path):
    def reading(value, run):
        return hours(spark, [value]).selectExpr("*", "'NG' as fueltype", f"{run}L as run_id",
                                                "timestamp_ntz'2024-02-01 00:00:00' as fetched_at")

    log = store.ObservationTable(spark, str(tmp_path / "log"))
    log.merge(reading(1.0, 1))
    log.merge(reading(2.0, 2))
    fresh = log.snapshot(str(tmp_path / "fresh"))
    log.merge(reading(3.0, 3))
    assert [r.value for r in fresh.read().collect()] == [2.0]
    assert [r.value for r in log.read().collect()] == [3.0]
    fresh.merge(reading(4.0, 4))
    assert [r.value for r in fresh.read().collect()] == [4.0]


def test_clean_job_writes_sorted_csv_and_audit(spark, sf001):
    out_dir = tempfile.mkdtemp(prefix="wattflow-clean-")
    raw = tables.read_readings(spark, sf001)
    paths = clean.run_clean_job(spark, raw, out_dir)
    audit = spark.read.json(paths["audit"]).first()
    back = clean.read_cleaned(spark, paths["table"])
    assert audit.rows_before == raw.count() and audit.rows_after == back.count()
    assert (audit.columns_before, audit.columns_after) == (9, 20)
    files = sorted(spark.read.option("header", True).csv(paths["table"]).inputFiles())
    last = None
    for f in files:
        periods = [r[0] for r in spark.read.option("header", True).csv(f).select("period").collect()]
        assert periods == sorted(periods)
        if periods:
            assert last is None or last <= periods[0]
            last = periods[-1]


def test_clean_job_requires_columns(spark, sf001):
    raw = tables.read_readings(spark, sf001).drop("value")
    try:
        clean.clean_readings(raw)
    except ValueError as err:
        assert "value" in str(err)
    else:
        raise AssertionError("missing column not reported")


def test_forecast_job_reports_every_series(spark, sf001):
    rep = queries.forecast_job(spark, sf001).toPandas()
    split = queries.train_test_split(spark, sf001)
    n_series = split.select("respondent", "series").distinct().count()
    assert len(rep) == n_series
    ok = rep[rep.status == "ok"]
    assert len(ok) > 0
    assert ok.phi.abs().lt(1).all() and ok.theta.abs().lt(1).all()
    assert (ok.rmse.dropna() >= 0).all()
    assert set(rep.status) <= {"ok", "too_short", "non_finite"}


def test_cleaned_csv_is_compressed_and_sorted_before_the_calendar(spark, tmp_path):
    # Made-up readings.
    raw = spark.createDataFrame([("2024-01-02T03", "A", "Wind", "1"), ("2024-01-01T05", "A", "Wind", "2")],
                                "period string, respondent string, type_name string, value string")
    paths = clean.run_clean_job(spark, raw, str(tmp_path))
    back = clean.read_cleaned(spark, paths["table"])
    assert all(f.endswith(".csv.gz") for f in back.inputFiles())
    assert sorted((r.period.day, r.hour, r.value) for r in back.collect()) == [(1, 5, 2.0), (2, 3, 1.0)]
