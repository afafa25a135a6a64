"""Work that must stay in proportion to the input: how jobs are planned over long and unevenly stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattflow import tables
from wattflow.operators import impute, observations, windows
from wattflow.streaming.store import OBSERVATION_SCHEMA, ObservationTable


def test_interpolation_reads_a_series_once(spark):
    hours = [(dt.datetime(2024, 1, 1, h), v) for h, v in ((0, None), (1, 10.0), (2, None), (5, 50.0), (6, None))]
    df = spark.createDataFrame([("R", "Coal", t, v) for t, v in hours], "respondent string, series string, period timestamp_ntz, value double")
    found = impute.interpolate(df, flag="filled")
    assert [(r.value, r.filled) for r in found.orderBy("period").collect()] == [
        (None, False), (10.0, False), (20.0, True), (50.0, False), (50.0, True)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1


def test_clock_windows_are_added_up_together(spark):
    """Frames over gaps, nulls and an infinite value, without a window operator that adds up row by row."""
    start = dt.datetime(2024, 1, 1)
    values = {h: None if h % 7 == 0 else float("inf") if h == 100 else h / 3 for h in range(400) if h % 11 and not 200 < h < 260}
    df = spark.createDataFrame([("R", "Coal", start + dt.timedelta(hours=h), v) for h, v in values.items()],
                               "respondent string, series string, period timestamp_ntz, value double")
    found = windows.clock_rolling_features(df)
    assert "Window [" not in found._jdf.queryExecution().optimizedPlan().toString()
    for r in found.collect():
        at = (r.period - start) // dt.timedelta(hours=1)
        for h in (24, 168):
            inside = [v for k, v in values.items() if at - h < k <= at and v is not None]
            assert r[f"value_count_{h}h"] == len(inside)
            assert r[f"value_mean_{h}h"] == (pytest.approx(sum(inside) / len(inside), rel=1e-12) if inside else None)


def test_equal_rows_are_looked_for_within_a_run(spark, sf001):
    raw = tables.read_readings(spark, sf001).limit(50)
    found = observations.duplicate_rows(raw.union(raw.where(F.col("value").isNotNull())))
    assert found.count() == raw.where(F.col("value").isNotNull()).distinct().count()
    assert "RepartitionByExpression [run_id" in found._jdf.queryExecution().optimizedPlan().toString()


def test_each_day_of_a_batch_is_one_file(spark, tmp_path):
    fetched = dt.datetime(2024, 2, 1)
    rows = [(f"R{k}", "Coal", dt.datetime(2024, 1, 1 + d, 5), float(k), "COL", 1, fetched) for k in range(200) for d in range(2)]
    store = ObservationTable(spark, str(tmp_path / "store"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write_batch(spark.createDataFrame(rows, OBSERVATION_SCHEMA), 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "store").rglob("day=*/*.parquet"))) == 2
    assert store.read().count() == 400
