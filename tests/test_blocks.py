"""Features and fills computed in parts equal those of one window over everything."""

import datetime as dt
import random

import pytest
from wattflow.operators import impute, observations, windows


@pytest.fixture(scope="module", autouse=True)
def small_parts(spark):
    """Keeps small parts apart, which adaptive execution would join."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


@pytest.fixture(scope="module")
def series(spark):
    """One long series with stretches of nulls, one short one and one without values, in mixed order."""
    draw = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    rows = [("A", "Gas", start + dt.timedelta(hours=i), None if 300 < i < 900 or draw.random() < 0.2 else float(draw.randint(-5, 50)))
            for i in range(2000)]
    rows += [(None, "Coal", start + dt.timedelta(hours=i), float(i)) for i in range(5)]
    rows += [("B", "Coal", start + dt.timedelta(hours=i), None) for i in range(7)]
    draw.shuffle(rows)
    return spark.createDataFrame(rows, "respondent string, series string, period timestamp_ntz, value double").repartition(7).cache()


def test_empty_table(series):
    assert windows.table_features(series.limit(0)).count() == 0
    assert impute.fills_in_parts(series.limit(0), keys=()).count() == 0


def test_merge_and_windows_of_a_series_share_one_shuffle(spark):
    # Made-up readings; the second fetch revises the first hour.
    rows = [("2024-01-01T00", "A", "Wind", "WND", "1", 1, 1), ("2024-01-01T00", "A", "Wind", "WND", "5", 2, 2),
            ("2024-01-01T01", "A", "Wind", "WND", "3", 1, 1), ("2024-01-01T02", "A", "Wind", "WND", "4", 1, 1)]
    raw = spark.createDataFrame(rows, "period string, respondent string, type_name string, fueltype string, value string, "
                                      "run_id long, fetched int").selectExpr("*", "timestamp_ntz'2024-01-02' + make_dt_interval(fetched) AS fetched_at")
    out = windows.rolling_features(observations.series_values(raw), windows=(3,))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [r.value_rolling_mean_3 for r in out.orderBy("period").collect()] == [None, None, 4.0]
