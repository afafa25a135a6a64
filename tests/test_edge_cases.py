"""Hand-worked cases for the operators, on small rows built here."""

import datetime as dt
import math

import pytest
from wattflow.functions.parsing import coerce_value, parse_period
from wattflow.operators import forecast, impute, windows

T0 = dt.datetime(2024, 1, 5, 0)
SCHEMA = "respondent string, series string, period timestamp_ntz, value double"


def series(spark, values, hours=None, name="a", respondent="R"):
    hours = hours if hours is not None else range(len(values))
    rows = [(respondent, name, T0 + dt.timedelta(hours=h), v) for h, v in zip(hours, values)]
    return spark.createDataFrame(rows, SCHEMA)


def values_of(df, col="value"):
    return [r[col] for r in df.orderBy("period").collect()]


def approx(xs, ys, tol=1e-6):
    assert len(xs) == len(ys), (xs, ys)
    for x, y in zip(xs, ys):
        if y is None:
            assert x is None, (xs, ys)
        else:
            assert x is not None and abs(x - y) <= tol, (xs, ys)


def test_coerce_value_rules(spark):
    texts = ["1", "x", "", "1e3", " 7 ", "NaN", "1d", "-2.5", "+.5", "1,2O4", None]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(coerce_value("v")).collect()]
    assert got == [1.0, None, None, 1000.0, 7.0, None, None, -2.5, 0.5, None, None]


def test_parse_period_rules(spark):
    texts = ["2024-01-05T17", " 2024-01-05T17 ", "2024-01-05 17:00:00", "2023-02-30T10", "2024-01-05T25",
             "N/A", "", "05/01/2024 17:00", None, "2024-1-5T17"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = [r[0] for r in df.select(parse_period("p")).collect()]
    ok = dt.datetime(2024, 1, 5, 17)
    assert got == [ok, ok, ok, None, None, None, None, None, None, None]


def test_trim_leading_nulls(spark):
    df = series(spark, [None, None, 1.0, None, 2.0])
    assert values_of(windows.trim_leading_nulls(df)) == [1.0, None, 2.0]
    all_null = series(spark, [None, None])
    assert windows.trim_leading_nulls(all_null).count() == 2


def test_rolling_mean_needs_full_frame(spark):
    df = series(spark, [1.0, 2.0, 3.0, None, 5.0, 6.0, 7.0])
    out = windows.rolling_features(df, windows=[3])
    approx(values_of(out, "value_rolling_mean_3"), [None, None, 2.0, None, None, None, 6.0])
    approx(values_of(out, "value_rolling_std_3"), [None, None, 1.0, None, None, None, 1.0])


def test_diff_and_pct_change(spark):
    df = series(spark, [None, 10.0, None, 20.0, 0.0, 0.0, 5.0])
    approx(values_of(windows.diff_features(df, lags=[1]), "value_diff_1"), [None, None, None, None, -20.0, 0.0, 5.0])
    approx(values_of(windows.pct_change_features(df, lags=[1]), "value_pct_change_1"), [None, None, 0.0, 1.0, -1.0, None, None])


def test_interpolate_in_time(spark):
    df = series(spark, [None, 10.0, None, 50.0, None], hours=[0, 1, 2, 5, 6])
    approx(values_of(impute.interpolate(df)), [None, 10.0, 20.0, 50.0, 50.0])
    wide = impute.interpolate_wide(df, ["value"])
    approx(values_of(wide), [None, 10.0, 20.0, 50.0, 50.0])


def test_fills(spark):
    df = series(spark, [None, 1.0, None])
    assert values_of(impute.forward_fill(df)) == [None, 1.0, 1.0]
    assert values_of(impute.backward_fill(df)) == [1.0, 1.0, None]
    assert values_of(impute.mean_fill(df)) == [1.0, 1.0, 1.0]
    with pytest.raises(ValueError):
        impute.impute(df, "nearest")


def test_random_walk_backtest_closed_form(spark):
    df = series(spark, [float(i) for i in range(1, 11)])
    r = forecast.random_walk_backtest(forecast.chronological_split(df)).first()
    assert (r.train_rows, r.test_rows, r.last_train_value) == (8, 2, 8.0)
    assert math.isclose(r.rmse, 1.581139, rel_tol=1e-6)


def test_split_of_single_row_has_no_train(spark):
    r = forecast.chronological_split(series(spark, [5.0])).first()
    assert (r.position, r.split) == (1, "test")


def test_arima_recovers_coefficients(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    phi, theta, n = 0.6, 0.3, 3000
    e = rng.normal(size=n)
    w = np.zeros(n)
    for t in range(1, n):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1]
    y = 100 + np.cumsum(w)
    fit = forecast.fit_arima(y)
    assert fit["status"] == "ok"
    assert abs(fit["phi"] - phi) < 0.08 and abs(fit["theta"] - theta) < 0.08
    assert abs(fit["sigma2"] - 1.0) < 0.1


def test_arima_job_forecasts_every_test_row(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    vals = [float(v) for v in 100 + np.cumsum(rng.normal(size=200))]
    df = series(spark, vals).unionByName(series(spark, [1.0, 2.0], name="short"))
    split = forecast.chronological_split(df)
    models = forecast.arima_fit(split)
    status = {r.series: r.status for r in models.collect()}
    assert status == {"a": "ok", "short": "too_short"}
    fc = forecast.arima_forecast(split, models)
    assert {r.series: r["count"] for r in fc.groupBy("series").count().collect()} == {"a": 40, "short": 1}
    rmse = forecast.forecast_rmse(fc).where("series = 'a'").first()
    assert rmse.test_rows == 40 and rmse.rmse > 0


def test_block_rolling_matches_sliding_frames(spark):
    import random

    rnd = random.Random(5)
    vals = [None if rnd.random() < 0.05 else float(rnd.choice([0, 0, 3, 1000.25, -7.5]) + rnd.random()) for _ in range(400)]
    vals[100:140] = [42.0] * 40  # a constant stretch has zero deviation
    df = series(spark, vals).unionByName(series(spark, vals[:50], name="b"))
    sizes = [1, 2, 3, 5, 6, 12, 24, 48, 100, 168]
    fast = windows.rolling_features(df, windows=sizes).orderBy("series", "period").collect()
    slow = windows.sliding_rolling_features(df, windows=sizes).orderBy("series", "period").collect()
    for a, b in zip(fast, slow):
        for n in sizes:
            for s in ("mean", "std", "min", "max"):
                c = f"value_rolling_{s}_{n}"
                x, y = a[c], b[c]
                assert (x is None) == (y is None), (c, x, y)
                if x is not None:
                    assert abs(x - y) <= 1e-9 * max(1.0, abs(y)), (c, x, y)
