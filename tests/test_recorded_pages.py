"""Recorded API answers, the landing audit, backtests and the dashboard's points."""

import json
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from wattflow.operators import forecast
from wattflow.plans import queries


def body(*values, tail=""):
    return json.dumps({"response": {"data": [{"period": "2024-01-01T00", "fueltype": "NG", "type-name": "Gas", "value": v}
                                             for v in values]}}) + tail


def exchanges(spark):
    # Answers made up for the test; pages hold two records.
    rows = [
        (1, "A", 7, 0, 2, "2024-01-01 00:00:00", 200, body("1", "2")),
        (2, "A", 7, 1, 2, "2024-01-01 00:01:00", 500, body("9")),
        (3, "A", 7, 1, 2, "2024-01-01 00:02:00", 200, body("8", tail="x")),
        (4, "A", 7, 1, 2, "2024-01-01 00:03:00", 200, body("3", "old")),
        (5, "A", 7, 1, 2, "2024-01-01 00:04:00", 200, body(4.50, None)),
        (6, "A", 7, 2, 2, "2024-01-01 00:05:00", 200, body(" 5 ")),
        (7, "A", 7, 3, 2, "2024-01-01 00:06:00", 200, body("after the end")),
        (8, "B", 8, 0, 2, "2024-01-01 00:00:00", 200, body("1", "2")),
        (9, "B", 8, 2, 2, "2024-01-01 00:00:00", 200, body("3")),
        (10, "C", 9, 0, 2, "2024-01-01 00:00:00", 200, None),
    ]
    return spark.createDataFrame(rows, "exchange_id long, respondent string, run_id long, page_no int, page_length int, "
                                       "fetched_at string, http_status int, body string")


def series(spark, **values):
    rows = [(k, "Gas", f"2024-01-{1 + i // 24:02} {i % 24:02}:00:00", float(v)) for k, y in values.items() for i, v in enumerate(y)]
    obs = spark.createDataFrame(rows, "respondent string, series string, period string, value double")
    return forecast.chronological_split(obs.withColumn("period", obs.period.cast("timestamp_ntz")))


def test_backtests_follow_the_recursion(spark):
    rng = np.random.default_rng(4)
    steps = np.zeros(300)
    for t in range(1, 300):
        steps[t] = 0.7 * steps[t - 1] + rng.normal()
    y = np.cumsum(steps)
    split = series(spark, walk=y, single=[5], flat=[2] * 10)
    found = {r.respondent: r for r in forecast.backtest_scores(forecast.rolling_backtest(split)).collect()}
    r, d, e = found["walk"], np.r_[0, np.diff(y)], np.zeros(300)
    for t in range(1, 300):
        e[t] = d[t] - r.phi * d[t - 1] - r.theta * e[t - 1]
    ahead = [y[239], y[239] + r.phi * d[239] + r.theta * e[239]]
    for _ in range(59):
        ahead.append(ahead[-1] + r.phi * (ahead[-1] - ahead[-2]))
    assert (r.train_rows, r.test_rows) == (240, 60)
    assert r.rmse_one_step == pytest.approx(np.sqrt(np.mean(e[240:] ** 2)))
    assert r.rmse_multi_step == pytest.approx(np.sqrt(np.mean((y[240:] - ahead[1:]) ** 2)))
    assert (found["single"].train_rows, found["single"].rmse_one_step, found["single"].rmse_multi_step) == (0, None, None)
    assert (found["flat"].phi, found["flat"].rmse_one_step) == (0, 0)

    orders = forecast.order_search(split).collect()
    assert Counter(r.respondent for r in orders) == {"walk": 4, "single": 4, "flat": 4}
    assert {(r.respondent, r.p, r.q) for r in orders if r.chosen and r.respondent != "walk"} == {("single", 0, 0), ("flat", 0, 0)}
    walk = {(r.p, r.q): r for r in orders if r.respondent == "walk"}
    assert walk[0, 0].rmse == pytest.approx(np.sqrt(np.mean((y[240:] - y[239]) ** 2)))
    least = (d[2:240] @ d[1:239]) / (d[1:239] @ d[1:239])
    assert walk[1, 0].phi == pytest.approx(least, abs=1e-3) and walk[1, 0].theta == 0 and walk[0, 1].phi == 0
    assert [r.chosen for r in sorted(walk.values(), key=lambda r: r.rmse)] == [True, False, False, False]
