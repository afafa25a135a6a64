"""Models of any order against a plain recursion and the coefficients that made the series."""

import datetime as dt

import numpy as np
import pytest

from wattflow.operators import arima
from wattflow.plans import queries


def residuals(z, phi, theta):
    """The residuals by their definition, row by row."""
    e = [0.0] * len(z)
    for t in range(max(len(phi), len(theta)), len(z)):
        e[t] = z[t] - sum(a * z[t - 1 - i] for i, a in enumerate(phi)) - sum(b * e[t - 1 - j] for j, b in enumerate(theta))
    return np.array(e)


def simulate(n, phi, theta, constant=0.0, d=0, seed=1):
    """A made-up series that follows the model."""
    noise = np.random.default_rng(seed).normal(size=n + 200)
    z = np.zeros(n + 200)
    for t in range(5, n + 200):
        z[t] = noise[t] + sum(a * z[t - 1 - i] for i, a in enumerate(phi)) + sum(b * noise[t - 1 - j] for j, b in enumerate(theta))
    y = z[200:] + constant
    for _ in range(d):
        y = np.cumsum(y)
    return y


@pytest.mark.parametrize("phi, theta, d, constant", [
    ([1.2, -0.5], [0.4, 0.3], 0, 50.0), ([0.7], [], 0, -3.0), ([], [0.6], 1, 0.0), ([0.5, 0.2, -0.4], [0.5], 1, 0.0), ([-0.6], [0.5], 2, 0.0)])
def test_fit_recovers_the_coefficients(phi, theta, d, constant):
    y = simulate(6000, phi, theta, constant, d)
    found = arima.fit(y, len(phi), d, len(theta))
    assert np.allclose(found["phi"], phi, atol=0.1) and np.allclose(found["theta"], theta, atol=0.1)
    assert found["constant"] == pytest.approx(constant, abs=0.6)
    e = residuals(np.diff(y, d) - found["constant"], found["phi"], found["theta"])
    assert e @ e == pytest.approx(found["css"], rel=1e-6)
    true = residuals(np.diff(y, d) - constant, phi, theta)
    assert e @ e <= true @ true


def test_no_random_model_does_better():
    hours = np.arange(500)
    draw = np.random.default_rng(4)
    for y in (1000 + 300 * np.sin(hours * np.pi / 12) + draw.normal(size=500) * 20, np.cumsum(draw.normal(size=500)) + hours ** 1.5,
              np.where(hours % 24 < 12, 0.0, 900.0), simulate(400, [1.9, -0.95], [-0.5, 0.4])):
        found = arima.fit(y, 2, 0, 2)
        assert all(np.all(np.abs(np.roots(np.r_[1.0, a])) < 1) for a in (-found["phi"], found["theta"]))
        e = residuals(y - found["constant"], found["phi"], found["theta"])
        assert e @ e == pytest.approx(found["css"], rel=1e-4)
        for _ in range(300):
            u = np.tanh(draw.normal(size=4) * 2)
            phi, theta = arima.stationary(u[:2]), -arima.stationary(u[2:])
            design = arima._design(y, 2, 2, constant=True)
            other = arima.undo_moving_average(design, theta)
            left = other[:, 0] - other[:, 1:3] @ phi
            left = left - other[:, 3] * (other[:, 3] @ left) / (other[:, 3] @ other[:, 3])
            assert found["css"] <= 1.05 * float(left @ left)


@pytest.mark.parametrize("p, d, q", [(2, 0, 2), (0, 1, 1), (1, 2, 0), (0, 0, 0), (3, 1, 2)])
def test_forecast_follows_the_recursion(p, d, q):
    y = simulate(300, [0.5], [0.3], 20.0, d)
    model = arima.fit(y, p, d, q)
    w = np.diff(y, d)
    z = list(w - model["constant"])
    e = list(residuals(z, model["phi"], model["theta"]))
    for _ in range(24):
        z.append(sum(a * z[-1 - i] for i, a in enumerate(model["phi"])) + sum(b * e[-1 - j] for j, b in enumerate(model["theta"])))
        e.append(0.0)
    wanted = np.array(z[-24:]) + model["constant"]
    for k in range(d - 1, -1, -1):
        wanted = np.diff(y, k)[-1] + np.cumsum(wanted)
    assert np.allclose(arima.ahead(y, model, d, 24), wanted, rtol=1e-6)


def test_short_and_constant_series(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [("one", start, 5.0), ("two", start, 4.0), ("two", start + dt.timedelta(hours=1), 6.0), ("none", start, None)]
    rows += [("same", start + dt.timedelta(hours=i), 3.0) for i in range(300)]
    table = spark.createDataFrame(rows, "respondent string, period timestamp_ntz, value double")
    found = {(r.respondent, r.step): r for r in arima.forecast_series(table, 2, 0, 2).collect()}
    assert len(found) == 3 * 24
    assert found["one", 24].forecast == 5 and found["two", 1].forecast == 5 and found["same", 9].forecast == 3
    assert found["two", 3].period == start + dt.timedelta(hours=4) and found["same", 1].phi == [0, 0]
    twice = {(r.respondent, r.step): r.forecast for r in arima.forecast_series(table, 1, 2, 1).collect()}
    assert twice["one", 1] == 5 and twice["two", 24] == 6 and twice["same", 24] == 3
    with pytest.raises(ValueError):
        arima.forecast_series(table, 1, 3, 1)
