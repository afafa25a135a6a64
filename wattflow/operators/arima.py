"""ARIMA(p, d, q) of any order, fitted per series by the conditional sum of squares.

With y the series differenced d times and z = y - c (c is 0 unless d is 0),
the residuals are e_t = z_t - sum phi_i z_(t-i) - sum theta_j e_(t-j), and 0 for
the first max(p, q) rows.  Given theta, they are linear in phi and c, so each
theta leaves a small least-squares problem: one filter pass over the series
and a QR factor of p + 2 columns.  Only theta is searched.  Partial
correlations within (-1, 1) stand for theta, and for phi where the
least-squares solution is not stationary, so every candidate is a valid model
(Monahan, 1984).

A series has at most one row an hour, so one group of rows is bounded.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wattflow.operators.forecast import _nelder_mead

# Ship the fitting code to Python workers by value, so executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Largest partial correlation: keeps models off the unit circle.
EDGE = 0.99999
#: Starting points of the search per partial correlation.
GRID = (-0.9, -0.5, 0.0, 0.5, 0.9)


def stationary(partial: np.ndarray) -> np.ndarray:
    """Coefficients a of x_t = sum a_i x_(t-i) + e_t from partial correlations (Durbin-Levinson)."""
    a = np.zeros(0)
    for r in np.clip(partial, -EDGE, EDGE):
        a = np.r_[a - r * a[::-1], r]
    return a


def is_stationary(a: np.ndarray) -> bool:
    """Whether all partial correlations of the coefficients lie within the bounds."""
    a = np.asarray(a, float)
    while a.size:
        r = a[-1]
        if not abs(r) <= EDGE:
            return False
        a = (a[:-1] + r * a[:-1][::-1]) / (1 - r * r)
    return True


def _convolve(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The first n terms of each column of ``a`` convolved with ``b``."""
    size = 1 << (len(a) + len(b) - 1).bit_length()
    return np.fft.irfft(np.fft.rfft(a.T, size) * np.fft.rfft(b, size), size).T[:n]


def undo_moving_average(columns: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Each column x turned into e with e_t = x_t - sum theta_j e_(t-j), starting from zeros."""
    if not theta.any():
        return columns
    n, ma = len(columns), np.r_[1.0, theta]
    inverse = np.ones(1)
    while inverse.size < n:  # Newton's iteration doubles the correct terms of 1 / (1 + theta)
        k = 2 * inverse.size
        twice = _convolve(_convolve(inverse, inverse, k), ma, k)
        inverse = 2 * np.pad(inverse, (0, k - inverse.size)) - np.pad(twice, (0, k - twice.size))
    return _convolve(columns, inverse[:n], n)


def _design(y: np.ndarray, p: int, q: int, constant: bool) -> np.ndarray:
    """Columns y_t, y_(t-1) .. y_(t-p) and, with a constant, ones, for all t after the first max(p, q)."""
    first = max(p, q)
    lags = [y[first - i:y.size - i] for i in range(p + 1)]
    return np.column_stack([*lags, np.ones(y.size - first)] if constant else lags)


def _best_linear(design: np.ndarray, theta: np.ndarray, p: int) -> tuple[float, np.ndarray]:
    """Least sum of squares for ``theta``, with the coefficients (phi, then the intercept) that give it."""
    r = np.linalg.qr(undo_moving_average(design, theta), mode="r")

    def rest(phi: np.ndarray) -> tuple[float, np.ndarray]:
        """The intercept that suits ``phi`` best, by least squares on the last column."""
        left = r[:, 0] - r[:, 1:p + 1] @ phi
        other = r[:, p + 1:]
        b = np.linalg.lstsq(other, left, rcond=None)[0] if other.shape[1] else np.zeros(0)
        e = left - other @ b
        return float(e @ e), np.r_[phi, b]

    free = np.linalg.lstsq(r[:, 1:], r[:, 0], rcond=None)[0] if r.shape[1] > 1 else np.zeros(0)
    if is_stationary(free[:p]):
        return rest(free[:p])
    starts = [np.arctanh(np.array(s)) for s in itertools.product(GRID, repeat=p)] if p <= 3 else [np.zeros(p)]
    score = lambda u: rest(stationary(np.tanh(u)))[0]
    found, _ = _nelder_mead(score, min(starts, key=score), steps=400)
    return rest(stationary(np.tanh(found)))


def fit(y: np.ndarray, p: int, d: int, q: int) -> dict:
    """Constant, phi, theta and sum of squared residuals of the best model of ``y``.

    A series with too few rows for the order, or with one value only, has zero
    coefficients; its constant is the mean (0 if d is above 0).
    """
    w = np.diff(np.asarray(y, float), d)
    centre, spread = (float(w.mean()) if w.size and not d else 0.0), float(w.std()) if w.size else 0.0
    nothing = {"constant": centre, "phi": np.zeros(p), "theta": np.zeros(q)}
    if w.size - max(p, q) < p + q + 2 or np.ptp(w) == 0 or not p + q:
        e = (w - centre)[max(p, q):]
        return {**nothing, "css": float(e @ e)}
    design = _design((w - centre) / spread, p, q, constant=not d)

    def score(u: np.ndarray) -> float:
        return _best_linear(design, -stationary(np.tanh(u)), p)[0]

    theta = np.zeros(q)
    if q:
        grid = itertools.product(GRID, repeat=q) if q <= 3 else [np.zeros(q)]
        starts = sorted((np.arctanh(np.array(s, float)) for s in grid), key=score)[:3]
        found = min((_nelder_mead(score, s, steps=200, tol=1e-7)[0] for s in starts), key=score)
        theta = -stationary(np.tanh(found))
    css, linear = _best_linear(design, theta, p)
    phi = linear[:p]
    constant = centre + spread * float(linear[p]) / (1 - phi.sum()) if not d else 0.0
    return {"constant": constant, "phi": phi, "theta": theta, "css": css * spread ** 2}


def ahead(y: np.ndarray, model: dict, d: int, steps: int) -> np.ndarray:
    """The next ``steps`` values of ``y``; rows before the first count as the constant, coming residuals as 0."""
    phi, theta, c = model["phi"], model["theta"], model["constant"]
    p, q = phi.size, theta.size
    levels = [np.asarray(y, float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    z = levels[-1] - c
    first = max(p, q)
    e = np.zeros(z.size)
    if z.size > first:
        lagged = _design(z, p, q, constant=False)
        e[first:] = undo_moving_average(lagged[:, :1] - lagged[:, 1:] @ phi[:, None], theta)[:, 0]
    z, e = np.r_[np.zeros(p), z], np.r_[np.zeros(q), e]
    out = []
    for _ in range(steps):
        nxt = phi @ z[::-1][:p] + theta @ e[::-1][:q]
        z, e = np.r_[z[-p:] if p else z, nxt], np.r_[e[-q:] if q else e, 0.0]
        out.append(nxt + c)
    found = np.array(out)
    for level in levels[-2::-1]:
        found = level[-1] + np.cumsum(found)
    return found


def forecast_series(rows: DataFrame, p: int, d: int, q: int, steps: int = 24, keys: Sequence[str] = ("respondent",),
                    value: str = "value") -> DataFrame:
    """The next ``steps`` hours of every series of ``rows``, with the coefficients of its ARIMA(p, d, q) model.

    Rows whose value is null are left out.  A series with d rows or fewer cannot
    be differenced d times and stays at its last value.
    """
    if min(p, q) < 0 or d not in (0, 1, 2):
        raise ValueError("p and q must not be negative, and d must be 0, 1 or 2")
    keys = list(keys)
    kinds = {k: rows.schema[k].dataType.simpleString() for k in keys}
    schema = ", ".join([*(f"`{k}` {t}" for k, t in kinds.items()), "step int, period timestamp_ntz, forecast double, constant double, "
                        "phi array<double>, theta array<double>"])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("period")
        y = pdf[value].to_numpy(float)
        model = fit(y, p, d, q)
        values = ahead(y, model, d, steps) if y.size > d else np.full(steps, y[-1])
        step = np.arange(1, steps + 1)
        return pd.DataFrame({
            **{k: [pdf[k].iloc[0]] * steps for k in keys}, "step": step,
            "period": pdf["period"].iloc[-1] + pd.to_timedelta(step, unit="h"), "forecast": values, "constant": model["constant"],
            "phi": [model["phi"].tolist()] * steps, "theta": [model["theta"].tolist()] * steps})

    return rows.select(*keys, "period", value).dropna(subset=[value]).groupBy(*keys).applyInPandas(run, schema)
