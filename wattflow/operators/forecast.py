"""Per-series forecasting: chronological split, ARIMA fit, forecast, score.

Every series in a table is split, fitted, forecast and scored in one job.
The split and scoring are window and aggregate expressions.  Fitting is the
only step that needs per-series numerical code: ``applyInPandas`` hands each
series' training rows (at most one per hour of the covered span) to NumPy.
Forecasts then follow in closed form from the stored end-of-training state,
as plain column expressions over the test rows.

The ARIMA(p=1, d=1, q=1) fit minimises the conditional sum of squares of the
differenced series (Box and Jenkins), starting from Hannan-Rissanen (1982)
regression estimates, with no constant term.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from wattflow.operators.windows import SERIES_KEYS, series_window

try:
    from pyspark import cloudpickle

    # Ship this module's fitting code to Python workers by value, so that
    # executors need numpy and pandas but not this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass

MAX_STEPS = 500


def chronological_split(obs: DataFrame, train_size: float = 0.8, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Numbers each series' non-null rows 1..N by period; the first floor(N * train_size) train."""
    v = obs.where(F.col("value").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    pos = F.row_number().over(series_window(keys))
    x = v.select(*keys, "period", "value", pos.cast("long").alias("position"), n.alias("_n"))
    cut = F.floor(F.col("_n").cast("double") * F.lit(float(train_size)))
    return x.select(
        *keys, "period", "value", "position",
        F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def random_walk_backtest(split: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """ARIMA(0,1,0) without constant: every test step forecasts the last training value."""
    last = split.groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.max_by(F.when(F.col("split") == "train", F.col("value")),
                 F.when(F.col("split") == "train", F.col("position"))).alias("last_train_value"),
    )
    err = split.where(F.col("split") == "test").join(last.select(*keys, "last_train_value"), list(keys))
    sq = err.groupBy(*keys).agg(F.avg(F.pow(F.col("value") - F.col("last_train_value"), 2)).alias("mse"))
    return last.join(sq, list(keys), "left").select(
        *keys, "train_rows", "test_rows", "last_train_value",
        F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), F.sqrt("mse")).alias("rmse"),
    )


# ---------------------------------------------------------------- fitting

def _css_residuals(w: np.ndarray, phi: float, theta: float) -> np.ndarray:
    """Residuals e_t = w_t - phi*w_{t-1} - theta*e_{t-1}, with w and e zero before the first.

    The recursion is a causal filter with kernel (-theta)^k, evaluated as one
    FFT convolution instead of a Python loop over the series.
    """
    u = w - phi * np.r_[0.0, w[:-1]]
    m = u.size
    if m == 0:
        return u
    kernel = np.power(-theta, np.arange(m, dtype=float))
    size = 1 << int(np.ceil(np.log2(2 * m)))
    e = np.fft.irfft(np.fft.rfft(u, size) * np.fft.rfft(kernel, size), size)[:m]
    return e


def _hannan_rissanen(w: np.ndarray) -> tuple[float, float]:
    m = w.size
    k = int(max(1, min(20, m // 10)))
    if m <= k + 3:
        return 0.0, 0.0
    lagged = np.column_stack([w[k - i - 1 : m - i - 1] for i in range(k)])
    coef, *_ = np.linalg.lstsq(lagged, w[k:], rcond=None)
    resid = np.zeros(m)
    resid[k:] = w[k:] - lagged @ coef
    a = np.column_stack([w[k:-1], resid[k:-1]])
    if a.shape[0] < 3:
        return 0.0, 0.0
    (phi, theta), *_ = np.linalg.lstsq(a, w[k + 1 :], rcond=None)
    return float(np.clip(phi, -0.95, 0.95)), float(np.clip(theta, -0.95, 0.95))


def _nelder_mead(f, x0: np.ndarray, steps: int = MAX_STEPS, tol: float = 1e-10) -> tuple[np.ndarray, bool]:
    """The best point found, and whether the search settled there."""
    n = x0.size
    pts = [x0] + [x0 + np.eye(n)[i] * 0.1 for i in range(n)]
    vals = [f(p) for p in pts]
    settled = False
    for _ in range(steps):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            settled = True
            break
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    return pts[int(np.argmin(vals))], settled


def fit_arima(y: np.ndarray, p: int = 1, q: int = 1) -> dict:
    """CSS fit of ARIMA(p,1,q) without constant to one ordered series; ``p`` and ``q`` are 0 or 1.

    Where there is nothing to fit (fewer than two steps, or none that is not
    zero) both coefficients are 0, and the forecast is the last value.
    """
    if not np.all(np.isfinite(y)):
        y, status = y[np.isfinite(y)], "non_finite"
    else:
        status = "ok"
    w = np.diff(y)
    phi = theta = 0.0
    scale = float(np.sqrt(np.mean(w ** 2))) if w.size else 0.0
    free = np.array([p, q], bool)
    if w.size < 2 or scale == 0 or not free.any():
        status = "too_short" if w.size < 2 else "constant" if scale == 0 else status
    else:
        ws = w / scale

        def coefficients(z: np.ndarray) -> np.ndarray:
            both = np.zeros(2)
            both[free] = np.clip(np.tanh(z), -0.999999, 0.999999)
            return both

        def css(z: np.ndarray) -> float:
            e = _css_residuals(ws, *coefficients(z))
            return float(e @ e)

        starts = [_hannan_rissanen(ws), *((a, b) for a in (-0.8, -0.3, 0.3, 0.8) for b in (-0.8, -0.3, 0.3, 0.8))]
        z, settled = _nelder_mead(css, min([np.arctanh(np.array(s)[free]) for s in starts], key=css))
        phi, theta = map(float, coefficients(z))
        if not settled:
            status = "not_converged"
    e = _css_residuals(w, phi, theta)
    return {"phi": phi, "theta": theta, "css": float(e @ e), "sigma2": float(e @ e) / max(e.size, 1),
            "last_value": float(y[-1]) if y.size else None, "last_diff": float(w[-1]) if w.size else 0.0,
            "last_resid": float(e[-1]) if e.size else 0.0, "status": status}


MODEL_FIELDS = [
    StructField("p", LongType()), StructField("d", LongType()), StructField("q", LongType()),
    StructField("phi", DoubleType()), StructField("theta", DoubleType()),
    StructField("sigma2", DoubleType()), StructField("css", DoubleType()),
    StructField("train_rows", LongType()), StructField("last_position", LongType()),
    StructField("last_value", DoubleType()), StructField("last_diff", DoubleType()),
    StructField("last_resid", DoubleType()), StructField("status", StringType()),
]


def _model_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(k, StringType()) for k in keys] + MODEL_FIELDS)


def arima_fit(split: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One model row per series, fitted on its training rows."""
    keys = list(keys)
    schema = _model_schema(keys)
    train = split.where(F.col("split") == "train").select(*keys, "position", "value")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        y = pdf["value"].to_numpy(dtype=float)
        r = fit_arima(y)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(p=1, d=1, q=1, train_rows=int(y.size), last_position=int(pdf["position"].iloc[-1]), **r)
        return pd.DataFrame([row], columns=schema.fieldNames())

    return train.groupBy(*keys).applyInPandas(fit, schema)


def arima_forecast(split: DataFrame, models: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Multi-step forecast of every test row from the end of training, no refit.

    With w the differenced series, w_hat(1) = phi*w_T + theta*e_T and
    w_hat(h) = phi^(h-1) * w_hat(1), so the level forecast at step h is
    y_T + w_hat(1) * (1 - phi^h) / (1 - phi).
    """
    keys = list(keys)
    test = split.where(F.col("split") == "test").select(*keys, "period", "position", "value")
    j = test.join(models.select(*keys, *STATE), keys, "left")  # a series without training rows has null forecasts
    step = F.col("position") - F.coalesce("last_position", F.lit(0))
    return j.select(*keys, "period", step.alias("step"), _forecast(step).alias("forecast"), F.col("value").alias("actual"))


STATE = ("phi", "theta", "last_position", "last_value", "last_diff", "last_resid")


def _forecast(step: Column) -> Column:
    """The level ``step`` steps after the end of a model's rows."""
    h = step.cast("double")
    first = F.col("phi") * F.col("last_diff") + F.col("theta") * F.col("last_resid")
    return F.col("last_value") + first * (1 - F.pow(F.col("phi"), h)) / (1 - F.col("phi"))


def forecast_ahead(obs: DataFrame, steps: int = 24, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' next ``steps`` hours after its last value, with the model fitted on all its values."""
    keys = list(keys)
    rows = chronological_split(obs, 1.0, keys)
    last = rows.groupBy(*keys).agg(F.max("period").alias("last_period"))
    ahead = arima_fit(rows, keys).join(last, keys).select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    return ahead.select(*keys, "step", (F.col("last_period") + F.make_dt_interval(hours="step")).alias("period"),
                        _forecast(F.col("step")).alias("forecast"), "phi", "theta")


def forecast_rmse(forecasts: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Root mean squared error of each series' forecast over all its test rows."""
    return forecasts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2))).alias("rmse"),
    )


# ---------------------------------------------------------------- backtests

def _backtest(y: np.ndarray, train: int, p: int, q: int) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Coefficients fitted on the first ``train`` values, and the one-step and multi-step errors over the others."""
    if not train:
        return 0.0, 0.0, np.full(y.size, np.nan), np.full(y.size, np.nan)
    model = fit_arima(y[:train], p, q)
    phi, theta = model["phi"], model["theta"]
    one_step = _css_residuals(np.diff(y), phi, theta)[train - 1:]
    first = phi * model["last_diff"] + theta * model["last_resid"]
    ahead = model["last_value"] + first * (1 - phi ** np.arange(1, y.size - train + 1)) / (1 - phi)
    return phi, theta, one_step, y[train:] - ahead


def rolling_backtest(split: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every test row with its forecast one step ahead, by ARIMA(1,1,1) fitted on the training rows only.

    ``multi_step_error`` is the error of the forecast made at the end of
    training.  Forecasts and errors are null in a series without training rows.
    """
    keys = list(keys)
    kinds = {k: split.schema[k].dataType.simpleString() for k in keys}
    schema = ", ".join([*(f"`{k}` {t}" for k, t in kinds.items()), "period timestamp_ntz, value double, train_rows long, "
                        "phi double, theta double, one_step_error double, multi_step_error double"])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        train = int((rows["split"] == "train").sum())
        phi, theta, one, multi = _backtest(rows["value"].to_numpy(float), train, 1, 1)
        return rows.iloc[train:][[*keys, "period", "value"]].assign(
            train_rows=train, phi=phi, theta=theta, one_step_error=one, multi_step_error=multi)

    found = split.groupBy(*keys).applyInPandas(run, schema)
    error = F.nanvl("one_step_error", F.lit(None).cast("double"))
    return found.select(*keys, "period", "value", "train_rows", "phi", "theta", (F.col("value") - error).alias("one_step_forecast"),
                        error.alias("one_step_error"),
                        F.nanvl("multi_step_error", F.lit(None).cast("double")).alias("multi_step_error"))


def backtest_scores(backtest: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Root mean squared errors per series of the rows of ``rolling_backtest``."""
    return backtest.groupBy(*keys).agg(
        F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
        F.first("phi").alias("phi"), F.first("theta").alias("theta"),
        F.sqrt(F.avg(F.pow("one_step_error", F.lit(2)))).alias("rmse_one_step"),
        F.sqrt(F.avg(F.pow("multi_step_error", F.lit(2)))).alias("rmse_multi_step"))


ORDERS = ((0, 0), (1, 0), (0, 1), (1, 1))


def order_search(split: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """ARIMA(p,1,q) of every order in ``ORDERS`` per series, with its test error; ``chosen`` marks the best, simpler ones first."""
    keys = list(keys)
    kinds = {k: split.schema[k].dataType.simpleString() for k in keys}
    schema = ", ".join([*(f"`{k}` {t}" for k, t in kinds.items()), "p int, q int, phi double, theta double, rmse double"])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("position")
        y, train = rows["value"].to_numpy(float), int((rows["split"] == "train").sum())
        out = []
        for p, q in ORDERS:
            phi, theta, _, errors = _backtest(y, train, p, q)
            out.append([*rows[keys].iloc[0], p, q, phi, theta, float(np.sqrt(np.mean(errors ** 2))) if errors.size else np.nan])
        return pd.DataFrame(out, columns=[*keys, "p", "q", "phi", "theta", "rmse"])

    found = split.groupBy(*keys).applyInPandas(run, schema).withColumn("rmse", F.nanvl("rmse", F.lit(None).cast("double")))
    best = Window.partitionBy(*keys).orderBy(F.col("rmse").asc_nulls_last(), F.col("p") + F.col("q"), "p")
    return found.withColumn("chosen", F.row_number().over(best) == 1)
