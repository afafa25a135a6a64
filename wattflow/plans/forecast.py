"""The forecast job: split, fit, forecast and score every series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattflow.operators.forecast import arima_fit, arima_forecast, chronological_split, forecast_rmse
from wattflow.operators.windows import SERIES_KEYS
from wattflow.session import reliable_checkpoint


def forecast_report(obs: DataFrame, train_size: float = 0.8) -> DataFrame:
    """Per series: model status and coefficients, row counts and test RMSE."""
    split = reliable_checkpoint(chronological_split(obs, train_size))
    models = reliable_checkpoint(arima_fit(split))
    scores = forecast_rmse(arima_forecast(split, models))
    counts = split.groupBy(*SERIES_KEYS).agg(F.count_if(F.col("split") == "test").alias("test_rows"))
    return (
        models.join(counts, list(SERIES_KEYS), "left")
        .join(scores.select(*SERIES_KEYS, "rmse"), list(SERIES_KEYS), "left")
        .select(*SERIES_KEYS, "status", "phi", "theta", "sigma2", "train_rows", "test_rows", "rmse")
    )
