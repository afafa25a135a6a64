"""Series off the whole hour, small tables and texts with blanks: results worked out by hand."""

from datetime import datetime

import pytest

from wattflow.operators import forecast, quality


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 1, 1, hour, minute)


@pytest.fixture(scope="module")
def obs(spark):
    rows = [("R", "Gas", at(0, 30), 1.0), ("R", "Gas", at(2), 2.0), ("R", "Gas", at(4), None)]
    return spark.createDataFrame(rows, "respondent string, series string, period timestamp_ntz, value double")


def test_series_that_starts_at_half_past(obs):
    assert [(r.period.hour, r.value, r.observed) for r in quality.hour_grid(obs).orderBy("period").collect()] == [
        (1, None, False), (2, 2.0, True), (3, None, False), (4, None, True)]
    assert [(r.gap_start, r.gap_end, r.hours) for r in quality.hour_gaps(obs).orderBy("gap_start").collect()] == [
        (at(1), at(1), 1), (at(3), at(3), 1)]
    assert quality.series_coverage(obs).first().missing_hours == 2


def test_row_between_hours_does_not_split_a_gap(spark, obs):
    rows = spark.createDataFrame([("R", "Gas", at(0), 1.0), ("R", "Gas", at(1, 30), 1.0), ("R", "Gas", at(3), 1.0)], obs.schema)
    assert [(r.gap_start, r.gap_end, r.hours) for r in quality.hour_gaps(rows).collect()] == [(at(1), at(2), 2)]


def test_short_series_are_forecast(spark, obs):
    rows = [("R", "one", at(5), 7.0)] + [("R", "flat", at(h), 3.0) for h in range(4)] + [
        ("R", "eleven", at(h), float(h * h % 7)) for h in range(11)]
    table = spark.createDataFrame(rows, obs.schema)
    split = forecast.chronological_split(table)
    models = forecast.arima_fit(split)
    assert {r.series for r in models.collect()} == {"flat", "eleven"}
    assert {r.series for r in forecast.forecast_rmse(forecast.arima_forecast(split, models)).collect()} == {"one", "flat", "eleven"}
    ahead = forecast.forecast_ahead(table, 3).where("series <> 'eleven'").orderBy("series", "step").collect()
    assert [(r.series, r.step, r.period, r.forecast) for r in ahead] == [
        *[("flat", h, at(3 + h), 3.0) for h in (1, 2, 3)], *[("one", h, at(5 + h), 7.0) for h in (1, 2, 3)]]
