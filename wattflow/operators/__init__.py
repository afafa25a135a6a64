"""DataFrame operators: observations, quality, mix, windows, statistics,
imputation, scaling, sequences, forecasting and reports."""
