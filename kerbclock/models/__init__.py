"""Forecasting, correction and clustering models trained on historical polls."""
