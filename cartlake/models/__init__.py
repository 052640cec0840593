"""Prediction, forecasting and clustering models trained on event data."""
