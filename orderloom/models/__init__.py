"""Forecasting, anomaly detection and prediction models trained on warehouse data."""
