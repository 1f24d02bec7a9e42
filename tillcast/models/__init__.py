"""Forecasting methods, and the storage, scoring and evaluation of fitted models."""
