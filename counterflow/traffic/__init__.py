"""Bike traffic analytics: time series, daily and hourly metrics, and site and network aggregates."""
