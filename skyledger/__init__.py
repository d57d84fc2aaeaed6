"""Skyledger: load, validate, curate and analyse hourly weather-station reports on Spark."""

__version__ = "0.1.0"
