"""Models for station time series: forecasts, per-station fits and network-wide structure."""
