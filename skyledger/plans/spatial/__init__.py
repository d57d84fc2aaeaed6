"""Spatial analyses: neighbour comparisons, station networks and temperature mapping."""
