"""Reverse geocode stations and validate their reported locations against the results."""
