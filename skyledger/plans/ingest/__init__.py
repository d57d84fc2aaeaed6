"""Validate and load monthly CSV deliveries, including reissued files."""
