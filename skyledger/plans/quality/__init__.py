"""Data quality checks for the feed: value profiles, coverage, sensor faults and naming."""
