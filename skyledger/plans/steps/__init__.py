"""Individual loading and geocoding stages, run in isolation to inspect their output."""
