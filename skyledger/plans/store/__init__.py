"""Jobs that load the curated store from the feed, query it and maintain it."""
