"""Climate tables and reports: daily and hourly temperature, wind, and weather types."""
