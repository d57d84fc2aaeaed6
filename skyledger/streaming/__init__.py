"""Structured Streaming jobs over the live feed and over an inbox of CSV files.

Reports can arrive weeks late and be redelivered after any delay, so no watermark is safe. Unbounded
state is therefore kept in stored tables partitioned by time. Each micro-batch appends its rows and
rewrites only the affected aggregates. Spark's state store is used where the state is bounded.
Either way, a job's final tables are the same regardless of micro-batch boundaries or restarts.
"""
